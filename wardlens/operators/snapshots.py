"""A stored copy of a table, partitioned by year, of which only changed years are written again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.operators.warehouse import overwrite_partitions
from wardlens.session import stored


def year_fingerprints(rows: DataFrame, year: str) -> DataFrame:
    """``(year, rows, fingerprint)``: a sum of row hashes, which doesn't depend on the order or the files of the rows.

    Repeated rows count as often as they occur.  NULL counts as a value, and a NULL year is a year of its own.
    """
    columns = sorted(rows.columns)
    # A hash passes over NULLs, so which columns hold them is hashed too.
    row = F.xxhash64(*columns, *[F.col(c).isNull() for c in columns])
    return rows.groupBy(year).agg(F.count(F.lit(1)).alias("rows"), F.sum(row.cast("decimal(28,0)")).alias("fingerprint"))


def sync_years(rows: DataFrame, target: str, year: str) -> DataFrame:
    """Bring the copy of ``rows`` under ``<target>/rows`` up to date; return what was done for each year.

    ``status`` is ``new``, ``changed``, ``unchanged``, or ``missing`` for a stored year that ``rows`` lacks, whose copy
    stays.  A year counts as stored once its fingerprint is, which is written last: a run that was cut off is made
    good by the next one.  Unchanged years are neither written nor compared row by row.
    """
    spark = rows.sparkSession
    now = year_fingerprints(rows, year)
    now.limit(0).write.mode("ignore").parquet(f"{target}/fingerprints")
    log = spark.read.parquet(f"{target}/fingerprints")
    before = log.select(F.col(year).alias("_year"), F.col("rows").alias("rows_before"), F.col("fingerprint").alias("_before"))
    status = (
        F.when(F.col("rows").isNull(), "missing").when(F.col("rows_before").isNull(), "new")
        .when((F.col("rows") == F.col("rows_before")) & (F.col("fingerprint") == F.col("_before")), "unchanged").otherwise("changed"))
    # A full join needs an equality that holds for NULL years too.
    both = now.join(before, F.struct(now[year]).eqNullSafe(F.struct("_year")), "full")
    years = stored(both.select(F.coalesce(year, "_year").alias(year), status.alias("status"), "rows_before", "rows", "fingerprint", "_before"), "year_status")
    due = years.where("status in ('new', 'changed')").select(F.col(year).alias("_year"))
    overwrite_partitions(rows.join(due, rows[year].eqNullSafe(F.col("_year")), "left_semi"), f"{target}/rows", year)
    current = years.select(year, F.coalesce("rows", "rows_before").alias("rows"), F.coalesce("fingerprint", "_before").alias("fingerprint"))
    current.write.mode("overwrite").parquet(f"{target}/fingerprints")
    return years.select(year, "status", "rows_before", "rows")
