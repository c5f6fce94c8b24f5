"""The warehouse brought up to date with a delivery: members, discharges and the sums that reports read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.jobs.cleaning import DELIVERY_STRICT_LOAD_SQL, STRICT_KEY, strict_load
from wardlens.jobs.common import delivery, tables
from wardlens.jobs.marts import DIMENSION_KEYS, STORE_DIMENSIONS, STORE_TABLES
from wardlens.jobs.sqltext import trim
from wardlens.operators import marts, warehouse
from wardlens.session import growing, new_work_dir


def _with_additions(star: dict[str, DataFrame], target: str) -> dict[str, DataFrame]:
    """The star's tables with what earlier refreshes have added under ``target``."""
    every = {}
    for name, table in star.items():
        table.limit(0).write.mode("ignore").parquet(f"{target}/{name}")
        every[name] = table.unionByName(table.sparkSession.read.schema(table.schema).parquet(f"{target}/{name}"))
    return every


def _sums(star: dict[str, DataFrame]) -> DataFrame:
    rows = marts.flat_rows(star, {name: DIMENSION_KEYS[name] for name in STORE_TABLES})
    return marts.aggregate_store(rows, STORE_DIMENSIONS, {"discharge_year": "discharge_year", "region": "hospital_service_area"})


def warehouse_refresh(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Bring the warehouse up to date with the delivery, and count its discharges per year and diagnosis.

    Discharges of the strictly validated delivery that the fact table doesn't hold yet are added, late ones of loaded
    years too, with the dimension members that they need; what is stored stays as it is.  Additions are kept
    beside the star's own tables, under ``target``, a fresh folder by default: a second run on the same folder
    adds nothing.  The sums behind rankings gain those of the added rows (``sums``; see ``merged_sums``), and each
    delivered line not added is listed with the reason (``not_added``).
    """
    first = target is None
    target, work = target or new_work_dir(spark, "warehouse_refresh"), new_work_dir(spark, "refresh_run")
    star = _with_additions(tables(spark, data_dir), target)
    if first:
        _sums(star).write.parquet(f"{target}/sums")

    missing = warehouse.missing_members(delivery(spark, data_dir), star)
    missing.write.parquet(f"{work}/members")
    for name in warehouse.WAREHOUSE_DIMENSIONS:
        new = warehouse.member_rows(spark.read.schema(missing.schema).parquet(f"{work}/members"), name, star[name])
        new.write.mode("append").parquet(f"{target}/{name}")
    star = _with_additions(tables(spark, data_dir), target)

    lines, removed = strict_load(spark, data_dir, work)
    dated = lines.where("discharge_year is not null")
    held = warehouse.held_lines(dated, marts.flat_rows(star, DIMENSION_KEYS), ["discharge_year", *STRICT_KEY])
    held.write.parquet(f"{work}/held")
    held = spark.read.schema(held.schema).parquet(f"{work}/held")
    marks = delivery(spark, data_dir).groupBy("row_id").agg(F.min("batch_id").alias("batch_id"), F.min("received_at").alias("received_at"))
    top = star["discharge_fact"].agg(F.coalesce(F.max("fact_id"), F.lit(0)).alias("_top"))
    added = warehouse.fact_rows(dated.join(growing(held), "row_id", "left_anti").join(growing(marks), "row_id", "left"), star, top)

    earlier, columns = star["discharge_fact"], star["discharge_fact"].columns
    added = added.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in earlier.schema])
    counted = earlier.withColumn("added", F.lit(0)).unionByName(added.withColumn("added", F.lit(1)))
    by_member = counted.groupBy("discharge_year", "diagnosis_id").agg(
        F.count(F.lit(1)).alias("discharges"), F.sum("added").alias("added"), F.sum("total_charges").alias("total_charges"))
    code = F.upper(warehouse.utrim("ccsr_diagnosis_code")).alias("ccsr_diagnosis_code")
    result = by_member.join(star["dim_diagnosis"], "diagnosis_id", "left").groupBy("discharge_year", code).agg(
        F.sum("discharges").alias("discharges"), F.sum("added").alias("added"), F.sum("total_charges").cast("decimal(22,2)").alias("total_charges"))
    # Stored before the additions become part of what it reads.
    result.write.parquet(f"{work}/result")

    _sums(star | {"discharge_fact": added}).write.mode("append").parquet(f"{target}/sums")
    not_added = (
        removed.unionByName(lines.where("discharge_year is null").select("row_id", F.lit("year_missing").alias("reason")))
        .unionByName(held.withColumn("reason", F.lit("already_stored")))
    )
    not_added.write.parquet(f"{work}/not_added")
    added.select(*columns).write.mode("append").parquet(f"{target}/discharge_fact")
    return spark.read.schema(result.schema).parquet(f"{work}/result")


def _alike(field: str) -> str:
    """A field of the delivery or the star as it is compared."""
    text = f"upper({trim(f'{field}::VARCHAR')})"
    if field == "gender":
        return f"CASE {text} WHEN 'MALE' THEN 'M' WHEN 'FEMALE' THEN 'F' ELSE {text} END"
    if field == "age_group":
        return f"CASE WHEN {text} IN ('0 TO 17', '18 TO 29', '30 TO 49', '50 TO 69') THEN replace({text}, ' TO ', '-') ELSE {text} END"
    return f"{field}::DECIMAL(18,2)" if field in ("discharge_year", "apr_drg_code", "length_of_stay", "total_charges", "total_costs") else text


_KEY = ", ".join(map(_alike, ["discharge_year", *STRICT_KEY]))
WAREHOUSE_REFRESH_SQL = f"""
WITH f AS (SELECT * FROM discharge_fact {" ".join(f"LEFT JOIN {name} USING ({key})" for name, key in DIMENSION_KEYS.items())}),
a AS (SELECT discharge_year, upper({trim('ccsr_diagnosis_code')}) AS code, total_charges FROM ({DELIVERY_STRICT_LOAD_SQL}) s WHERE discharge_year IS NOT NULL
  AND ({_KEY})::VARCHAR NOT IN (SELECT ({_KEY})::VARCHAR FROM f)),
r AS (SELECT discharge_year, upper({trim('ccsr_diagnosis_code')}) AS code, total_charges, 0 AS added FROM f UNION ALL SELECT *, 1 FROM a)
SELECT discharge_year, code AS ccsr_diagnosis_code, count(*)::BIGINT AS discharges, sum(added)::BIGINT AS added, sum(total_charges)::DECIMAL(22,2) AS total_charges
FROM r GROUP BY 1, 2
"""
