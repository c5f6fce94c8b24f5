"""Structured Streaming jobs over delivery files.

Exactly once per line, across restarts and replays:

* Copies of a line carry the ``batch_id`` of the first, so each micro-batch is compared with the stored
  lines of the delivery batches that it holds, and with nothing else.  Tables are partitioned by
  ``batch_id``, so only those folders are read.  The stream itself keeps no state; a line may come again,
  or for the first time, however late.
* Each micro-batch is written with dynamic partition overwrite into folders of its own,
  ``ingest_epoch=N``, and compared with earlier ones only.  When it is replayed (written, but not yet
  committed in the checkpoint when the job died), the replay rewrites exactly the same folders.
* New diagnosis codes are appended to the diagnosis dimension before the batch's fact rows are written;
  on a replay they already exist and nothing is added.

Sources are landing folders of Parquet or CSV files read under an explicit schema;
``trigger(availableNow=True)`` processes what is there and stops, a processing-time trigger keeps the
stream running.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from wardlens.functions.parse import parse_decimal_money, parse_int_strict, parse_truncated_int
from wardlens.functions.text import clean_text
from wardlens.operators.warehouse import extract_dim, new_members, upsert_dim
from wardlens.session import growing
from wardlens.sources.delivery import DELIVERY_FIELDS, csv_lines, delivery_schema

# Typed discharge rows produced by the ingestion, in table order.
INGEST_COLUMNS = ["row_id", "batch_id", "discharge_year", "permanent_facility_id", "ccsr_diagnosis_code",
                  "apr_drg_code", "length_of_stay", "total_charges", "total_costs"]
INGEST_SCHEMA = ("row_id long, batch_id long, discharge_year int, permanent_facility_id string, ccsr_diagnosis_code string, "
                 "apr_drg_code int, length_of_stay int, total_charges decimal(12,2), total_costs decimal(12,2)")


def delivery_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Delivery lines as a stream of new files under ``source`` (explicit schema, no inference)."""
    reader = spark.readStream.schema(delivery_schema())
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


# Lines of a delivery batch that one task writes.
LINES_PER_FILE = 200_000


def _ingest_schema(lines: DataFrame) -> T.StructType:
    return T.StructType([*lines.schema, T.StructField("ingest_epoch", T.LongType())])


def append_unseen(batch: DataFrame, epoch: int, table: str, partitions: Sequence[str]) -> DataFrame:
    """Write the lines of a micro-batch that ``table`` lacks, each once, and return them.

    ``batch`` has ``row_id`` and ``batch_id``; lines with the same ``row_id`` are copies.  The table is
    partitioned by ``partitions``, which include ``batch_id``, and by micro-batch.
    """
    session, schema = batch.sparkSession, _ingest_schema(batch)
    session.createDataFrame([], schema).write.mode("ignore").parquet(table)
    stored = session.read.schema(schema).parquet(table)
    lines = {row.batch_id: row["lines"] for row in batch.groupBy("batch_id").agg(F.count(F.lit(1)).alias("lines")).collect()}
    at_hand = list(lines)
    seen = stored.where(F.col("batch_id").isin(at_hand) & (F.col("ingest_epoch") < epoch)).select("row_id")
    new = batch if seen.isEmpty() else batch.join(growing(seen), "row_id", "left_anti").select(*batch.columns)
    # One file per folder, more only for large ones.  Copies of a line meet there, so they aren't shuffled to be compared.
    share = F.pmod(F.xxhash64("row_id"), F.lit(1 + max(lines.values(), default=0) // LINES_PER_FILE))
    new = new.withColumn("_share", share).repartition(*partitions, "_share").distinct().select(*batch.columns, F.lit(epoch).cast("long").alias("ingest_epoch"))
    new.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partitions, "ingest_epoch").parquet(table)
    return session.read.schema(schema).parquet(table).where(F.col("batch_id").isin(at_hand) & (F.col("ingest_epoch") == epoch)).select(*batch.columns)


def _start(lines: DataFrame, write_batch: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = lines.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def typed_lines(lines: DataFrame) -> DataFrame:
    """Parse the fields the discharge table keeps, and the trimmed diagnosis description for the dimension."""
    stay = parse_truncated_int("Length_of_Stay")
    return lines.select(
        "row_id",
        "batch_id",
        parse_truncated_int("Discharge_Year").alias("discharge_year"),
        clean_text("Permanent_Facility_Id").alias("permanent_facility_id"),
        F.upper(clean_text("CCSR_Diagnosis_Code")).alias("ccsr_diagnosis_code"),
        parse_truncated_int("APR_DRG_Code").alias("apr_drg_code"),
        F.when(stay < 0, F.lit(0)).otherwise(stay).alias("length_of_stay"),
        parse_decimal_money("Total_Charges", "$,").alias("total_charges"),
        parse_decimal_money("Total_Costs", "$,").alias("total_costs"),
        clean_text("CCSR_Diagnosis_Description").alias("_diagnosis_description"),
    )


def incremental_ingest(
    spark: SparkSession,
    source: str,
    table: str,
    diagnosis_dim: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start the ingestion stream; returns the ``StreamingQuery``.

    ``table`` receives the typed rows that have a year and charges above 0 (partitioned by discharge
    year, delivery batch and micro-batch); ``diagnosis_dim`` is a stored diagnosis dimension that gains
    the codes first seen in each batch, those of lines without charges too.
    """
    rows = typed_lines(delivery_stream(spark, source, max_files_per_trigger))

    def write_batch(batch: DataFrame, epoch: int) -> None:
        batch = batch.persist()
        session = batch.sparkSession
        existing = session.read.parquet(diagnosis_dim)
        incoming = extract_dim(
            batch, F.col("ccsr_diagnosis_code"), {"ccsr_diagnosis_description": F.col("_diagnosis_description")},
            "ccsr_diagnosis_code", "diagnosis_id",
        )
        merged = upsert_dim(existing, incoming, "ccsr_diagnosis_code", "diagnosis_id")
        added = new_members(existing, merged, "ccsr_diagnosis_code")
        added.write.mode("append").parquet(diagnosis_dim)
        charged = batch.select(*INGEST_COLUMNS).where(F.col("discharge_year").isNotNull() & (F.col("total_charges") > 0))
        append_unseen(charged, epoch, table, ["discharge_year", "batch_id"])
        batch.unpersist()

    return _start(rows, write_batch, checkpoint, available_now)


def read_ingested(spark: SparkSession, table: str) -> DataFrame:
    """The ingested discharge rows (micro-batch folders merged); none if no line was kept."""
    return spark.read.schema(INGEST_SCHEMA).parquet(table).select(*INGEST_COLUMNS)


def stream_year_totals(
    spark: SparkSession,
    source: str,
    totals: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start a stream keeping lines and total charges per discharge year up to date (see ``read_year_totals``).

    Under ``totals``, ``lines`` holds the ids seen and ``sums`` the sums of each micro-batch's new lines.
    """
    lines = delivery_stream(spark, source, max_files_per_trigger).select(
        "row_id", "batch_id", parse_int_strict("Discharge_Year").alias("discharge_year"), parse_decimal_money("Total_Charges", "$,").alias("total_charges"))

    def write_sums(batch: DataFrame, epoch: int) -> None:
        new = append_unseen(batch, epoch, f"{totals}/lines", ["batch_id"])
        sums = new.groupBy("discharge_year").agg(F.count(F.lit(1)).alias("lines"), F.sum("total_charges").alias("total_charges"))
        sums.write.mode("overwrite").parquet(f"{totals}/sums/ingest_epoch={epoch}")

    return _start(lines, write_sums, checkpoint, available_now)


def read_year_totals(spark: SparkSession, totals: str) -> DataFrame:
    """Lines and total charges per discharge year over all micro-batches so far."""
    sums = spark.read.schema("discharge_year int, lines long, total_charges decimal(22,2)").parquet(f"{totals}/sums")
    return sums.groupBy("discharge_year").agg(F.sum("lines").alias("lines"), F.sum("total_charges").alias("total_charges"))


def ingest_csv(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start a stream of upstream CSV files with the columns ``row_id``, ``batch_id`` and the 33 fields, in any order.

    Each line is appended to ``table`` once, with its values unchanged (see ``csv_lines``), however
    often and late it is sent.
    """
    reader = spark.readStream.option("maxFilesPerTrigger", max_files_per_trigger) if max_files_per_trigger else spark.readStream
    lines = csv_lines(reader, source, ["row_id", "batch_id", *DELIVERY_FIELDS]).withColumns({c: F.col(c).cast("long") for c in ("row_id", "batch_id")})
    return _start(lines, lambda batch, epoch: append_unseen(batch, epoch, table, ["batch_id"]) and None, checkpoint, available_now)


def read_csv_lines(spark: SparkSession, table: str) -> DataFrame:
    """The lines that ``ingest_csv`` has stored."""
    fields = ", ".join(f"{f} string" for f in DELIVERY_FIELDS)
    return spark.read.schema(f"row_id long, batch_id long, {fields}").parquet(table).select("row_id", "batch_id", *DELIVERY_FIELDS)
