"""Streaming jobs: the delivery ingested batch by batch into a typed table, and running
year totals.  Each run uses a fresh folder under the shared checkpoint folder and
processes every delivery file available, then stops."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardlens.jobs.common import table
from wardlens.jobs.sqltext import DISTINCT_LINES, clean, money, strict_int, trunc_int
from wardlens.session import new_work_dir
from wardlens.sources.tables import table_path
from wardlens.streaming import ingest


def delivery_files(data_dir: str) -> str:
    """The stored delivery as a stream source pattern (a folder or a single file both match)."""
    path = table_path(data_dir, "discharge_delivery")
    return path[:-1] + "[" + path[-1] + "]"


def incremental_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delivery streamed into the typed discharge table, exactly once per line."""
    work = new_work_dir(spark, "incremental_ingest")
    table(spark, data_dir, "dim_diagnosis").write.parquet(f"{work}/dim_diagnosis")
    query = ingest.incremental_ingest(
        spark, delivery_files(data_dir), f"{work}/discharges", f"{work}/dim_diagnosis", f"{work}/_checkpoint"
    )
    query.awaitTermination()
    return ingest.read_ingested(spark, f"{work}/discharges")


INCREMENTAL_INGEST_SQL = f"""
SELECT * FROM (
  SELECT row_id, batch_id, {trunc_int('Discharge_Year')} AS discharge_year, {clean('Permanent_Facility_Id')} AS permanent_facility_id,
    upper({clean('CCSR_Diagnosis_Code')}) AS ccsr_diagnosis_code, {trunc_int('APR_DRG_Code')} AS apr_drg_code,
    CASE WHEN ({trunc_int('Length_of_Stay')}) < 0 THEN 0 ELSE ({trunc_int('Length_of_Stay')}) END AS length_of_stay, {money('Total_Charges')} AS total_charges,
    {money('Total_Costs')} AS total_costs
  FROM {DISTINCT_LINES})
WHERE discharge_year IS NOT NULL AND total_charges > 0
"""


def stream_year_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and total charges per discharge year, kept up to date while the delivery streams in."""
    work = new_work_dir(spark, "stream_year_totals")
    query = ingest.stream_year_totals(spark, delivery_files(data_dir), f"{work}/totals", f"{work}/_checkpoint")
    query.awaitTermination()
    return ingest.read_year_totals(spark, f"{work}/totals")


STREAM_YEAR_TOTALS_SQL = f"""
SELECT {strict_int('Discharge_Year')} AS discharge_year, count(*)::BIGINT AS lines, sum({money('Total_Charges')}) AS total_charges
FROM {DISTINCT_LINES} GROUP BY 1
"""
