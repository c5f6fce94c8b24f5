"""The discharge star stored as one Parquet dataset per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FACT_TABLE = "discharge_fact"

# Dimension table -> its key column (also the foreign-key column on the fact).
DIMENSION_TABLES = {
    "dim_hospital": "hospital_id",
    "dim_patient": "patient_demo_id",
    "dim_diagnosis": "diagnosis_id",
    "dim_procedure": "procedure_id",
    "dim_drg": "drg_id",
    "dim_payment": "payment_id",
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read ``<base>/<name>.parquet`` (a file or a folder of part files)."""
    return spark.read.parquet(table_path(base, name))


def read_star(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    """Fact and all dimension tables of the star under ``base``, lazily."""
    tables = {FACT_TABLE: read_table(spark, base, FACT_TABLE)}
    for name in DIMENSION_TABLES:
        tables[name] = read_table(spark, base, name)
    return tables
