"""Shared loading for the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardlens.plans.model import StarModel, star_model
from wardlens.sources.delivery import read_delivery
from wardlens.sources.tables import read_star, read_table, table_path


def star(spark: SparkSession, data_dir: str) -> StarModel:
    return star_model(read_star(spark, data_dir))


def tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return read_star(spark, data_dir)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_delivery(spark, table_path(data_dir, "discharge_delivery"))
