"""Readers for the discharge star and the raw flat delivery."""

from wardlens.sources.delivery import DELIVERY_FIELDS, delivery_schema, distinct_lines, read_delivery, read_delivery_csv
from wardlens.sources.tables import DIMENSION_TABLES, FACT_TABLE, read_star, read_table

__all__ = [
    "DELIVERY_FIELDS",
    "DIMENSION_TABLES",
    "FACT_TABLE",
    "delivery_schema",
    "distinct_lines",
    "read_delivery",
    "read_delivery_csv",
    "read_star",
    "read_table",
]
