"""Stored sums over chosen dimensions, from which cube queries are answered without reading the fact table.

All registered metrics but the median are built from sums, counts and extremes, which add up over any
grouping.  Rows whose key names no dimension row are kept with a mark, so that a query sees the same rows
as in a join with exactly the dimension tables that it uses.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.functions.numbers import safe_ratio
from wardlens.plans.model import DIMENSION_ALIASES, DIMENSIONS, FACT, RANGE_FILTERS, StarModel, matching, validate

_MEASURES = ("total_charges", "total_costs", "length_of_stay")


def _mean(measure: str) -> Callable[[], Column]:
    return lambda: F.try_divide(F.sum(f"sum_{measure}").cast("double"), F.sum(f"n_{measure}"))


# Metrics as they are built from the stored columns.
_METRICS: dict[str, Callable[[], Column]] = {
    "cases": lambda: F.coalesce(F.sum("n_rows"), F.lit(0)),
    "total_charges": lambda: F.sum("sum_total_charges").cast("decimal(22,2)"),
    "avg_charges": _mean("total_charges"),
    "total_costs": lambda: F.sum("sum_total_costs").cast("decimal(22,2)"),
    "avg_costs": _mean("total_costs"),
    "cost_ratio": lambda: safe_ratio(F.sum("sum_total_costs"), F.sum("sum_total_charges")),
    "total_stay": lambda: F.sum("sum_length_of_stay"),
    "avg_stay": _mean("length_of_stay"),
    "max_stay": lambda: F.max("longest_stay"),
    "min_stay": lambda: F.min("shortest_stay"),
    "charges_per_day": lambda: safe_ratio(F.sum("sum_total_charges"), F.sum("sum_length_of_stay")),
}


def _column(name: str) -> str:
    return DIMENSIONS[DIMENSION_ALIASES.get(name, name)].column


def _tables(columns: Sequence[str]) -> list[str]:
    return sorted({DIMENSIONS[c].table for c in columns} - {FACT})


@dataclass(frozen=True)
class StoredSums:
    """Sums per combination of ``dimensions``, in ``size`` stored rows."""

    table: DataFrame
    dimensions: frozenset[str]
    size: int

    def answers(self, dimensions: Sequence[str], metrics: Sequence[str], filters: Mapping[str, Any]) -> bool:
        """Whether a cube query gets the same result from these sums as from the fact table."""
        used = {_column(d) for d in dimensions} | {RANGE_FILTERS[f][0] if f in RANGE_FILTERS else _column(f) for f in filters}
        return used <= self.dimensions and all(m in _METRICS for m in metrics)

    def rows(self, dimensions: Sequence[str], filters: Mapping[str, Any]) -> DataFrame:
        """Stored rows that match, with the dimensions under the names asked for."""
        used = [_column(n) for n in [*dimensions, *filters] if n not in RANGE_FILTERS]
        found = self.table
        for condition in [*[F.col(f"in_{t}") for t in _tables(used)], *matching(filters, lambda name: F.col(_column(name)))]:
            found = found.where(condition)
        stored = [c for c in self.table.columns if c not in self.dimensions]
        return found.select(*[F.col(_column(d)).alias(d) for d in dimensions], *stored)

    def metric(self, name: str) -> Column:
        return _METRICS[name]()


def write_sums(model: StarModel, dimensions: Sequence[str], path: str, mode: str = "errorifexists") -> StoredSums:
    """Store the sums of the model's discharges over ``dimensions`` under ``path``.

    The rows number at most the combinations of values.  With mode ``append`` the sums of a further load join
    those already there, and queries add them up.  Dimension keys must be unique.
    """
    validate(model, dimensions, [], {})
    columns = sorted({_column(d) for d in dimensions})
    rows = model.fact
    for name in _tables(columns):
        key = model.keys[name]
        own = [c for c in columns if DIMENSIONS[c].table == name and c != key]
        rows = rows.join(model.dims[name].select(key, *own, F.lit(True).alias(f"in_{name}")), key, "left")
    marks = [F.coalesce(f"in_{name}", F.lit(False)).alias(f"in_{name}") for name in _tables(columns)]
    days = F.col("length_of_stay").cast("double")
    sums = rows.groupBy(*columns, *marks).agg(
        F.count(F.lit(1)).alias("n_rows"), *[F.count(m).alias(f"n_{m}") for m in _MEASURES],
        F.sum("total_charges").alias("sum_total_charges"), F.sum("total_costs").alias("sum_total_costs"), F.sum(days).alias("sum_length_of_stay"),
        F.max(days).alias("longest_stay"), F.min(days).alias("shortest_stay"))
    sums.write.mode(mode).parquet(path)
    table = sums.sparkSession.read.schema(sums.schema).parquet(path)
    return StoredSums(table, frozenset(columns), table.count())
