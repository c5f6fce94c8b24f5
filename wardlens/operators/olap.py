"""OLAP operators: dimension combination, metric groups, drill-down, time roll-up,
pivots, summaries and dimension profiles.

All are thin compositions over ``cube_query``: the heavy lifting is one
star-join aggregation per call, and every post-step (growth, shares, nesting)
runs on the aggregated rows inside the same plan.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlens.functions.numbers import pct, round_half_up, safe_ratio
from wardlens.functions.quantiles import exact_median
from wardlens.plans.model import METRICS, StarModel, cube_query, joined_rows, validate


def dimension_combine(
    model: StarModel,
    dimensions: Sequence[str],
    metrics: Sequence[str],
    filters: Mapping[str, Any] | None = None,
    sort: str | None = None,
    order: str = "desc",
    limit: int = 100,
) -> DataFrame:
    """Aggregate over a combination of dimensions; at least one dimension and one metric."""
    if not dimensions:
        raise ValueError("at least one dimension is required")
    return cube_query(model, dimensions, metrics, filters, sort=sort, order=order, limit=limit)


def metric_switch(
    model: StarModel,
    dimensions: Sequence[str],
    groups: Mapping[str, Sequence[str]],
    filters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Several named metric groups from one aggregation; each group becomes a struct column.

    The union of all groups' metrics is computed once, so a metric shared by
    two groups has the same value in both.
    """
    wanted: list[str] = []
    for ms in groups.values():
        for m in ms:
            if m not in wanted:
                wanted.append(m)
    flat = cube_query(model, dimensions, wanted, filters)
    nested = [F.struct(*[F.col(m) for m in ms]).alias(g) for g, ms in groups.items()]
    return flat.select(*dimensions, *nested)


def drill_path(
    model: StarModel,
    path: Sequence[tuple[str, Any]],
    drill_to: str,
    metrics: Sequence[str],
    filters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Fix each (dimension, value) of the path by exact equality, then group by ``drill_to``.

    A NULL value in the data never equals a fixed value.
    """
    merged = dict(filters or {})
    for level, value in path:
        if value is None:
            raise ValueError(f"drill value for {level} must not be None")
        if level in merged:
            raise ValueError(f"{level} is fixed twice")
        merged[level] = value
    return cube_query(model, [drill_to], metrics, merged)


def drill_down(
    model: StarModel,
    level: str,
    value: Any,
    drill_to: str,
    metrics: Sequence[str],
    filters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Fix one dimension value and break the matching rows down by another dimension."""
    return drill_path(model, [(level, value)], drill_to, metrics, filters)


def time_rollup(
    model: StarModel,
    metrics: Sequence[str],
    filters: Mapping[str, Any] | None = None,
    compare_previous: bool = False,
    period: str = "discharge_year",
) -> DataFrame:
    """Roll up to periods; optionally add ``growth_<metric>`` against the previous period present.

    Growth = (current - previous) / previous * 100, rounded half up to 2
    places; NULL for the first period or a previous value of 0 or NULL.  The
    ordered window runs over the aggregated periods only (a handful of rows).
    """
    out = cube_query(model, [period], metrics, filters, sort=period, order="asc")
    if not compare_previous:
        return out
    w = Window.orderBy(period)
    growth = []
    for m in metrics:
        prev = F.lag(m).over(w)
        growth.append(round_half_up(safe_ratio(F.col(m) - prev, prev) * F.lit(100), 2).alias(f"growth_{m}"))
    return out.select(*out.columns, *growth)


def timestamp_rollup(
    fact: DataFrame,
    ts_col: str,
    level: str,
    aggs: Mapping[str, Column],
    compare_previous: bool = False,
) -> DataFrame:
    """Roll a table up to calendar periods of a timestamp column (``year``, ``quarter`` or
    ``month``; ``period`` = the period's first instant) with optional ``growth_<name>``
    against the previous period present.  The ordered window sees one row per period."""
    if level not in ("year", "quarter", "month"):
        raise ValueError(f"unknown period level: {level}")
    rows = fact.withColumn("period", F.date_trunc(level, F.col(ts_col)))
    out = rows.where(F.col("period").isNotNull()).groupBy("period").agg(*[c.alias(n) for n, c in aggs.items()])
    if not compare_previous:
        return out.orderBy("period")
    w = Window.orderBy("period")
    growth = [
        round_half_up(safe_ratio(F.col(n) - F.lag(n).over(w), F.lag(n).over(w)) * F.lit(100), 2).alias(f"growth_{n}")
        for n in aggs
    ]
    return out.select("period", *aggs.keys(), *growth)


def calendar_change(model: StarModel, metrics: Sequence[str], filters: Mapping[str, Any] | None = None) -> DataFrame:
    """Year-on-year change against the calendar year before (no carrying across gaps):
    ``yoy_<metric>`` = (value - value of year-1) / value of year-1 * 100, rounded half up to 2."""
    cur = cube_query(model, ["discharge_year"], metrics, filters, sort="discharge_year", order="asc")
    prev = cur.select((F.col("discharge_year") + 1).alias("discharge_year"), *[F.col(m).alias(f"_prev_{m}") for m in metrics])
    joined = cur.join(prev, "discharge_year", "left")
    yoy = [
        round_half_up(safe_ratio(F.col(m) - F.col(f"_prev_{m}"), F.col(f"_prev_{m}")) * F.lit(100), 2).alias(f"yoy_{m}")
        for m in metrics
    ]
    return joined.select("discharge_year", *metrics, *yoy)


def pivot_long(model: StarModel, row: str, col: str, metric: str = "cases", filters: Mapping[str, Any] | None = None) -> DataFrame:
    """One row per present (row, col) pair with the metric."""
    return cube_query(model, [row, col], [metric], filters, sort=row, order="asc")


def pivot_wide(
    model: StarModel,
    row: str,
    col: str,
    metric: str = "cases",
    filters: Mapping[str, Any] | None = None,
    values: Sequence[Any] | None = None,
) -> DataFrame:
    """A matrix: one row per ``row`` value, one column per ``col`` value; missing cells NULL.

    Rows without a ``col`` value are in column ``Missing``.  ``values`` restricts
    the columns to those named, and spares Spark the job that finds them.
    """
    cells = cube_query(model, [row, col], [metric], filters).withColumn(col, F.coalesce(F.col(col).cast("string"), F.lit("Missing")))
    grouped = cells.groupBy(row)
    pivoted = grouped.pivot(col, list(values)) if values is not None else grouped.pivot(col)
    return pivoted.agg(F.max(metric)).orderBy(F.col(row).asc_nulls_first())


def summary(model: StarModel, metrics: Sequence[str] | None = None, filters: Mapping[str, Any] | None = None) -> DataFrame:
    """All (or the named) metrics over the filtered rows, as one row."""
    return cube_query(model, [], list(metrics or METRICS), filters)


def share_of_total(df: DataFrame, measure: str, name: str = "percentage", places: int = 2, total: Column | None = None) -> DataFrame:
    """Append ``measure * 100 / total`` rounded half up.  ``total`` defaults to the sum of
    ``measure`` over all rows of ``df`` (an aggregated, small frame), as a scalar subquery."""
    if total is None:
        total = df.select(F.sum(measure)).scalar()
    return df.withColumn(name, pct(F.col(measure), total, places))


def dimension_values(df: DataFrame, column: str) -> DataFrame:
    """Distinct values of one column, ascending, NULL first (once) if present."""
    return df.select(column).distinct().orderBy(F.col(column).asc_nulls_first())


def dimension_profile(tables: Mapping[str, DataFrame], columns: Mapping[str, Sequence[str]], n_samples: int = 10) -> DataFrame:
    """Per text column: distinct values (NULL counting as one when present) and the
    ``n_samples`` smallest distinct non-NULL values in code-point order.

    Each table is unpivoted into (dimension, value) pairs and reduced to its
    distinct pairs by partial aggregation; counts and the per-dimension top-k
    (limited map-side) come from those pairs.
    """
    parts = []
    for table, cols in columns.items():
        df = tables[table]
        pairs = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("dimension"), F.col(c).cast("string").alias("v"))
                                              for c in cols])).alias("p")).select("p.*")
        parts.append(pairs.groupBy("dimension", "v").agg(F.lit(1).alias("_one")).drop("_one"))
    distinct = parts[0]
    for p in parts[1:]:
        distinct = distinct.unionByName(p)
    counts = distinct.groupBy("dimension").agg(F.count(F.lit(1)).alias("distinct_values"))
    w = Window.partitionBy("dimension").orderBy("v")
    samples = (
        distinct.where(F.col("v").isNotNull())
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") <= n_samples)
        .groupBy("dimension")
        .agg(F.array_sort(F.collect_list("v")).alias("sample"))
    )
    out = counts.join(samples, "dimension", "left")
    return out.select(
        "dimension", "distinct_values", F.coalesce(F.col("sample"), F.array().cast("array<string>")).alias("sample")
    )


def case_detail(
    model: StarModel,
    columns: Sequence[str],
    filters: Mapping[str, Any] | None = None,
    limit: int = 100,
    measures: Sequence[str] = ("length_of_stay", "total_charges"),
) -> DataFrame:
    """Individual fact rows with dimension labels, the ``limit`` smallest fact ids."""
    rows = joined_rows(model, columns, filters)
    return rows.select("fact_id", *columns, *measures).orderBy("fact_id").limit(limit)


def two_value_compare(
    model: StarModel,
    dimension: str,
    a: Any,
    b: Any,
    by: str,
    filters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Side a (``dimension == a``) against side b broken down by ``by``: cases and average charge
    per side with their differences.  Conditional aggregation: one pass, one shuffle."""
    rows = joined_rows(model, [dimension, by], {**dict(filters or {}), dimension: [a, b]})
    side_a, side_b = F.col(dimension) == F.lit(a), F.col(dimension) == F.lit(b)
    charge = F.col("total_charges").cast("double")
    out = rows.groupBy(by).agg(
        F.count_if(side_a).alias("cases_a"),
        F.count_if(side_b).alias("cases_b"),
        F.avg(F.when(side_a, charge)).alias("avg_charges_a"),
        F.avg(F.when(side_b, charge)).alias("avg_charges_b"),
    )
    return out.select(
        "*",
        (F.col("cases_a") - F.col("cases_b")).alias("cases_diff"),
        (F.col("avg_charges_a") - F.col("avg_charges_b")).alias("avg_charges_diff"),
    )


def ranked_shares(df: DataFrame, shares: Mapping[str, tuple[str, Column | None]], rank_by: str, rank_name: str) -> DataFrame:
    """Append share columns and a competition rank (1 + groups with a strictly larger value;
    NULL values rank last and tie with each other).  ``shares`` maps an output name to
    (measure, total); a total of None means the sum of the measure over ``df``.  Runs on
    aggregated rows, so the unpartitioned rank window sees one row per group."""
    out = df
    for name, (measure, total) in shares.items():
        out = share_of_total(out, measure, name, total=total)
    w = Window.orderBy(F.col(rank_by).desc_nulls_last())
    return out.withColumn(rank_name, F.rank().over(w))


def expense_summary(model: StarModel, filters: Mapping[str, Any] | None = None, measure: str = "total_charges") -> DataFrame:
    """Headline figures of a money measure over non-NULL values: n, exact total, average,
    exact median, minimum and maximum as stored."""
    rows = joined_rows(model, [], filters) if filters else model.fact
    head = rows.where(F.col(measure).isNotNull()).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(measure).alias("total"),
        F.avg(F.col(measure).cast("double")).alias("average"),
        F.min(measure).alias("minimum"),
        F.max(measure).alias("maximum"),
    )
    med = exact_median(rows, [], measure).select("median")
    return head.join(med, F.lit(True), "left").select("n", "total", "average", "median", "minimum", "maximum")
