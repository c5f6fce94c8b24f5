"""Case-mix (DRG) operators: cost and stay rankings, mortality-risk comparison,
case-mix index, outlier detection over group averages and headline totals.

Each computes its groups with one star-join aggregation; statistics over the
groups (shares, index, quartiles) are joined back as one-row frames, so the
whole computation stays one distributed plan.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.functions.numbers import pct, round_half_up, safe_ratio
from wardlens.operators.olap import share_of_total
from wardlens.plans.model import METRICS, StarModel, cube_query, joined_rows

# Grouping choices for the case-mix operators.
GROUPINGS = {
    "drg": ["apr_drg_code", "apr_drg_description"],
    "drg_mdc": ["apr_drg_code", "apr_drg_description", "apr_mdc_code", "apr_mdc_description"],
    "severity": ["apr_severity_code", "apr_severity_description"],
    "severity_desc": ["apr_severity_description"],
    "risk_mortality": ["apr_risk_of_mortality"],
    "mdc": ["apr_mdc_code", "apr_mdc_description"],
    "diagnosis": ["ccsr_diagnosis_code", "ccsr_diagnosis_description"],
    "hospital": ["facility_name", "hospital_service_area"],
    "hospital_id": ["hospital_id", "facility_name"],
}


def _group(group_by: str | Sequence[str]) -> list[str]:
    if isinstance(group_by, str):
        if group_by not in GROUPINGS:
            raise ValueError(f"unknown grouping: {group_by}")
        return GROUPINGS[group_by]
    return list(group_by)


def drg_cost_ranking(
    model: StarModel,
    metrics: Sequence[str] = ("cases", "total_charges", "avg_charges"),
    filters: Mapping[str, Any] | None = None,
    limit: int = 20,
    order: str = "desc",
    sort_by: str | None = None,
) -> DataFrame:
    """DRGs (code, description, MDC code and description) ranked by ``sort_by`` (default the first metric)."""
    return cube_query(model, GROUPINGS["drg_mdc"], metrics, filters, sort=sort_by or metrics[0], order=order, limit=limit)


def stay_comparison(
    model: StarModel,
    group_by: str | Sequence[str] = "drg",
    metrics: Sequence[str] = ("avg_stay", "max_stay", "cases"),
    filters: Mapping[str, Any] | None = None,
    limit: int = 20,
) -> DataFrame:
    """Length of stay compared across groups, longest average stay first."""
    sort = "avg_stay" if "avg_stay" in metrics else metrics[0]
    return cube_query(model, _group(group_by), metrics, filters, sort=sort, order="desc", limit=limit)


def mortality_risk(
    model: StarModel,
    group_by: str | Sequence[str] = "risk_mortality",
    metrics: Sequence[str] = ("cases", "avg_charges", "avg_stay"),
    filters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Groups with their metrics and ``percentage`` = cases * 100 / cases of all groups shown."""
    wanted = list(metrics) if "cases" in metrics else ["cases", *metrics]
    out = cube_query(model, _group(group_by), wanted, filters)
    return share_of_total(out, "cases", "percentage")


def level_distribution(model: StarModel, dimension: str, filters: Mapping[str, Any] | None = None) -> DataFrame:
    """Cases per level of one dimension, with ``percentage`` of all fact rows (joined or not)."""
    out = cube_query(model, [dimension], ["cases"], filters)
    all_rows = model.fact
    if filters:
        all_rows = joined_rows(model, [], {k: v for k, v in filters.items()})
    total = all_rows.select(F.count(F.lit(1))).scalar()
    return out.withColumn("percentage", pct(F.col("cases"), total))


def cmi_ranking(
    model: StarModel,
    group_by: str | Sequence[str] = "hospital",
    filters: Mapping[str, Any] | None = None,
    limit: int = 20,
    order: str = "desc",
) -> DataFrame:
    """Charge-based case-mix index per group.

    overall_avg = sum of all groups' charges / all groups' cases (rows with NULL
    charges count in the divisor only); cmi = avg_charges / overall_avg rounded
    half up to 4 places (0 when overall_avg is not above 0);
    weight_contribution = cases / all cases * the rounded cmi, rounded to 4.
    Sorted by cmi (NULL last), then cases descending, then the group columns.
    """
    keys = _group(group_by)
    groups = cube_query(model, keys, ["cases", "avg_charges", "total_charges"], filters)
    totals = groups.agg(F.sum("total_charges").alias("_charges"), F.sum("cases").alias("_cases"))
    overall = safe_ratio(F.col("_charges"), F.col("_cases"))
    cmi = F.when(overall.isNull() | (overall <= 0), F.when(F.col("avg_charges").isNotNull(), F.lit(0.0))).otherwise(
        round_half_up(F.col("avg_charges") / overall, 4)
    )
    out = (
        groups.crossJoin(F.broadcast(totals))
        .withColumn("cmi", cmi)
        .withColumn("weight_contribution", round_half_up(safe_ratio(F.col("cases"), F.col("_cases")) * F.col("cmi"), 4))
        .drop("_charges", "_cases")
    )
    first = F.col("cmi").desc_nulls_last() if order == "desc" else F.col("cmi").asc_nulls_last()
    return out.orderBy(first, F.col("cases").desc(), *[F.col(k).asc_nulls_first() for k in keys]).limit(limit)


def _group_values(model: StarModel, metric: str, keys: Sequence[str], filters: Mapping[str, Any] | None) -> DataFrame:
    if metric not in METRICS or METRICS[metric].holistic is not None and metric != "median_charges":
        raise ValueError(f"unknown metric: {metric}")
    metrics = ["cases"] if metric == "cases" else ["cases", metric]
    out = cube_query(model, keys, metrics, filters).withColumn("value", F.col(metric).cast("double"))
    return out.where(F.col("value").isNotNull()).select(*keys, "cases", "value")


def _group_stats(values: DataFrame, threshold: float) -> DataFrame:
    """One row over the group values: n, mean, sample std (0 for one group), exact median,
    index quartiles and fences.

    There is one value per group of dimension attributes, so the set is bounded
    by the dimension tables, not by the fact: it is sorted as one array and read
    by index, inside the same plan as the aggregation that produced it.
    """
    agg = values.agg(
        F.count(F.lit(1)).alias("groups"),
        F.avg("value").alias("mean"),
        F.coalesce(F.stddev_samp("value"), F.lit(0.0)).alias("std"),
        F.array_sort(F.collect_list("value")).alias("_sorted"),
    ).where(F.col("groups") > 0)
    n = F.col("groups")

    def at(index: Column) -> Column:
        return F.element_at(F.col("_sorted"), (index + 1).cast("int"))

    q1 = F.when(n < 4, at(F.lit(0))).otherwise(at(F.floor(n / 4)))
    q3 = F.when(n < 4, at(n - 1)).otherwise(at(F.floor(n * 3 / 4)))
    median = (at(F.floor((n - 1) / 2)) + at(F.ceil((n - 1) / 2))) / 2
    iqr = F.col("q3") - F.col("q1")
    return (
        agg.select("groups", "mean", "std", q1.alias("q1"), q3.alias("q3"), median.alias("median"))
        .withColumn("lower_fence", F.col("q1") - F.lit(threshold) * iqr)
        .withColumn("upper_fence", F.col("q3") + F.lit(threshold) * iqr)
    )


def outliers(
    model: StarModel,
    metric: str = "avg_charges",
    group_by: str | Sequence[str] = "drg",
    method: str = "iqr",
    threshold: float = 1.5,
    filters: Mapping[str, Any] | None = None,
    limit: int = 50,
) -> DataFrame:
    """Groups whose metric value is an outlier among all group values.

    iqr: below q1 - t*iqr ('low') or above q3 + t*iqr ('high'), quartiles
    picked by index.  zscore: |value - mean| / std > t with a sample std > 0.
    deviation = value - mean rounded half up to 2; the ``limit`` flagged groups
    with the largest |deviation| are returned.
    """
    if method not in ("iqr", "zscore"):
        raise ValueError(f"unknown method: {method}")
    keys = _group(group_by)
    values = _group_values(model, metric, keys, filters)
    stats = _group_stats(values, threshold)
    v = F.col("value")
    if method == "iqr":
        kind = F.when(v < F.col("lower_fence"), F.lit("low")).when(v > F.col("upper_fence"), F.lit("high"))
    else:
        far = (F.col("std") > 0) & (F.abs(v - F.col("mean")) / F.col("std") > F.lit(threshold))
        kind = F.when(far, F.when(v > F.col("mean"), F.lit("high")).otherwise(F.lit("low")))
    flagged = (
        values.crossJoin(F.broadcast(stats))
        .withColumn("outlier_type", kind)
        .withColumn("deviation", round_half_up(v - F.col("mean"), 2))
        .where(F.col("outlier_type").isNotNull())
    )
    return (
        flagged.orderBy(F.abs("deviation").desc(), *[F.col(k).asc_nulls_first() for k in keys])
        .limit(limit)
        .select(*keys, "cases", "value", "outlier_type", "deviation")
    )


def outlier_statistics(
    model: StarModel,
    metric: str = "avg_charges",
    group_by: str | Sequence[str] = "drg",
    threshold: float = 1.5,
    filters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """The statistics behind ``outliers`` as one row (no row when there are no groups)."""
    keys = _group(group_by)
    values = _group_values(model, metric, keys, filters)
    stats = _group_stats(values, threshold)
    v = F.col("value")
    counted = values.crossJoin(F.broadcast(stats)).agg(
        F.count_if((v < F.col("lower_fence")) | (v > F.col("upper_fence"))).alias("outliers")
    )
    def r(c: str):
        return round_half_up(F.col(c), 2).alias(c)

    return stats.crossJoin(counted).select(
        "groups",
        r("mean"),
        r("median"),
        r("std"),
        r("q1"),
        r("q3"),
        r("lower_fence"),
        r("upper_fence"),
        "outliers",
        (F.col("groups") - F.col("outliers")).alias("normal"),
    )


def drg_summary(model: StarModel, filters: Mapping[str, Any] | None = None) -> DataFrame:
    """Distinct DRG codes known to the DRG dimension and headline totals over the fact."""
    drgs = model.dims["dim_drg"].agg(F.count_distinct("apr_drg_code").alias("total_drg"))
    rows = joined_rows(model, [], filters) if filters else model.fact
    totals = rows.agg(
        F.count(F.lit(1)).alias("total_cases"),
        F.sum("total_charges").alias("total_charges"),
        round_half_up(F.avg(F.col("length_of_stay").cast("double")), 2).alias("avg_stay"),
    )
    return drgs.crossJoin(totals)


def department_performance(model: StarModel, filters: Mapping[str, Any] | None = None) -> DataFrame:
    """Per MDC: cases, average charge and stay, and cases per mortality-risk level as a map.

    Two-level aggregation: (MDC, risk) counts first, then one map per MDC --
    the map has at most one entry per risk level.
    """
    rows = joined_rows(model, ["apr_mdc_description", "apr_risk_of_mortality"], filters)
    main = rows.groupBy("apr_mdc_description").agg(
        F.count(F.lit(1)).alias("cases"),
        F.avg(F.col("total_charges").cast("double")).alias("avg_charges"),
        F.avg(F.col("length_of_stay").cast("double")).alias("avg_stay"),
    )
    risk = (
        rows.where(F.col("apr_risk_of_mortality").isNotNull())
        .groupBy("apr_mdc_description", "apr_risk_of_mortality")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("apr_mdc_description")
        .agg(F.map_from_entries(F.collect_list(F.struct("apr_risk_of_mortality", "n"))).alias("risk_cases"))
    )
    r = risk.withColumnRenamed("apr_mdc_description", "_mdc")
    joined = main.join(r, main["apr_mdc_description"].eqNullSafe(r["_mdc"]), "left").drop("_mdc")
    return joined.withColumn("risk_cases", F.coalesce("risk_cases", F.create_map().cast("map<string,bigint>")))
