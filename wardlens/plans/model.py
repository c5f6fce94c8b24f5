"""Named dimensions, metrics and filters, composed into star-join aggregation plans.

A query names dimensions, metrics and filters; ``cube_query`` joins the fact
only to the dimension tables those names use (each once, by key, inner), lets
Catalyst push the filters into the scans, aggregates with partial (map-side)
aggregation, and sorts with a deterministic tie-break.  Dimension tables are
small and fixed in size, so Spark's size-checked broadcast join
(``spark.sql.autoBroadcastJoinThreshold``, re-checked at run time by adaptive
execution) ships them to the fact scan; a dimension above the threshold falls
back to a shuffle join on its own.

Grouping is by attribute values, not by keys: dimension rows that share an
attribute value merge into one group, and NULL is a group of its own.
Holistic metrics (the exact median) are computed by
``wardlens.functions.quantiles`` and joined on the group keys, so that a hot
group never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.functions.numbers import safe_ratio
from wardlens.functions.quantiles import MEDIAN_RANKS, bracket_sketch, exact_median
from wardlens.sources.tables import DIMENSION_TABLES, FACT_TABLE

FACT = "fact"


@dataclass(frozen=True)
class Dimension:
    """A groupable attribute: ``column`` of ``table`` (``fact`` for columns stored on the fact)."""

    table: str
    column: str


@dataclass(frozen=True)
class Metric:
    """An aggregate over the joined rows.

    ``build`` returns an aggregate Column; ``holistic`` metrics instead name the
    measure column whose exact median is wanted.
    """

    build: Callable[[], Column] | None = None
    holistic: str | None = None


@dataclass(frozen=True)
class Between:
    """Inclusive range filter; either end may be None (open)."""

    low: Any = None
    high: Any = None


@dataclass(frozen=True)
class Contains:
    """Case-insensitive literal substring filter ('%' and '_' are ordinary characters)."""

    text: str


def _dims() -> dict[str, Dimension]:
    d: dict[str, Dimension] = {}
    for c in ["hospital_id", "permanent_facility_id", "facility_name", "operating_certificate_number",
              "hospital_service_area", "hospital_county"]:
        d[c] = Dimension("dim_hospital", c)
    for c in ["patient_demo_id", "age_group", "gender", "race", "ethnicity", "zip_code_3digits"]:
        d[c] = Dimension("dim_patient", c)
    for c in ["diagnosis_id", "ccsr_diagnosis_code", "ccsr_diagnosis_description"]:
        d[c] = Dimension("dim_diagnosis", c)
    for c in ["procedure_id", "ccsr_procedure_code", "ccsr_procedure_description"]:
        d[c] = Dimension("dim_procedure", c)
    for c in ["drg_id", "apr_drg_code", "apr_drg_description", "apr_mdc_code", "apr_mdc_description", "apr_severity_code",
              "apr_severity_description", "apr_risk_of_mortality", "apr_medical_surgical_description"]:
        d[c] = Dimension("dim_drg", c)
    for c in ["payment_id", "payment_typology_1", "payment_typology_2", "payment_typology_3"]:
        d[c] = Dimension("dim_payment", c)
    for c in ["discharge_year", "type_of_admission", "patient_disposition", "emergency_department_indicator"]:
        d[c] = Dimension(FACT, c)
    return d


DIMENSIONS: dict[str, Dimension] = _dims()

# Short names accepted for the dimensions (output columns keep the name asked for).
DIMENSION_ALIASES = {
    "hospital": "hospital_id",
    "hospital_name": "facility_name",
    "hospital_area": "hospital_service_area",
    "zip_code": "zip_code_3digits",
    "diagnosis_code": "ccsr_diagnosis_code",
    "diagnosis_desc": "ccsr_diagnosis_description",
    "procedure_code": "ccsr_procedure_code",
    "procedure_desc": "ccsr_procedure_description",
    "drg_code": "apr_drg_code",
    "drg_desc": "apr_drg_description",
    "mdc_code": "apr_mdc_code",
    "mdc_desc": "apr_mdc_description",
    "severity_code": "apr_severity_code",
    "severity_desc": "apr_severity_description",
    "risk_mortality": "apr_risk_of_mortality",
    "medical_surgical": "apr_medical_surgical_description",
    "payment_type": "payment_typology_1",
    "payment_type_2": "payment_typology_2",
    "payment_type_3": "payment_typology_3",
    "year": "discharge_year",
    "admission_type": "type_of_admission",
    "disposition": "patient_disposition",
    "ed_indicator": "emergency_department_indicator",
}


def _sum(c: str) -> Callable[[], Column]:
    return lambda: F.sum(c)


def _avg(c: str) -> Callable[[], Column]:
    return lambda: F.avg(F.col(c).cast("double"))


# The twelve registered metrics.  Averages are doubles over non-NULL values;
# money sums stay exact decimals; ratios are ratios of sums, NULL on a zero divisor.
METRICS: dict[str, Metric] = {
    "cases": Metric(lambda: F.count(F.lit(1))),
    "total_charges": Metric(_sum("total_charges")),
    "avg_charges": Metric(_avg("total_charges")),
    "median_charges": Metric(holistic="total_charges"),
    "total_costs": Metric(_sum("total_costs")),
    "avg_costs": Metric(_avg("total_costs")),
    "cost_ratio": Metric(lambda: safe_ratio(F.sum("total_costs"), F.sum("total_charges"))),
    "total_stay": Metric(lambda: F.sum(F.col("length_of_stay").cast("double"))),
    "avg_stay": Metric(_avg("length_of_stay")),
    "max_stay": Metric(lambda: F.max(F.col("length_of_stay").cast("double"))),
    "min_stay": Metric(lambda: F.min(F.col("length_of_stay").cast("double"))),
    "charges_per_day": Metric(
        lambda: safe_ratio(F.sum("total_charges"), F.sum(F.col("length_of_stay").cast("double")))
    ),
}

# Bounds on the discharge year, as separate filter names.
RANGE_FILTERS = {"year_start": ("discharge_year", ">="), "year_end": ("discharge_year", "<=")}


@dataclass
class StarModel:
    """The fact table and its dimension tables, keyed by table name.

    ``sums`` are stored sums of the same star (see ``wardlens.plans.sums``); queries that they can answer don't read the fact.
    """

    fact: DataFrame
    dims: dict[str, DataFrame]
    keys: dict[str, str] = field(default_factory=lambda: dict(DIMENSION_TABLES))
    sums: Sequence[Any] = ()

    def resolve(self, name: str) -> Dimension:
        canonical = DIMENSION_ALIASES.get(name, name)
        if canonical not in DIMENSIONS:
            raise ValueError(f"unknown dimension: {name}")
        return DIMENSIONS[canonical]


def star_model(tables: Mapping[str, DataFrame]) -> StarModel:
    """A model over a mapping of table name -> DataFrame (as from ``read_star``)."""
    return StarModel(fact=tables[FACT_TABLE], dims={k: v for k, v in tables.items() if k in DIMENSION_TABLES})


def validate(model: StarModel, dimensions: Sequence[str], metrics: Sequence[str], filters: Mapping[str, Any]) -> None:
    """Raise ``ValueError`` naming every unknown dimension, metric or filter."""
    bad_dims = [d for d in dimensions if DIMENSION_ALIASES.get(d, d) not in DIMENSIONS]
    bad_metrics = [m for m in metrics if m not in METRICS]
    bad_filters = [f for f in filters if f not in RANGE_FILTERS and DIMENSION_ALIASES.get(f, f) not in DIMENSIONS]
    problems = []
    if bad_dims:
        problems.append(f"unknown dimension(s): {bad_dims}")
    if bad_metrics:
        problems.append(f"unknown metric(s): {bad_metrics}")
    if bad_filters:
        problems.append(f"unknown filter(s): {bad_filters}")
    if problems:
        raise ValueError("; ".join(problems))


def _predicate(column: Column, value: Any) -> Column:
    if value is None:
        return column.isNull()
    if isinstance(value, Between):
        conds = []
        if value.low is not None:
            conds.append(column >= F.lit(value.low))
        if value.high is not None:
            conds.append(column <= F.lit(value.high))
        return _and(conds) if conds else F.lit(True)
    if isinstance(value, Contains):
        return F.lower(column).contains(F.lit(value.text.lower()))
    if isinstance(value, (list, tuple, set, frozenset)):
        values = list(value)
        non_null = [v for v in values if v is not None]
        cond = column.isin(*non_null) if non_null else F.lit(False)
        return cond | column.isNull() if len(non_null) < len(values) else cond
    return column == F.lit(value)


def _and(conds: Sequence[Column]) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


def matching(filters: Mapping[str, Any], physical: Callable[[str], Column]) -> list[Column]:
    """One condition per filter, on the columns that ``physical`` gives for the dimension names."""
    conds = []
    for name, value in filters.items():
        if name in RANGE_FILTERS:
            col_name, op = RANGE_FILTERS[name]
            c = physical(col_name)
            conds.append(c >= F.lit(value) if op == ">=" else c <= F.lit(value))
        else:
            conds.append(_predicate(physical(name), value))
    return conds


def joined_rows(model: StarModel, columns: Sequence[str], filters: Mapping[str, Any] | None = None) -> DataFrame:
    """Fact rows joined (inner, by key) to exactly the dimension tables the named columns and
    filters use, filtered.  Named dimension columns appear under the names asked for; the fact's
    measure columns stay available."""
    filters = dict(filters or {})
    validate(model, columns, [], filters)
    tables: list[str] = []
    for name in list(columns) + [f for f in filters if f not in RANGE_FILTERS]:
        t = model.resolve(name).table
        if t != FACT and t not in tables:
            tables.append(t)
    df = model.fact
    for t in sorted(tables):
        key = model.keys[t]
        wanted = sorted({DIMENSIONS[DIMENSION_ALIASES.get(n, n)].column for n in list(columns) + list(filters)
                         if n not in RANGE_FILTERS and model.resolve(n).table == t} - {key})
        dim = model.dims[t].select(key, *[F.col(c).alias(f"{t}__{c}") for c in wanted])
        df = df.join(dim, key, "inner")

    def physical(name: str) -> Column:
        d = model.resolve(name)
        if d.table == FACT:
            return F.col(d.column)
        if d.column == model.keys[d.table]:
            return F.col(d.column)
        return F.col(f"{d.table}__{d.column}")

    conds = matching(filters, physical)
    if conds:
        df = df.where(_and(conds))
    keep = [physical(n).alias(n) for n in columns]
    measures = [c for c in model.fact.columns if c not in {n for n in columns}]
    return df.select(*keep, *measures)


def cube_query(
    model: StarModel,
    dimensions: Sequence[str],
    metrics: Sequence[str],
    filters: Mapping[str, Any] | None = None,
    sort: str | None = None,
    order: str = "desc",
    limit: int | None = None,
    offset: int | None = None,
) -> DataFrame:
    """Aggregate the named metrics over the named dimensions.

    ``sort`` may name any selected metric or dimension (default: the first
    metric); ``order`` is ``asc`` or ``desc``.  NULLs sort first ascending and
    last descending; ties are broken by the dimensions ascending, NULL first.
    ``limit``/``offset`` cut the sorted result.  Without dimensions the result
    is one row over all matching rows.
    """
    filters = dict(filters or {})
    dimensions, metrics = list(dimensions), list(metrics)
    validate(model, dimensions, metrics, filters)
    if order not in ("asc", "desc"):
        raise ValueError(f"order must be 'asc' or 'desc', not {order!r}")
    if not metrics:
        raise ValueError("at least one metric is required")
    plain = [m for m in metrics if METRICS[m].holistic is None]
    holistic = [m for m in metrics if METRICS[m].holistic is not None]
    sums = min((s for s in model.sums if s.answers(dimensions, metrics, filters)), key=lambda s: s.size, default=None)
    rows = sums.rows(dimensions, filters) if sums else joined_rows(model, dimensions, filters)
    aggs = [(sums.metric(m) if sums else METRICS[m].build()).alias(m) for m in plain] or [F.count(F.lit(1)).alias("_rows")]
    # The first pass of each exact median (count and sketch) rides along in the main aggregation.
    for i, m in enumerate(holistic):
        n, pa = bracket_sketch(F.col(METRICS[m].holistic), MEDIAN_RANKS)
        aggs += [n.alias(f"_n{i}"), pa.alias(f"_pa{i}")]
    out = rows.groupBy(*dimensions).agg(*aggs)
    for i, m in enumerate(holistic):
        sketch = out.select(*dimensions, F.col(f"_n{i}").alias("n"), F.col(f"_pa{i}").alias("_pa"))
        med = exact_median(rows, dimensions, METRICS[m].holistic, name=m, sketch=sketch).drop("n")
        out = _left_join_null_safe(out, med, dimensions)
    out = out.select(*dimensions, *metrics)
    if sort is None and not dimensions:
        return out
    sort = sort or metrics[0]
    if sort not in metrics and sort not in dimensions:
        raise ValueError(f"sort must name a selected metric or dimension, not {sort!r}")
    primary = F.col(sort).desc_nulls_last() if order == "desc" else F.col(sort).asc_nulls_first()
    out = out.orderBy(primary, *[F.col(d).asc_nulls_first() for d in dimensions if d != sort])
    if offset:
        out = out.offset(offset)
    if limit:
        out = out.limit(limit)
    return out


def _left_join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    if not keys:
        return left.join(right, F.lit(True), "left")
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = _and([left[k].eqNullSafe(renamed[f"_r_{k}"]) for k in keys])
    return left.join(renamed, cond, "left").drop(*[f"_r_{k}" for k in keys])
