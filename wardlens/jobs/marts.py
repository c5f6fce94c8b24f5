"""Derived tables over the discharge star: the flat table, the aggregate store and the hospital benchmark."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.jobs.common import star, table, tables
from wardlens.operators import marts
from wardlens.operators.snapshots import sync_years
from wardlens.operators.warehouse import WAREHOUSE_DIMENSIONS, write_partitioned
from wardlens.plans.model import DIMENSIONS, FACT, cube_query
from wardlens.plans.sums import write_sums
from wardlens.session import new_work_dir, stored
from wardlens.sources.delivery import DELIVERY_FIELDS

# Delivered fields with another name in the warehouse.
RENAMED = {"apr_severity_of_illness_code": "apr_severity_code", "apr_severity_of_illness_description": "apr_severity_description"}
WIDE_COLUMNS = {f.lower(): RENAMED.get(f.lower(), f.lower()) for f in DELIVERY_FIELDS}
DIMENSION_KEYS = {name: spec[2] for name, spec in WAREHOUSE_DIMENSIONS.items()}


def wide_table_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """The star as one flat table in the delivery's columns, for ad-hoc queries and tracing, written partitioned by discharge year."""
    rows = marts.flat_rows(tables(spark, data_dir), DIMENSION_KEYS).select("fact_id", *[F.col(c).alias(name) for name, c in WIDE_COLUMNS.items()])
    stored = write_partitioned(rows, f"{new_work_dir(spark, 'wide_table')}/discharges", "discharge_year")
    return stored.select(*rows.columns)


WIDE_TABLE_BUILD_SQL = f"""
SELECT fact_id, {", ".join(f"{c} AS {name}" for name, c in WIDE_COLUMNS.items())}
FROM discharge_fact {" ".join(f"LEFT JOIN {name} USING ({key})" for name, key in DIMENSION_KEYS.items())}
"""

STORE_DIMENSIONS = {"hospital": "facility_name", "disease": "ccsr_diagnosis_description", "department": "apr_mdc_description", "age_group": "age_group",
                    "gender": "gender", "severity": "apr_severity_description", "admission_type": "type_of_admission"}
STORE_TABLES = ["dim_hospital", "dim_patient", "dim_diagnosis", "dim_drg"]


def aggregate_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sums per value of seven dimensions, year and region, from which rankings are answered without reading the discharges; written."""
    rows = marts.flat_rows(tables(spark, data_dir), {name: DIMENSION_KEYS[name] for name in STORE_TABLES})
    sums = marts.aggregate_store(rows, STORE_DIMENSIONS, {"discharge_year": "discharge_year", "region": "hospital_service_area"})
    path = f"{new_work_dir(spark, 'aggregate_store')}/sums"
    sums.write.parquet(path)
    return spark.read.schema(sums.schema).parquet(path)


AGGREGATE_STORE_SQL = " UNION ALL ".join(f"""
SELECT '{name}' AS dimension, {c} AS value, discharge_year, hospital_service_area AS region, count(*)::BIGINT AS cases,
  count(total_charges)::BIGINT AS charged_cases, coalesce(sum(total_charges), 0)::DECIMAL(22,2) AS total_charges,
  coalesce(sum(total_costs), 0)::DECIMAL(22,2) AS total_costs, count(length_of_stay)::BIGINT AS stay_cases,
  coalesce(sum(length_of_stay), 0)::DOUBLE AS total_stay
FROM discharge_fact {" ".join(f"LEFT JOIN {t} USING ({DIMENSION_KEYS[t]})" for t in STORE_TABLES)} GROUP BY ALL
""" for name, c in STORE_DIMENSIONS.items())


def dashboard_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten leading values of every dimension by five metrics, per year and region and over all, from the stored sums; written."""
    rankings = marts.top_values(aggregate_store(spark, data_dir))
    path = f"{new_work_dir(spark, 'dashboard_rankings')}/rankings"
    rankings.write.parquet(path)
    return spark.read.schema(rankings.schema).parquet(path)


# Straight from the discharges, without the store.
DASHBOARD_RANKINGS_SQL = f"""
WITH f AS (SELECT * FROM discharge_fact {" ".join(f"LEFT JOIN {t} USING ({DIMENSION_KEYS[t]})" for t in STORE_TABLES)}),
v AS ({" UNION ALL ".join(f"SELECT '{name}' AS dimension, {c} AS value, discharge_year AS y, hospital_service_area AS r, total_charges AS c, total_costs AS k, length_of_stay AS s FROM f" for name, c in STORE_DIMENSIONS.items())}),
g AS (SELECT dimension, value, y, r, GROUPING(r) AS all_regions, count(*) AS cases, sum(c) AS c, sum(k) AS k, avg(c::DOUBLE) AS ac, avg(s) AS s
      FROM v GROUP BY GROUPING SETS ((dimension, value, y, r), (dimension, value, y), (dimension, value, r), (dimension, value))),
m AS (SELECT dimension, y AS discharge_year, r AS region, value, unnest(['cases', 'total_charges', 'total_costs', 'avg_charges', 'avg_stay']) AS metric,
        unnest([cases::DOUBLE, coalesce(c, 0)::DOUBLE, coalesce(k, 0)::DOUBLE, ac, s]) AS amount FROM g WHERE all_regions = 1 OR r IS NOT NULL)
SELECT dimension, metric, discharge_year, region,
  (row_number() OVER (PARTITION BY dimension, metric, discharge_year, region ORDER BY amount DESC, value NULLS FIRST))::INTEGER AS rank, value, amount
FROM m WHERE amount IS NOT NULL QUALIFY rank <= 10
"""


def charge_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each region's yearly change in charges: more discharges, costlier kinds of cases, or higher charges for the same kind."""
    rows = marts.flat_rows(tables(spark, data_dir), {name: DIMENSION_KEYS[name] for name in ("dim_hospital", "dim_drg")})
    rows = rows.withColumnRenamed("hospital_service_area", "region")
    return marts.charge_change_drivers(rows, "region", "discharge_year", ["apr_drg_code", "apr_severity_code"], "total_charges")


CHARGE_CHANGE_DRIVERS_SQL = """
WITH g AS (SELECT hospital_service_area AS region, discharge_year AS y, apr_drg_code AS d, apr_severity_code AS s, count(*) AS n, sum(total_charges) AS t
           FROM discharge_fact LEFT JOIN dim_hospital USING (hospital_id) LEFT JOIN dim_drg USING (drg_id) WHERE total_charges IS NOT NULL GROUP BY ALL),
r AS (SELECT region, y, sum(n) AS n, sum(t) AS t FROM g GROUP BY ALL),
p AS (SELECT a.region, a.y, sum(a.n * (a.t::DOUBLE / a.n - b.t::DOUBLE / b.n)) AS price FROM g a JOIN g b
      ON a.region IS NOT DISTINCT FROM b.region AND a.y = b.y + 1 AND a.d IS NOT DISTINCT FROM b.d AND a.s IS NOT DISTINCT FROM b.s GROUP BY ALL),
e AS (SELECT a.region, a.y, (a.t - b.t)::DECIMAL(22,2) AS change, (a.n - b.n)::DOUBLE * b.t::DOUBLE / b.n AS volume
      FROM r a JOIN r b ON a.region IS NOT DISTINCT FROM b.region AND a.y = b.y + 1)
SELECT e.region, e.y AS discharge_year, change, volume AS volume_effect, coalesce(price, 0) AS price_effect,
  change::DOUBLE - volume - coalesce(price, 0) AS mix_effect FROM e LEFT JOIN p ON e.region IS NOT DISTINCT FROM p.region AND e.y = p.y
"""


def bed_census_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients who arrive, leave and stay overnight per hospital and day."""
    fact = table(spark, data_dir, "discharge_fact").select("fact_id", "hospital_id", "length_of_stay")
    return marts.bed_census(fact.join(table(spark, data_dir, "discharge_time"), "fact_id"), "hospital_id", "discharged_at", "length_of_stay")


BED_CENSUS_DAILY_SQL = """
WITH s AS (SELECT hospital_id, discharged_at::DATE AS gone, floor(length_of_stay)::INTEGER AS n FROM discharge_fact JOIN discharge_time USING (fact_id)
           WHERE discharged_at IS NOT NULL AND length_of_stay >= 0 AND isfinite(length_of_stay)),
m AS (SELECT hospital_id, gone - n AS day, 1 AS arrivals, 0 AS departures, 0 AS overnight FROM s
      UNION ALL SELECT hospital_id, gone, 0, 1, 0 FROM s
      UNION ALL SELECT hospital_id, gone - 1 - unnest(range(n))::INTEGER, 0, 0, 1 FROM s)
SELECT hospital_id, day, sum(arrivals)::BIGINT AS arrivals, sum(departures)::BIGINT AS departures, sum(overnight)::BIGINT AS overnight FROM m GROUP BY ALL
"""


def facility_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every hospital's charges, stays and deaths against what its mix of cases lets expect."""
    return marts.facility_benchmark(table(spark, data_dir, "discharge_fact"), table(spark, data_dir, "dim_hospital"))


FACILITY_BENCHMARK_SQL = """
WITH f AS (SELECT *, total_charges::DOUBLE AS c, CASE WHEN patient_disposition IS NOT NULL THEN (patient_disposition = 'Expired')::INTEGER END AS d FROM discharge_fact),
e AS (SELECT *, avg(c) OVER g AS ec, avg(length_of_stay) OVER g AS es, avg(d) OVER g AS ed FROM f WINDOW g AS (PARTITION BY drg_id)),
s AS (SELECT hospital_id, count(*)::BIGINT AS cases, sum(c) / nullif(sum(ec) FILTER (WHERE c IS NOT NULL), 0) AS charge_ratio,
        sum(length_of_stay) / nullif(sum(es) FILTER (WHERE length_of_stay IS NOT NULL), 0) AS stay_ratio,
        coalesce(sum(d), 0)::BIGINT AS deaths, coalesce(sum(ed) FILTER (WHERE d IS NOT NULL), 0)::DOUBLE AS expected_deaths
      FROM e GROUP BY hospital_id)
SELECT hospital_id, facility_name, cases, charge_ratio, stay_ratio, deaths, expected_deaths FROM s LEFT JOIN dim_hospital USING (hospital_id)
"""


PANEL_METRICS = ["cases", "total_charges", "avg_charges", "cost_ratio", "avg_stay", "max_stay", "charges_per_day"]
# Panels of the overview page: dimensions and filters.
PANELS = {
    "region by year": (["hospital_service_area", "discharge_year"], {}),
    "severity by age": (["apr_severity_description", "age_group"], {}),
    "admission by payer": (["type_of_admission", "payment_typology_1"], {}),
    "emergencies by region": (["hospital_service_area"], {"type_of_admission": "Emergency"}),
    "extreme cases by gender": (["gender", "discharge_year"], {"apr_severity_description": "Extreme"}),
    "all": ([], {}),
}


def overview_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every panel of the overview page, from sums that are stored once: the discharges are read a single time for all panels."""
    model = star(spark, data_dir)
    used = {d for dimensions, filters in PANELS.values() for d in [*dimensions, *filters]}
    model.sums = [write_sums(model, sorted(used), f"{new_work_dir(spark, 'overview_panels')}/sums")]
    page = None
    for name, (dimensions, filters) in PANELS.items():
        labels = F.array(*[F.col(d).cast("string") for d in dimensions]).cast("array<string>")
        panel = cube_query(model, dimensions, PANEL_METRICS, filters).select(F.lit(name).alias("panel"), labels.alias("labels"), *PANEL_METRICS)
        page = panel if page is None else page.unionByName(panel)
    return page


def _panel_sql(name: str, dimensions: list[str], filters: dict[str, str]) -> str:
    used = sorted({DIMENSIONS[d].table for d in [*dimensions, *filters]} - {FACT})
    return f"""
SELECT '{name}' AS panel, [{", ".join(f"{d}::VARCHAR" for d in dimensions)}]::VARCHAR[] AS labels, count(*)::BIGINT AS cases, sum(total_charges)::DECIMAL(22,2) AS total_charges,
  avg(total_charges::DOUBLE) AS avg_charges, sum(total_costs)::DOUBLE / nullif(sum(total_charges), 0)::DOUBLE AS cost_ratio, avg(length_of_stay) AS avg_stay,
  max(length_of_stay) AS max_stay, sum(total_charges)::DOUBLE / nullif(sum(length_of_stay), 0) AS charges_per_day
FROM discharge_fact {" ".join(f"JOIN {t} USING ({DIMENSION_KEYS[t]})" for t in used)}
WHERE {" AND ".join(["true", *[f"{c} = '{v}'" for c, v in filters.items()]])} {f"GROUP BY {', '.join(dimensions)}" if dimensions else ""}"""


# Straight from the discharges, without the stored sums.
OVERVIEW_PANELS_SQL = " UNION ALL ".join(_panel_sql(name, *panel) for name, panel in PANELS.items())

SPAN_COUNTS = {"hospitals": "hospital_id", "diagnoses": "diagnosis_id", "procedures": "procedure_id", "drgs": "drg_id", "patient_groups": "patient_demo_id"}


def variety_in_year_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many different hospitals, diagnoses, procedures, DRGs and patient groups each region saw in any span of years.

    The counts are estimates, merged from sketches that are stored per region and year.
    """
    rows = marts.flat_rows(tables(spark, data_dir), {"dim_hospital": "hospital_id"}).withColumnRenamed("hospital_service_area", "region")
    sketches = stored(marts.distinct_sketches(rows, ["region", "discharge_year"], SPAN_COUNTS), "variety_in_year_spans")
    return marts.distinct_in_spans(sketches, "discharge_year", "region", list(SPAN_COUNTS))


# The exact counts that the estimates come near to.
VARIETY_IN_YEAR_SPANS_SQL = f"""
WITH y AS (SELECT DISTINCT discharge_year AS y FROM discharge_fact WHERE discharge_year IS NOT NULL)
SELECT hospital_service_area AS region, a.y AS from_year, b.y AS to_year, {", ".join(f"count(DISTINCT {c})::BIGINT AS {name}" for name, c in SPAN_COUNTS.items())}
FROM discharge_fact LEFT JOIN dim_hospital USING (hospital_id) JOIN y a ON a.y <= discharge_year JOIN y b ON b.y >= discharge_year GROUP BY 1, 2, 3
"""


def yearly_copy_sync(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """A copy of the discharges for other teams, brought up to date under ``target``: which years were new, changed or unchanged.

    Only new and changed years are written.  ``target`` is a fresh folder by default, where every year is new.
    """
    return sync_years(table(spark, data_dir, "discharge_fact"), target or new_work_dir(spark, "yearly_copy_sync"), "discharge_year")


YEARLY_COPY_SYNC_SQL = """
SELECT discharge_year, 'new' AS status, NULL::BIGINT AS rows_before, count(*)::BIGINT AS rows FROM discharge_fact GROUP BY 1
"""
