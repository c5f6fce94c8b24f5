"""OLAP reports over the discharge star."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.jobs.common import star, table, tables
from wardlens.operators import olap
from wardlens.plans.model import Between, Contains


def dimension_combine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cases and charges per county and major diagnostic category, 2019-2022, top 100 by cases."""
    return olap.dimension_combine(
        star(spark, data_dir),
        ["hospital_county", "apr_mdc_description"],
        ["cases", "total_charges", "avg_charges"],
        {"discharge_year": Between(2019, 2022)},
        sort="cases",
        limit=100,
    )


DIMENSION_COMBINE_SQL = """
SELECT h.hospital_county, d.apr_mdc_description, count(*)::BIGINT AS cases,
       sum(f.total_charges) AS total_charges, avg(f.total_charges::DOUBLE) AS avg_charges
FROM discharge_fact f JOIN dim_hospital h USING (hospital_id) JOIN dim_drg d USING (drg_id)
WHERE f.discharge_year BETWEEN 2019 AND 2022
GROUP BY 1, 2
ORDER BY cases DESC, hospital_county ASC NULLS FIRST, apr_mdc_description ASC NULLS FIRST
LIMIT 100
"""


def metric_switch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume, cost and stay metric groups per severity level, from one aggregation."""
    return olap.metric_switch(
        star(spark, data_dir),
        ["apr_severity_description"],
        {"volume": ["cases"], "cost": ["total_charges", "avg_charges"], "stay": ["avg_stay", "max_stay"]},
    )


METRIC_SWITCH_SQL = """
SELECT d.apr_severity_description,
       {'cases': count(*)::BIGINT} AS volume,
       {'total_charges': sum(f.total_charges), 'avg_charges': avg(f.total_charges::DOUBLE)} AS cost,
       {'avg_stay': avg(f.length_of_stay), 'max_stay': max(f.length_of_stay)} AS stay
FROM discharge_fact f JOIN dim_drg d USING (drg_id)
GROUP BY 1
"""


def drill_down(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extreme-severity discharges broken down by major diagnostic category."""
    return olap.drill_down(
        star(spark, data_dir), "apr_severity_description", "Extreme", "apr_mdc_description", ["cases", "avg_stay"]
    )


DRILL_DOWN_SQL = """
SELECT d.apr_mdc_description, count(*)::BIGINT AS cases, avg(f.length_of_stay) AS avg_stay
FROM discharge_fact f JOIN dim_drg d USING (drg_id)
WHERE d.apr_severity_description = 'Extreme'
GROUP BY 1
"""


def drill_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Major-severity emergency admissions broken down by hospital service area."""
    return olap.drill_path(
        star(spark, data_dir),
        [("apr_severity_description", "Major"), ("type_of_admission", "Emergency")],
        "hospital_service_area",
        ["cases", "total_charges"],
    )


DRILL_PATH_SQL = """
SELECT h.hospital_service_area, count(*)::BIGINT AS cases, sum(f.total_charges) AS total_charges
FROM discharge_fact f JOIN dim_drg d USING (drg_id) JOIN dim_hospital h USING (hospital_id)
WHERE d.apr_severity_description = 'Major' AND f.type_of_admission = 'Emergency'
GROUP BY 1
"""


def time_rollup_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cases and charges per discharge year with growth against the previous year present."""
    out = olap.time_rollup(star(spark, data_dir), ["cases", "total_charges"], compare_previous=True)
    return out.withColumnRenamed("growth_total_charges", "growth_charges")


TIME_ROLLUP_GROWTH_SQL = """
WITH y AS (
  SELECT discharge_year, count(*)::BIGINT AS cases, sum(total_charges) AS total_charges
  FROM discharge_fact GROUP BY 1
)
SELECT discharge_year, cases, total_charges,
  round((cases - lag(cases) OVER w)::DOUBLE / nullif(lag(cases) OVER w, 0) * 100, 2) AS growth_cases,
  round((total_charges - lag(total_charges) OVER w)::DOUBLE / nullif(lag(total_charges) OVER w, 0)::DOUBLE * 100, 2) AS growth_charges
FROM y WINDOW w AS (ORDER BY discharge_year)
"""


def trend_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cases and average charge per year against the calendar year before."""
    out = olap.calendar_change(star(spark, data_dir), ["cases", "avg_charges"])
    return out.select("discharge_year", "cases", "avg_charges", "yoy_cases", "yoy_avg_charges")


TREND_YOY_SQL = """
WITH y AS (
  SELECT discharge_year, count(*)::BIGINT AS cases, avg(total_charges::DOUBLE) AS avg_charges
  FROM discharge_fact GROUP BY 1
)
SELECT c.discharge_year, c.cases, c.avg_charges,
  round((c.cases - p.cases)::DOUBLE / nullif(p.cases, 0) * 100, 2) AS yoy_cases,
  round((c.avg_charges - p.avg_charges) / nullif(p.avg_charges, 0) * 100, 2) AS yoy_avg_charges
FROM y c LEFT JOIN y p ON p.discharge_year = c.discharge_year - 1
"""


def trend_year_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly cases, charges and stay for 2018-2021."""
    return olap.time_rollup(
        star(spark, data_dir), ["cases", "total_charges", "avg_stay"], {"year_start": 2018, "year_end": 2021}
    )


TREND_YEAR_RANGE_SQL = """
SELECT discharge_year, count(*)::BIGINT AS cases, sum(total_charges) AS total_charges, avg(length_of_stay) AS avg_stay
FROM discharge_fact WHERE discharge_year BETWEEN 2018 AND 2021 GROUP BY 1
"""


def pivot_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cases per (severity level, admission type) pair present."""
    return olap.pivot_long(star(spark, data_dir), "apr_severity_description", "type_of_admission")


PIVOT_LONG_SQL = """
SELECT d.apr_severity_description, f.type_of_admission, count(*)::BIGINT AS cases
FROM discharge_fact f JOIN dim_drg d USING (drg_id) GROUP BY 1, 2
"""

# Admission types, as the columns of the severity-by-admission matrix.
def pivot_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Severity level by admission type matrix of cases (one column per admission type)."""
    return olap.pivot_wide(
        star(spark, data_dir), "apr_severity_description", "type_of_admission", "cases"
    )


# Cells without discharges stay NULL, as in the pivot.
PIVOT_WIDE_SQL = """
SELECT * FROM (PIVOT (SELECT d.apr_severity_description, coalesce(f.type_of_admission, 'Missing') AS admission, count(*) AS cases
                      FROM discharge_fact f JOIN dim_drg d USING (drg_id) GROUP BY 1, 2)
               ON admission USING max(cases) GROUP BY apr_severity_description)
"""


def summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """All twelve metrics over the 2021 discharges."""
    return olap.summary(
        star(spark, data_dir),
        ["cases", "total_charges", "avg_charges", "median_charges", "total_costs", "avg_costs", "cost_ratio",
         "total_stay", "avg_stay", "max_stay", "min_stay", "charges_per_day"],
        {"discharge_year": 2021},
    )


SUMMARY_SQL = """
SELECT count(*)::BIGINT AS cases, sum(total_charges) AS total_charges, avg(total_charges::DOUBLE) AS avg_charges,
  median(total_charges::DOUBLE) AS median_charges, sum(total_costs) AS total_costs,
  avg(total_costs::DOUBLE) AS avg_costs,
  sum(total_costs)::DOUBLE / nullif(sum(total_charges)::DOUBLE, 0) AS cost_ratio,
  sum(length_of_stay) AS total_stay, avg(length_of_stay) AS avg_stay, max(length_of_stay) AS max_stay,
  min(length_of_stay) AS min_stay,
  sum(total_charges)::DOUBLE / nullif(sum(length_of_stay), 0) AS charges_per_day
FROM discharge_fact WHERE discharge_year = 2021
"""

# Text dimensions of the model, by the table holding them.
PROFILED_COLUMNS = {
    "dim_hospital": ["facility_name", "hospital_service_area", "hospital_county"],
    "dim_patient": ["age_group", "gender", "race", "ethnicity", "zip_code_3digits"],
    "dim_diagnosis": ["ccsr_diagnosis_code", "ccsr_diagnosis_description"],
    "dim_procedure": ["ccsr_procedure_code", "ccsr_procedure_description"],
    "dim_drg": ["apr_drg_description", "apr_mdc_description", "apr_severity_description", "apr_risk_of_mortality",
                "apr_medical_surgical_description"],
    "dim_payment": ["payment_typology_1", "payment_typology_2", "payment_typology_3"],
    "discharge_fact": ["type_of_admission", "patient_disposition", "emergency_department_indicator"],
}


def dimension_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct count and first ten values of every text dimension."""
    return olap.dimension_profile(tables(spark, data_dir), PROFILED_COLUMNS, n_samples=10)


DIMENSION_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS dimension, (SELECT count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) FROM {t})::BIGINT AS distinct_values,
  (SELECT coalesce(list(v ORDER BY v), []) FROM (SELECT DISTINCT {c} COLLATE "binary" AS v FROM {t} WHERE {c} IS NOT NULL ORDER BY v LIMIT 10)) AS sample"""
    for t, cols in PROFILED_COLUMNS.items()
    for c in cols
)


def dimension_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct hospital counties, in order."""
    return olap.dimension_values(table(spark, data_dir, "dim_hospital"), "hospital_county")


DIMENSION_VALUES_SQL = "SELECT DISTINCT hospital_county FROM dim_hospital"


def case_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """First 100 discharges (by id) whose diagnosis mentions 'infection', with their labels."""
    return olap.case_detail(
        star(spark, data_dir),
        ["facility_name", "ccsr_diagnosis_description", "apr_drg_description"],
        {"ccsr_diagnosis_description": Contains("infection")},
        limit=100,
    )


CASE_DETAIL_SQL = """
SELECT f.fact_id, h.facility_name, g.ccsr_diagnosis_description, d.apr_drg_description, f.length_of_stay, f.total_charges
FROM discharge_fact f JOIN dim_hospital h USING (hospital_id) JOIN dim_diagnosis g USING (diagnosis_id)
JOIN dim_drg d USING (drg_id)
WHERE contains(lower(g.ccsr_diagnosis_description), 'infection')
ORDER BY f.fact_id LIMIT 100
"""


def two_value_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Medicare against Medicaid per major diagnostic category."""
    return olap.two_value_compare(star(spark, data_dir), "payment_typology_1", "Medicare", "Medicaid", "apr_mdc_description")


TWO_VALUE_COMPARE_SQL = """
SELECT d.apr_mdc_description,
  count(*) FILTER (WHERE p.payment_typology_1 = 'Medicare')::BIGINT AS cases_a,
  count(*) FILTER (WHERE p.payment_typology_1 = 'Medicaid')::BIGINT AS cases_b,
  avg(f.total_charges::DOUBLE) FILTER (WHERE p.payment_typology_1 = 'Medicare') AS avg_charges_a,
  avg(f.total_charges::DOUBLE) FILTER (WHERE p.payment_typology_1 = 'Medicaid') AS avg_charges_b,
  (count(*) FILTER (WHERE p.payment_typology_1 = 'Medicare') - count(*) FILTER (WHERE p.payment_typology_1 = 'Medicaid'))::BIGINT AS cases_diff,
  avg(f.total_charges::DOUBLE) FILTER (WHERE p.payment_typology_1 = 'Medicare')
    - avg(f.total_charges::DOUBLE) FILTER (WHERE p.payment_typology_1 = 'Medicaid') AS avg_charges_diff
FROM discharge_fact f JOIN dim_payment p USING (payment_id) JOIN dim_drg d USING (drg_id)
WHERE p.payment_typology_1 IN ('Medicare', 'Medicaid')
GROUP BY 1
"""


def load_volume_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discharge rows, load batches and charges loaded per calendar month of the load time,
    with growth of rows and charges against the previous month loaded."""
    fact = table(spark, data_dir, "discharge_fact")
    return olap.timestamp_rollup(
        fact, "loaded_at", "month",
        {"rows": F.count(F.lit(1)), "batches": F.count_distinct("batch_id"), "total_charges": F.sum("total_charges")},
        compare_previous=True,
    ).select("period", "rows", "batches", "total_charges", "growth_rows", "growth_total_charges")


LOAD_VOLUME_MONTHLY_SQL = """
WITH m AS (
  SELECT date_trunc('month', loaded_at) AS period, count(*)::BIGINT AS rows, count(DISTINCT batch_id)::BIGINT AS batches,
         sum(total_charges) AS total_charges
  FROM discharge_fact WHERE loaded_at IS NOT NULL GROUP BY 1
)
SELECT period, rows, batches, total_charges,
  round((rows - lag(rows) OVER w)::DOUBLE / nullif(lag(rows) OVER w, 0) * 100, 2) AS growth_rows,
  round((total_charges - lag(total_charges) OVER w)::DOUBLE / nullif(lag(total_charges) OVER w, 0)::DOUBLE * 100, 2)
    AS growth_total_charges
FROM m WINDOW w AS (ORDER BY period)
"""


def trend_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discharges and charges per calendar month; those without a known time share a row without year and month."""
    fact = table(spark, data_dir, "discharge_fact").select("fact_id", "total_charges")
    times = table(spark, data_dir, "discharge_time").select("fact_id", "discharged_at")
    total = F.sum("total_charges")
    return (
        fact.join(times, "fact_id", "left")
        .groupBy(F.year("discharged_at").alias("year"), F.month("discharged_at").alias("month"))
        .agg(F.count(F.lit(1)).alias("cases"), total.alias("total_charges"),
             (total.cast("double") / F.nullif(F.count("total_charges"), F.lit(0))).alias("avg_charges"))
    )


TREND_MONTHLY_SQL = """
SELECT year(discharged_at)::INTEGER AS year, month(discharged_at)::INTEGER AS month, count(*)::BIGINT AS cases,
       sum(total_charges) AS total_charges, avg(total_charges)::DOUBLE AS avg_charges
FROM discharge_fact LEFT JOIN discharge_time USING (fact_id) GROUP BY 1, 2
"""
