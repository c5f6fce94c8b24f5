"""Case-mix (DRG) reports over the discharge star."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardlens.jobs.common import star
from wardlens.operators import casemix


def drg_cost_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty DRGs with the most discharges, with their charges."""
    return casemix.drg_cost_ranking(star(spark, data_dir), limit=20)


DRG_COST_RANKING_SQL = """
SELECT d.apr_drg_code, d.apr_drg_description, d.apr_mdc_code, d.apr_mdc_description, count(*)::BIGINT AS cases,
       sum(f.total_charges) AS total_charges, avg(f.total_charges::DOUBLE) AS avg_charges
FROM discharge_fact f JOIN dim_drg d USING (drg_id)
GROUP BY 1, 2, 3, 4
ORDER BY cases DESC, 1 NULLS FIRST, 2 NULLS FIRST, 3 NULLS FIRST, 4 NULLS FIRST
LIMIT 20
"""


def stay_comparison_drg(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty DRGs with the longest average stay."""
    return casemix.stay_comparison(star(spark, data_dir), "drg", ["avg_stay", "max_stay", "cases"], limit=20)


STAY_COMPARISON_DRG_SQL = """
SELECT d.apr_drg_code, d.apr_drg_description, avg(f.length_of_stay) AS avg_stay, max(f.length_of_stay) AS max_stay,
       count(*)::BIGINT AS cases
FROM discharge_fact f JOIN dim_drg d USING (drg_id)
GROUP BY 1, 2
ORDER BY avg_stay DESC NULLS LAST, 1 NULLS FIRST, 2 NULLS FIRST
LIMIT 20
"""


def stay_comparison_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length of stay per illness severity level."""
    return casemix.stay_comparison(star(spark, data_dir), "severity", ["avg_stay", "max_stay", "cases"], limit=20)


STAY_COMPARISON_SEVERITY_SQL = """
SELECT d.apr_severity_code, d.apr_severity_description, avg(f.length_of_stay) AS avg_stay,
       max(f.length_of_stay) AS max_stay, count(*)::BIGINT AS cases
FROM discharge_fact f JOIN dim_drg d USING (drg_id)
GROUP BY 1, 2
ORDER BY avg_stay DESC NULLS LAST, 1 NULLS FIRST, 2 NULLS FIRST
LIMIT 20
"""


def mortality_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discharges per risk-of-mortality level with the share of the cases shown."""
    return casemix.mortality_risk(star(spark, data_dir), "risk_mortality", ["cases", "avg_charges", "avg_stay"])


MORTALITY_RISK_SQL = """
WITH g AS (
  SELECT d.apr_risk_of_mortality, count(*)::BIGINT AS cases, avg(f.total_charges::DOUBLE) AS avg_charges,
         avg(f.length_of_stay) AS avg_stay
  FROM discharge_fact f JOIN dim_drg d USING (drg_id) GROUP BY 1
)
SELECT *, round(cases * 100.0 / (SELECT sum(cases) FROM g), 2)::DOUBLE AS percentage FROM g
"""


def cmi_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty hospitals with the highest charge-based case-mix index."""
    return casemix.cmi_ranking(star(spark, data_dir), "hospital", limit=20)


CMI_RANKING_SQL = """
WITH g AS (
  SELECT h.facility_name, h.hospital_service_area, count(*)::BIGINT AS cases,
         avg(f.total_charges::DOUBLE) AS avg_charges, sum(f.total_charges) AS total_charges
  FROM discharge_fact f JOIN dim_hospital h USING (hospital_id) GROUP BY 1, 2
), t AS (SELECT sum(total_charges)::DOUBLE / nullif(sum(cases), 0) AS overall, sum(cases) AS all_cases FROM g),
c AS (
  SELECT g.*, CASE WHEN g.avg_charges IS NULL THEN NULL
                   WHEN t.overall IS NULL OR t.overall <= 0 THEN 0.0
                   ELSE round(g.avg_charges / t.overall, 4) END AS cmi, t.all_cases
  FROM g, t
)
SELECT facility_name, hospital_service_area, cases, avg_charges, total_charges, cmi,
       round(cases::DOUBLE / all_cases * cmi, 4) AS weight_contribution
FROM c ORDER BY cmi DESC NULLS LAST, cases DESC, facility_name NULLS FIRST, hospital_service_area NULLS FIRST
LIMIT 20
"""

_DRG_VALUES_SQL = """
WITH v AS (
  SELECT d.apr_drg_code, d.apr_drg_description, count(*)::BIGINT AS cases, avg(f.total_charges::DOUBLE) AS value
  FROM discharge_fact f JOIN dim_drg d USING (drg_id) GROUP BY 1, 2 HAVING avg(f.total_charges::DOUBLE) IS NOT NULL
), o AS (SELECT value, row_number() OVER (ORDER BY value) - 1 AS i, count(*) OVER () AS n FROM v),
s AS (
  SELECT count(*) AS n, avg(value) AS mean, coalesce(stddev_samp(value), 0) AS std, median(value) AS median,
    (SELECT value FROM o WHERE i = CASE WHEN n < 4 THEN 0 ELSE n // 4 END) AS q1,
    (SELECT value FROM o WHERE i = CASE WHEN n < 4 THEN n - 1 ELSE (3 * n) // 4 END) AS q3
  FROM v
)
"""


def outlier_iqr(spark: SparkSession, data_dir: str) -> DataFrame:
    """DRGs whose average charge lies outside the interquartile fences of all DRG averages."""
    return casemix.outliers(star(spark, data_dir), "avg_charges", "drg", "iqr", 1.5, limit=50)


OUTLIER_IQR_SQL = _DRG_VALUES_SQL + """
SELECT v.apr_drg_code, v.apr_drg_description, v.cases, v.value,
  CASE WHEN v.value < s.q1 - 1.5 * (s.q3 - s.q1) THEN 'low' ELSE 'high' END AS outlier_type,
  round(v.value - s.mean, 2) AS deviation
FROM v, s
WHERE v.value < s.q1 - 1.5 * (s.q3 - s.q1) OR v.value > s.q3 + 1.5 * (s.q3 - s.q1)
ORDER BY abs(round(v.value - s.mean, 2)) DESC, 1 NULLS FIRST, 2 NULLS FIRST LIMIT 50
"""


def outlier_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """DRGs whose average charge is more than 1.5 standard deviations from the mean DRG average."""
    return casemix.outliers(star(spark, data_dir), "avg_charges", "drg", "zscore", 1.5, limit=50)


OUTLIER_ZSCORE_SQL = _DRG_VALUES_SQL + """
SELECT v.apr_drg_code, v.apr_drg_description, v.cases, v.value,
  CASE WHEN v.value > s.mean THEN 'high' ELSE 'low' END AS outlier_type,
  round(v.value - s.mean, 2) AS deviation
FROM v, s
WHERE s.std > 0 AND abs(v.value - s.mean) / s.std > 1.5
ORDER BY abs(round(v.value - s.mean, 2)) DESC, 1 NULLS FIRST, 2 NULLS FIRST LIMIT 50
"""


def outlier_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centre, spread, quartiles, fences and counts behind the DRG charge outlier test."""
    return casemix.outlier_statistics(star(spark, data_dir), "avg_charges", "drg", 1.5)


OUTLIER_STATISTICS_SQL = _DRG_VALUES_SQL + """
SELECT s.n::BIGINT AS groups, round(s.mean, 2) AS mean, round(s.median, 2) AS median, round(s.std, 2) AS std,
  round(s.q1, 2) AS q1, round(s.q3, 2) AS q3, round(s.q1 - 1.5 * (s.q3 - s.q1), 2) AS lower_fence,
  round(s.q3 + 1.5 * (s.q3 - s.q1), 2) AS upper_fence,
  (SELECT count(*) FROM v WHERE v.value < s.q1 - 1.5 * (s.q3 - s.q1) OR v.value > s.q3 + 1.5 * (s.q3 - s.q1))::BIGINT AS outliers,
  (s.n - (SELECT count(*) FROM v WHERE v.value < s.q1 - 1.5 * (s.q3 - s.q1) OR v.value > s.q3 + 1.5 * (s.q3 - s.q1)))::BIGINT AS normal
FROM s WHERE s.n > 0
"""


def drg_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct DRG codes known, total cases, total charges and average stay."""
    return casemix.drg_summary(star(spark, data_dir))


DRG_SUMMARY_SQL = """
SELECT (SELECT count(DISTINCT apr_drg_code) FROM dim_drg)::BIGINT AS total_drg, count(*)::BIGINT AS total_cases,
       sum(total_charges) AS total_charges, round(avg(length_of_stay), 2) AS avg_stay
FROM discharge_fact
"""


def risk_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cases per risk-of-mortality level with their share of all discharges."""
    return casemix.level_distribution(star(spark, data_dir), "apr_risk_of_mortality")


RISK_DISTRIBUTION_SQL = """
SELECT d.apr_risk_of_mortality, count(*)::BIGINT AS cases,
       round(count(*) * 100.0 / (SELECT count(*) FROM discharge_fact), 2)::DOUBLE AS percentage
FROM discharge_fact f JOIN dim_drg d USING (drg_id) GROUP BY 1
"""


def severity_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cases per illness-severity level with their share of all discharges."""
    return casemix.level_distribution(star(spark, data_dir), "apr_severity_description")


SEVERITY_DISTRIBUTION_SQL = """
SELECT d.apr_severity_description, count(*)::BIGINT AS cases,
       round(count(*) * 100.0 / (SELECT count(*) FROM discharge_fact), 2)::DOUBLE AS percentage
FROM discharge_fact f JOIN dim_drg d USING (drg_id) GROUP BY 1
"""


def department_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per major diagnostic category: volume, charges, stay and cases per mortality-risk level."""
    return casemix.department_performance(star(spark, data_dir))


DEPARTMENT_PERFORMANCE_SQL = """
WITH j AS (SELECT d.apr_mdc_description, d.apr_risk_of_mortality, f.total_charges, f.length_of_stay
           FROM discharge_fact f JOIN dim_drg d USING (drg_id)),
r AS (SELECT apr_mdc_description, apr_risk_of_mortality, count(*)::BIGINT AS n FROM j
      WHERE apr_risk_of_mortality IS NOT NULL GROUP BY 1, 2),
m AS (SELECT apr_mdc_description, map_from_entries(list(struct_pack(k := apr_risk_of_mortality, v := n))) AS risk_cases
      FROM r GROUP BY 1)
SELECT j.apr_mdc_description, count(*)::BIGINT AS cases, avg(j.total_charges::DOUBLE) AS avg_charges,
       avg(j.length_of_stay) AS avg_stay, coalesce(any_value(m.risk_cases), MAP {}) AS risk_cases
FROM j LEFT JOIN m ON j.apr_mdc_description IS NOT DISTINCT FROM m.apr_mdc_description
GROUP BY 1
"""
