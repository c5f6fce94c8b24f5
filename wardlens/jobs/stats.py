"""Statistical jobs over the discharge star."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardlens.jobs.common import star, table
from wardlens.operators import stats
from wardlens.plans.model import cube_query, joined_rows

# Numeric discharge measures, in report order.
MEASURES = ["length_of_stay", "total_charges", "total_costs", "birth_weight"]


def _fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "discharge_fact")


def describe_measure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, spread, quartiles, extremes, skewness and kurtosis of billed charges."""
    return stats.describe_measure(_fact(spark, data_dir), "total_charges")


DESCRIBE_MEASURE_SQL = """
WITH x AS (SELECT total_charges::DOUBLE AS v FROM discharge_fact WHERE total_charges IS NOT NULL),
m AS (SELECT count(*) AS n, avg(v) AS mean FROM x),
k AS (SELECT avg(power(v - mean, 2)) AS m2, avg(power(v - mean, 3)) AS m3, avg(power(v - mean, 4)) AS m4 FROM x, m)
SELECT n::BIGINT AS n, CASE WHEN n > 0 THEN mean END AS mean, (SELECT stddev_samp(v) FROM x) AS std,
  (SELECT min(v) FROM x) AS minimum, (SELECT quantile_cont(v, 0.25) FROM x) AS p25,
  (SELECT quantile_cont(v, 0.5) FROM x) AS p50, (SELECT quantile_cont(v, 0.75) FROM x) AS p75,
  (SELECT max(v) FROM x) AS maximum,
  CASE WHEN m2 > 0 THEN m3 / power(m2, 1.5) END AS skewness, CASE WHEN m2 > 0 THEN m4 / power(m2, 2) - 3 END AS kurtosis
FROM m, k
"""


def group_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Descriptive statistics of length of stay per severity level."""
    rows = joined_rows(star(spark, data_dir), ["apr_severity_description"])
    return stats.group_summary(rows, ["apr_severity_description"], "length_of_stay")


GROUP_SUMMARY_SQL = """
SELECT d.apr_severity_description, count(f.length_of_stay)::BIGINT AS n, avg(f.length_of_stay) AS mean,
  stddev_samp(f.length_of_stay) AS std, min(f.length_of_stay) AS minimum, median(f.length_of_stay) AS median,
  max(f.length_of_stay) AS maximum
FROM discharge_fact f JOIN dim_drg d USING (drg_id) GROUP BY 1
"""


def frequency_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty most frequent patient dispositions with counts and shares."""
    return stats.frequency_table(_fact(spark, data_dir), "patient_disposition", 20)


FREQUENCY_TABLE_SQL = """
SELECT patient_disposition, count(*)::BIGINT AS count,
       round(count(*) * 100.0 / (SELECT count(*) FROM discharge_fact), 2)::DOUBLE AS share
FROM discharge_fact GROUP BY 1 ORDER BY count DESC, 1 NULLS FIRST LIMIT 20
"""


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten equal-width bins of billed charges, empty bins included."""
    return stats.histogram(_fact(spark, data_dir), "total_charges", 10)


HISTOGRAM_SQL = """
WITH x AS (SELECT total_charges::DOUBLE AS v FROM discharge_fact WHERE total_charges IS NOT NULL),
r AS (SELECT min(v) AS lo, max(v) AS hi, (max(v) - min(v)) / 10 AS w FROM x HAVING count(*) > 0),
b AS (SELECT range::INTEGER AS bin, lo + (range - 1) * w AS lower, lo + range * w AS upper, w, hi FROM r, range(1, 11))
SELECT bin, lower, upper,
  (SELECT count(*) FROM x WHERE (b.w = 0 AND b.bin = 1)
     OR (b.w > 0 AND x.v >= b.lower AND (x.v < b.upper OR (b.bin = 10 AND x.v = b.hi))))::BIGINT AS count
FROM b
"""


def anomaly_rows_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discharges whose charge lies more than three standard deviations from the mean."""
    return stats.anomaly_rows_zscore(_fact(spark, data_dir), "total_charges", "fact_id", 3.0)


ANOMALY_ROWS_ZSCORE_SQL = """
WITH s AS (SELECT avg(total_charges::DOUBLE) AS mean, stddev_samp(total_charges::DOUBLE) AS std FROM discharge_fact)
SELECT fact_id, total_charges, (total_charges::DOUBLE - mean) / std AS z_score
FROM discharge_fact, s
WHERE total_charges IS NOT NULL AND std > 0 AND abs(total_charges::DOUBLE - mean) / std > 3.0
"""


def anomaly_rows_iqr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discharges whose charge lies outside the interquartile fences of all charges."""
    return stats.anomaly_rows_iqr(_fact(spark, data_dir), "total_charges", "fact_id", 1.5)


ANOMALY_ROWS_IQR_SQL = """
WITH q AS (SELECT quantile_cont(total_charges::DOUBLE, 0.25) AS q1, quantile_cont(total_charges::DOUBLE, 0.75) AS q3
           FROM discharge_fact)
SELECT fact_id, total_charges,
  CASE WHEN total_charges::DOUBLE < q1 - 1.5 * (q3 - q1) THEN 'low' ELSE 'high' END AS side
FROM discharge_fact, q
WHERE total_charges::DOUBLE < q1 - 1.5 * (q3 - q1) OR total_charges::DOUBLE > q3 + 1.5 * (q3 - q1)
"""


def anomaly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values tested, anomalies found and anomaly rate per method (z-score 3.0, IQR 1.5)."""
    return stats.anomaly_report(_fact(spark, data_dir), "total_charges", 3.0, 1.5)


ANOMALY_REPORT_SQL = f"""
WITH n AS (SELECT count(total_charges) AS n FROM discharge_fact),
a AS (SELECT 'zscore' AS method, (SELECT count(*) FROM ({ANOMALY_ROWS_ZSCORE_SQL})) AS anomalies
      UNION ALL SELECT 'iqr', (SELECT count(*) FROM ({ANOMALY_ROWS_IQR_SQL})))
SELECT method, n::BIGINT AS n, anomalies::BIGINT AS anomalies,
       round(anomalies * 100.0 / nullif(n, 0), 3)::DOUBLE AS rate_pct FROM a, n
"""


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation between every pair of the numeric discharge measures."""
    return stats.pearson_pairs(_fact(spark, data_dir), stats.ordered_pairs(MEASURES))


def _pearson_sql(a: str, b: str) -> str:
    both = f"{a} IS NOT NULL AND {b} IS NOT NULL"
    return (f"SELECT '{a}' AS x, '{b}' AS y, count(*) FILTER (WHERE {both})::BIGINT AS n, "
            f"CASE WHEN count(*) FILTER (WHERE {both}) >= 2 AND var_pop({a}::DOUBLE) FILTER (WHERE {both}) > 0 "
            f"AND var_pop({b}::DOUBLE) FILTER (WHERE {both}) > 0 THEN corr({a}::DOUBLE, {b}::DOUBLE) END AS r "
            f"FROM discharge_fact")


CORRELATION_MATRIX_SQL = " UNION ALL ".join(_pearson_sql(a, b) for a, b in stats.ordered_pairs(MEASURES))


def correlation_spearman(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spearman rank correlation between every pair of the numeric discharge measures."""
    return stats.spearman_pairs(_fact(spark, data_dir), stats.ordered_pairs(MEASURES))


def _spearman_sql(a: str, b: str) -> str:
    return f"""SELECT '{a}' AS x, '{b}' AS y, count(*)::BIGINT AS n,
  CASE WHEN count(*) >= 2 AND var_pop(ra) > 0 AND var_pop(rb) > 0 THEN corr(ra, rb) END AS rho
FROM (SELECT (rank() OVER (ORDER BY {a}) + count(*) OVER (PARTITION BY {a}) - 1 + rank() OVER (ORDER BY {a})) / 2.0 AS ra,
             (rank() OVER (ORDER BY {b}) + count(*) OVER (PARTITION BY {b}) - 1 + rank() OVER (ORDER BY {b})) / 2.0 AS rb
      FROM discharge_fact WHERE {a} IS NOT NULL AND {b} IS NOT NULL)"""


CORRELATION_SPEARMAN_SQL = " UNION ALL ".join(_spearman_sql(a, b) for a, b in stats.ordered_pairs(MEASURES))

CORRELATION_CANDIDATES = ["length_of_stay", "total_costs", "birth_weight", "discharge_year"]


def correlation_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three measures whose Pearson correlation with billed charges is strongest."""
    return stats.correlation_top(_fact(spark, data_dir), "total_charges", CORRELATION_CANDIDATES, 3)


CORRELATION_TOP_SQL = f"""
WITH r AS ({" UNION ALL ".join(_pearson_sql("total_charges", c) for c in CORRELATION_CANDIDATES)})
SELECT (row_number() OVER (ORDER BY abs(r) DESC NULLS LAST, y))::INTEGER AS rank, y AS "column", r
FROM r ORDER BY rank LIMIT 3
"""


CORRELATED = ["total_charges", "length_of_stay", "total_costs", "birth_weight", "discharge_year", "apr_severity_code"]


def correlation_pairs_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five pairs of numeric discharge attributes, severity included, that move most closely together."""
    severity = table(spark, data_dir, "dim_drg").select("drg_id", "apr_severity_code")
    return stats.correlation_pairs_top(_fact(spark, data_dir).join(severity, "drg_id", "left"), CORRELATED, 5)


CORRELATION_PAIRS_TOP_SQL = f"""
WITH f AS (SELECT f.*, d.apr_severity_code FROM discharge_fact f LEFT JOIN dim_drg d USING (drg_id)),
r AS ({" UNION ALL ".join(_pearson_sql(a, b).replace("FROM discharge_fact", "FROM f") for a, b in stats.ordered_pairs(CORRELATED))})
SELECT (row_number() OVER (ORDER BY abs(r) DESC, x, y))::INTEGER AS rank, x, y, r FROM r WHERE r IS NOT NULL ORDER BY rank LIMIT 5
"""


def statistics_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Charges and stays of patients aged 70 or older: mean, median, total, spread and extremes."""
    rows = joined_rows(star(spark, data_dir), ["age_group"], {"age_group": "70 or Older"})
    return stats.summarise_measures(rows, ["total_charges", "length_of_stay"])


STATISTICS_SUMMARY_SQL = " UNION ALL ".join(f"""
SELECT '{c}' AS measure, count({c})::BIGINT AS n, avg({c}::DOUBLE) AS mean, median({c}::DOUBLE) AS median, sum({c}::DOUBLE) AS total,
  stddev_samp({c}::DOUBLE) AS std, min({c}::DOUBLE) AS minimum, max({c}::DOUBLE) AS maximum
FROM discharge_fact JOIN dim_patient USING (patient_demo_id) WHERE age_group = '70 or Older'
""" for c in ["total_charges", "length_of_stay"])


def _yearly(spark: SparkSession, data_dir: str, metrics) -> DataFrame:
    return cube_query(star(spark, data_dir), ["discharge_year"], metrics, sort="discharge_year", order="asc")


def linear_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Straight line through yearly discharge counts and the next year's projection."""
    return stats.linear_trend(_yearly(spark, data_dir, ["cases"]), "discharge_year", "cases")


LINEAR_TREND_SQL = """
WITH p AS (SELECT discharge_year::DOUBLE AS x, count(*)::DOUBLE AS y FROM discharge_fact GROUP BY discharge_year)
SELECT regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
  CASE WHEN var_pop(y) > 0 AND var_pop(x) > 0 THEN regr_r2(y, x) END AS r2, (max(x) + 1)::INTEGER AS next_year,
  regr_intercept(y, x) + regr_slope(y, x) * (max(x) + 1) AS predicted
FROM p
"""


def moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-period moving average of yearly discharge counts."""
    return stats.moving_average(_yearly(spark, data_dir, ["cases"]), "discharge_year", "cases", 3)


MOVING_AVERAGE_SQL = """
SELECT discharge_year, count(*)::BIGINT AS cases,
  avg(count(*)) OVER (ORDER BY discharge_year ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)::DOUBLE AS moving_avg
FROM discharge_fact GROUP BY 1
"""


def exp_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exponentially smoothed yearly average charge (factor 0.3)."""
    return stats.exp_smoothing(_yearly(spark, data_dir, ["avg_charges"]), "discharge_year", "avg_charges", 0.3)


EXP_SMOOTHING_SQL = """
WITH RECURSIVE y AS (
  SELECT discharge_year, avg(total_charges::DOUBLE) AS avg_charges,
         row_number() OVER (ORDER BY discharge_year) AS i
  FROM discharge_fact GROUP BY 1
), s AS (
  SELECT i, discharge_year, avg_charges, avg_charges AS smoothed FROM y WHERE i = 1
  UNION ALL
  SELECT y.i, y.discharge_year, y.avg_charges,
         CASE WHEN y.avg_charges IS NULL THEN s.smoothed WHEN s.smoothed IS NULL THEN y.avg_charges
              ELSE 0.3 * y.avg_charges + 0.7 * s.smoothed END
  FROM y JOIN s ON y.i = s.i + 1
)
SELECT discharge_year, avg_charges, smoothed FROM s
"""
