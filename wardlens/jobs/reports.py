"""Fixed reports of the discharge warehouse: payer mix, top diagnoses, cost ratios,
regional views and charge rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.functions.numbers import round_half_up
from wardlens.jobs.common import star
from wardlens.operators import olap
from wardlens.plans.model import cube_query


def payment_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of discharges by primary payer."""
    out = cube_query(star(spark, data_dir), ["payment_typology_1"], ["cases"])
    return olap.share_of_total(out, "cases", "percentage")


PAYMENT_SHARE_SQL = """
SELECT p.payment_typology_1, count(*)::BIGINT AS cases,
       round(count(*) * 100.0 / sum(count(*)) OVER (), 2)::DOUBLE AS percentage
FROM discharge_fact f JOIN dim_payment p USING (payment_id) GROUP BY 1
"""


def diagnosis_avg_charge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten diagnoses with the most discharges and their average charge."""
    out = cube_query(
        star(spark, data_dir), ["diagnosis_id", "ccsr_diagnosis_description"], ["cases", "avg_charges"],
        sort="cases", limit=10,
    )
    return out.select(
        "diagnosis_id", "ccsr_diagnosis_description", F.col("cases").alias("case_count"),
        round_half_up(F.col("avg_charges"), 2).alias("avg_charge"),
    )


DIAGNOSIS_AVG_CHARGE_SQL = """
SELECT f.diagnosis_id, g.ccsr_diagnosis_description, count(*)::BIGINT AS case_count,
       round(avg(f.total_charges::DOUBLE), 2) AS avg_charge
FROM discharge_fact f JOIN dim_diagnosis g USING (diagnosis_id)
GROUP BY 1, 2 ORDER BY case_count DESC, 1 LIMIT 10
"""


def age_gender_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discharges per age group and gender."""
    out = cube_query(star(spark, data_dir), ["age_group", "gender"], ["cases"])
    return out.withColumnRenamed("cases", "case_count")


AGE_GENDER_CASES_SQL = """
SELECT p.age_group, p.gender, count(*)::BIGINT AS case_count
FROM discharge_fact f JOIN dim_patient p USING (patient_demo_id) GROUP BY 1, 2
"""


def severity_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average cost and stay per illness-severity level."""
    out = cube_query(star(spark, data_dir), ["apr_severity_description"], ["cases", "avg_costs", "avg_stay"])
    return out.select(
        "apr_severity_description", "cases", round_half_up(F.col("avg_costs"), 2).alias("avg_cost"),
        round_half_up(F.col("avg_stay"), 1).alias("avg_los"),
    )


SEVERITY_COST_SQL = """
SELECT d.apr_severity_description, count(*)::BIGINT AS cases, round(avg(f.total_costs::DOUBLE), 2) AS avg_cost,
       round(avg(f.length_of_stay), 1) AS avg_los
FROM discharge_fact f JOIN dim_drg d USING (drg_id) GROUP BY 1
"""


def facility_top_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten facility names with the most discharges."""
    return cube_query(star(spark, data_dir), ["facility_name"], ["cases"], sort="cases", limit=10)


FACILITY_TOP_CASES_SQL = """
SELECT h.facility_name, count(*)::BIGINT AS cases
FROM discharge_fact f JOIN dim_hospital h USING (hospital_id)
GROUP BY 1 ORDER BY cases DESC, 1 NULLS FIRST LIMIT 10
"""


def distribution_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discharges and charges per race, largest first."""
    return cube_query(star(spark, data_dir), ["race"], ["cases", "total_charges"])


DISTRIBUTION_CATEGORICAL_SQL = """
SELECT p.race, count(*)::BIGINT AS cases, sum(f.total_charges) AS total_charges
FROM discharge_fact f JOIN dim_patient p USING (patient_demo_id) GROUP BY 1
"""


def payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cases and charges per primary payer with their shares and a rank by charges."""
    out = cube_query(star(spark, data_dir), ["payment_typology_1"], ["cases", "total_charges"])
    ranked = olap.ranked_shares(
        out, {"case_share": ("cases", None), "charge_share": ("total_charges", None)}, "total_charges", "charge_rank"
    )
    return ranked.select("payment_typology_1", "cases", "total_charges", "case_share", "charge_share", "charge_rank")


PAYMENT_MIX_SQL = """
WITH g AS (
  SELECT p.payment_typology_1, count(*)::BIGINT AS cases, sum(f.total_charges) AS total_charges
  FROM discharge_fact f JOIN dim_payment p USING (payment_id) GROUP BY 1
)
SELECT payment_typology_1, cases, total_charges,
  round(cases * 100.0 / nullif(sum(cases) OVER (), 0), 2)::DOUBLE AS case_share,
  round(total_charges::DOUBLE * 100 / nullif(sum(total_charges) OVER (), 0)::DOUBLE, 2) AS charge_share,
  (rank() OVER (ORDER BY total_charges DESC NULLS LAST))::INTEGER AS charge_rank
FROM g
"""


def disease_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten diagnoses by discharges with share, average charge and average stay."""
    groups = cube_query(
        star(spark, data_dir), ["ccsr_diagnosis_code", "ccsr_diagnosis_description"], ["cases", "avg_charges", "avg_stay"]
    )
    shared = olap.share_of_total(groups, "cases", "share")
    return shared.orderBy(F.col("cases").desc(), F.col("ccsr_diagnosis_code").asc_nulls_first(),
                          F.col("ccsr_diagnosis_description").asc_nulls_first()).limit(10).select(
        "ccsr_diagnosis_code", "ccsr_diagnosis_description", "cases", "share", "avg_charges", "avg_stay"
    )


DISEASE_TOP_SQL = """
WITH g AS (
  SELECT g.ccsr_diagnosis_code, g.ccsr_diagnosis_description, count(*)::BIGINT AS cases,
         avg(f.total_charges::DOUBLE) AS avg_charges, avg(f.length_of_stay) AS avg_stay
  FROM discharge_fact f JOIN dim_diagnosis g USING (diagnosis_id) GROUP BY 1, 2
)
SELECT ccsr_diagnosis_code, ccsr_diagnosis_description, cases,
       round(cases * 100.0 / sum(cases) OVER (), 2)::DOUBLE AS share, avg_charges, avg_stay
FROM g ORDER BY cases DESC, 1 NULLS FIRST, 2 NULLS FIRST LIMIT 10
"""


def cost_ratio_by_mdc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Charges, costs and the cost-to-charge ratio (a ratio of sums) per major diagnostic category."""
    return cube_query(
        star(spark, data_dir), ["apr_mdc_code", "apr_mdc_description"], ["total_charges", "total_costs", "cost_ratio"]
    )


COST_RATIO_BY_MDC_SQL = """
SELECT d.apr_mdc_code, d.apr_mdc_description, sum(f.total_charges) AS total_charges, sum(f.total_costs) AS total_costs,
       sum(f.total_costs)::DOUBLE / nullif(sum(f.total_charges)::DOUBLE, 0) AS cost_ratio
FROM discharge_fact f JOIN dim_drg d USING (drg_id) GROUP BY 1, 2
"""


def expense_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, total, average, median and extremes of billed charges."""
    return olap.expense_summary(star(spark, data_dir))


EXPENSE_SUMMARY_SQL = """
SELECT count(total_charges)::BIGINT AS n, sum(total_charges) AS total, avg(total_charges::DOUBLE) AS average,
       median(total_charges::DOUBLE) AS median, min(total_charges) AS minimum, max(total_charges) AS maximum
FROM discharge_fact
"""


def expense_ranking_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty facilities with the highest median charge, with totals and averages."""
    return cube_query(
        star(spark, data_dir), ["hospital_id", "facility_name"],
        ["cases", "total_charges", "avg_charges", "median_charges"], sort="median_charges", limit=20,
    )


EXPENSE_RANKING_MEDIAN_SQL = """
SELECT f.hospital_id, h.facility_name, count(*)::BIGINT AS cases, sum(f.total_charges) AS total_charges,
       avg(f.total_charges::DOUBLE) AS avg_charges, median(f.total_charges::DOUBLE) AS median_charges
FROM discharge_fact f JOIN dim_hospital h USING (hospital_id)
GROUP BY 1, 2 ORDER BY median_charges DESC NULLS LAST, 1 LIMIT 20
"""


def disease_region_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discharges and average charge by major diagnostic category and service area, long form."""
    return cube_query(star(spark, data_dir), ["apr_mdc_description", "hospital_service_area"], ["cases", "avg_charges"])


DISEASE_REGION_MATRIX_SQL = """
SELECT d.apr_mdc_description, h.hospital_service_area, count(*)::BIGINT AS cases, avg(f.total_charges::DOUBLE) AS avg_charges
FROM discharge_fact f JOIN dim_drg d USING (drg_id) JOIN dim_hospital h USING (hospital_id) GROUP BY 1, 2
"""


def region_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discharges, charges and stay per service area and county."""
    return cube_query(
        star(spark, data_dir), ["hospital_service_area", "hospital_county"],
        ["cases", "total_charges", "avg_charges", "avg_stay"],
    )


REGION_OVERVIEW_SQL = """
SELECT h.hospital_service_area, h.hospital_county, count(*)::BIGINT AS cases, sum(f.total_charges) AS total_charges,
       avg(f.total_charges::DOUBLE) AS avg_charges, avg(f.length_of_stay) AS avg_stay
FROM discharge_fact f JOIN dim_hospital h USING (hospital_id) GROUP BY 1, 2
"""


def disease_by_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discharges and average charge per diagnosis code and severity level."""
    return cube_query(star(spark, data_dir), ["ccsr_diagnosis_code", "apr_severity_description"], ["cases", "avg_charges"])


DISEASE_BY_SEVERITY_SQL = """
SELECT g.ccsr_diagnosis_code, d.apr_severity_description, count(*)::BIGINT AS cases, avg(f.total_charges::DOUBLE) AS avg_charges
FROM discharge_fact f JOIN dim_diagnosis g USING (diagnosis_id) JOIN dim_drg d USING (drg_id) GROUP BY 1, 2
"""


def aggregate_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten counties with the highest total cost in 2022."""
    return cube_query(
        star(spark, data_dir), ["hospital_county"], ["total_costs", "cases"], {"discharge_year": 2022},
        sort="total_costs", limit=10,
    )


AGGREGATE_TOP_SQL = """
SELECT h.hospital_county, sum(f.total_costs) AS total_costs, count(*)::BIGINT AS cases
FROM discharge_fact f JOIN dim_hospital h USING (hospital_id) WHERE f.discharge_year = 2022
GROUP BY 1 ORDER BY total_costs DESC NULLS LAST, 1 NULLS FIRST LIMIT 10
"""


def expense_age_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discharges, total and average charges per age group and gender."""
    return cube_query(star(spark, data_dir), ["age_group", "gender"], ["cases", "total_charges", "avg_charges"])


EXPENSE_AGE_GENDER_SQL = """
SELECT p.age_group, p.gender, count(*)::BIGINT AS cases, sum(f.total_charges) AS total_charges,
       avg(f.total_charges::DOUBLE) AS avg_charges
FROM discharge_fact f JOIN dim_patient p USING (patient_demo_id) GROUP BY 1, 2
"""
