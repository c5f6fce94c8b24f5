import pytest

from tests.helpers import check_job, spark_rows
from wardlens.jobs import casemix as cjobs
from wardlens.jobs import reports as rjobs

CASEMIX = [
    "drg_cost_ranking", "stay_comparison_drg", "stay_comparison_severity", "mortality_risk", "cmi_ranking",
    "outlier_iqr", "outlier_zscore", "outlier_statistics", "drg_summary", "risk_distribution",
    "severity_distribution", "department_performance",
]
REPORTS = [
    "payment_share", "diagnosis_avg_charge", "age_gender_cases", "severity_cost", "facility_top_cases",
    "distribution_categorical", "payment_mix", "disease_top", "cost_ratio_by_mdc", "expense_summary",
    "expense_ranking_median", "disease_region_matrix", "region_overview", "disease_by_severity", "aggregate_top",
    "expense_age_gender",
]


@pytest.mark.parametrize("name", CASEMIX)
def test_casemix_matches_sql(spark, data_dir, name):
    check_job(spark, data_dir, getattr(cjobs, name), getattr(cjobs, name.upper() + "_SQL"))


@pytest.mark.parametrize("name", REPORTS)
def test_reports_match_sql(spark, data_dir, name):
    check_job(spark, data_dir, getattr(rjobs, name), getattr(rjobs, name.upper() + "_SQL"))


def test_shares_sum_to_hundred(spark, small_dir):
    rows = spark_rows(cjobs.mortality_risk(spark, small_dir))
    assert abs(sum(r["percentage"] for r in rows) - 100) < 0.01 * len(rows)
