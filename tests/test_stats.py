import pytest

from tests.helpers import check_job
from wardlens.jobs import stats as jobs

JOBS = [
    ("describe_measure", None, 1e-7),
    ("group_summary", ["apr_severity_description"], 1e-9),
    ("frequency_table", ["patient_disposition"], 1e-9),
    ("histogram", ["bin"], 1e-9),
    ("anomaly_rows_zscore", ["fact_id"], 1e-9),
    ("anomaly_rows_iqr", ["fact_id"], 1e-9),
    ("anomaly_report", ["method"], 1e-9),
    ("correlation_matrix", ["x", "y"], 1e-7),
    ("correlation_spearman", ["x", "y"], 1e-7),
    ("correlation_top", ["rank"], 1e-7),
    ("correlation_pairs_top", ["rank"], 1e-7),
    ("statistics_summary", ["measure"], 1e-9),
    ("linear_trend", None, 1e-7),
    ("moving_average", ["discharge_year"], 1e-9),
    ("exp_smoothing", ["discharge_year"], 1e-9),
]


@pytest.mark.parametrize("name,keys,rel", JOBS)
def test_matches_sql(spark, data_dir, name, keys, rel):
    check_job(spark, data_dir, getattr(jobs, name), getattr(jobs, name.upper() + "_SQL"), keys, rel)
