import pytest

from tests.helpers import check_job
from wardlens.jobs import cleaning as jobs

JOBS = [
    ("clean_money", ["row_id"]),
    ("clean_int", ["row_id"]),
    ("null_tokens", ["row_id"]),
    ("trim_strings", ["row_id"]),
    ("normalize_enums", ["row_id"]),
    ("age_group_order", ["row_id"]),
    ("impute_median", ["row_id"]),
    ("impute_unknown", ["row_id"]),
    ("dedup_survivor", ["fact_id"]),
    ("dedup_full_row", ["row_id"]),
    ("strict_reject", ["row_id"]),
    ("reject_counts", ["reason"]),
    ("delivery_clean_load", None),
    ("delivery_strict_load", ["row_id"]),
    ("cleaning_report", None),
    ("year_slice_dedup", ["fact_id"]),
]


@pytest.mark.parametrize("name,keys", JOBS)
def test_matches_sql(spark, data_dir, name, keys):
    check_job(spark, data_dir, getattr(jobs, name), getattr(jobs, name.upper() + "_SQL"), keys)


def test_dedup_survivor_is_idempotent(spark, small_dir):
    from wardlens.operators.cleaning import dedup_survivor

    once = jobs.dedup_survivor(spark, small_dir)
    twice = dedup_survivor(once, jobs.FACT_BUSINESS_KEY, ["fact_id"])
    assert once.count() == twice.count()
