import pytest

from tests.helpers import check_job
from wardlens.jobs import quality as jobs

JOBS = [
    ("null_check", ["field"]),
    ("quality_nulls", ["column"]),
    ("quality_domains", ["rule"]),
    ("quality_ranges", ["rule"]),
    ("quality_delivery_ranges", ["rule"]),
    ("quality_duplicate_groups", None),
    ("quality_required", ["field"]),
    ("field_profile", ["field"]),
    ("quality_foreign_keys", ["key_column"]),
    ("health_check_scorecard", ["rule"]),
    ("acceptance_checks", ["check"]),
]


@pytest.mark.parametrize("name,keys", JOBS)
def test_matches_sql(spark, data_dir, name, keys):
    check_job(spark, data_dir, getattr(jobs, name), getattr(jobs, name.upper() + "_SQL"), keys)
