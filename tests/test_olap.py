import pytest

from tests.helpers import check_job, spark_rows
from wardlens.jobs import olap as jobs
from wardlens.jobs.common import star
from wardlens.operators import olap
from wardlens.plans.model import Between

CASES = [
    ("dimension_combine", ["hospital_county", "apr_mdc_description"]),
    ("metric_switch", ["apr_severity_description"]),
    ("drill_down", ["apr_mdc_description"]),
    ("drill_path", ["hospital_service_area"]),
    ("time_rollup_growth", ["discharge_year"]),
    ("trend_yoy", ["discharge_year"]),
    ("trend_monthly", ["year", "month"]),
    ("trend_year_range", ["discharge_year"]),
    ("pivot_long", ["apr_severity_description", "type_of_admission"]),
    ("summary", None),
    ("dimension_profile", ["dimension"]),
    ("dimension_values", ["hospital_county"]),
    ("case_detail", ["fact_id"]),
    ("two_value_compare", ["apr_mdc_description"]),
    ("pivot_wide", ["apr_severity_description"]),
    ("load_volume_monthly", ["period"]),
]


@pytest.mark.parametrize("name,keys", CASES)
def test_matches_sql(spark, data_dir, name, keys):
    check_job(spark, data_dir, getattr(jobs, name), getattr(jobs, name.upper() + "_SQL"), keys)


def test_unknown_names_are_rejected(spark, small_dir):
    model = star(spark, small_dir)
    with pytest.raises(ValueError, match="dimension"):
        olap.dimension_combine(model, ["no_such_dim"], ["cases"])
    with pytest.raises(ValueError, match="metric"):
        olap.dimension_combine(model, ["hospital_county"], ["no_such_metric"])
    with pytest.raises(ValueError, match="filter"):
        olap.dimension_combine(model, ["hospital_county"], ["cases"], {"no_such_filter": 1})


def test_drill_down_children_sum_to_parent(spark, small_dir):
    model = star(spark, small_dir)
    children = spark_rows(olap.drill_down(model, "apr_severity_description", "Extreme", "apr_mdc_description", ["cases"]))
    parent = spark_rows(olap.summary(model, ["cases"], {"apr_severity_description": "Extreme", "apr_mdc_description": Between(None, None)}))
    assert sum(r["cases"] for r in children) == parent[0]["cases"]


def test_pivot_wide_agrees_with_pivot_long(spark, small_dir):
    wide = spark_rows(jobs.pivot_wide(spark, small_dir))
    long_ = spark_rows(jobs.pivot_long(spark, small_dir))
    cells = {(r["apr_severity_description"], r["type_of_admission"] or "Missing"): r["cases"] for r in long_}
    wide_cells = {(r["apr_severity_description"], t): n for r in wide for t, n in r.items() if t != "apr_severity_description" and n is not None}
    assert cells == wide_cells


def test_pivot_wide_of_a_median(spark, small_dir):
    wide = olap.pivot_wide(star(spark, small_dir), "apr_severity_description", "type_of_admission", "median_charges")
    assert wide.where("Emergency > 0").count() >= 4
