"""Semantic-layer behaviour on a hand-made star: aliases, paging, argument checks."""

import pytest

from tests.helpers import spark_rows
from tests.test_edge_cases import _model, _row
from wardlens.operators import olap
from wardlens.plans.model import cube_query


def test_short_names_are_aliases_of_dimension_columns(spark):
    model = _model(spark, [_row(1, drg=1), _row(2, drg=2), _row(3, drg=2)])
    by_alias = spark_rows(cube_query(model, ["drg_code"], ["cases"], sort="drg_code", order="asc"))
    assert by_alias == [{"drg_code": 100, "cases": 1}, {"drg_code": 200, "cases": 2}]
    filtered = cube_query(model, [], ["cases"], {"severity_desc": "Extreme"}).first()["cases"]
    assert filtered == 2


def test_offset_and_limit_page_through_sorted_groups(spark):
    model = _model(spark, [_row(i, year=2010 + i) for i in range(1, 6)])
    page = spark_rows(cube_query(model, ["discharge_year"], ["cases"], sort="discharge_year", order="asc", offset=1, limit=2))
    assert [r["discharge_year"] for r in page] == [2012, 2013]


def test_argument_errors(spark):
    model = _model(spark, [_row(1)])
    with pytest.raises(ValueError):
        olap.dimension_combine(model, [], ["cases"])
    with pytest.raises(ValueError):
        cube_query(model, ["facility_name"], ["cases"], order="sideways")
    with pytest.raises(ValueError):
        cube_query(model, ["facility_name"], ["cases"], sort="total_costs")
    with pytest.raises(ValueError):
        olap.drill_path(model, [("facility_name", "North General"), ("facility_name", "x")], "race", ["cases"])
    with pytest.raises(ValueError):
        olap.drill_down(model, "facility_name", None, "race", ["cases"])


def test_metric_groups_share_one_aggregation(spark):
    model = _model(spark, [_row(1, charge="10.00"), _row(2, charge="30.00")])
    row = spark_rows(olap.metric_switch(model, ["facility_name"], {"a": ["cases", "avg_charges"], "b": ["avg_charges"]}))[0]
    assert row["a"] == {"cases": 2, "avg_charges": 20.0} and row["b"] == {"avg_charges": 20.0}
