"""Plan shape checks: what the optimizer must do for these reports to hold at scale."""

import contextlib
import io

from wardlens.jobs import casemix, cleaning, olap, quality
from wardlens.jobs.common import star
from wardlens.plans.model import cube_query


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def _tree(plan: str) -> str:
    return plan.split("\n\n")[0]


def test_star_join_prunes_pushes_and_broadcasts(spark, small_dir):
    plan = _plan(olap.dimension_combine(spark, small_dir))
    assert _tree(plan).count("BroadcastHashJoin") == 2
    assert "dim_patient" not in plan and "dim_payment" not in plan and "dim_diagnosis" not in plan
    assert "GreaterThanOrEqual(discharge_year,2019)" in plan and "LessThanOrEqual(discharge_year,2022)" in plan
    fact_scan = plan[plan.index("discharge_fact.parquet"):]
    read_schema = fact_scan[fact_scan.index("ReadSchema"):].split("\n")[0]
    assert "patient_demo_id" not in read_schema and "total_costs" not in read_schema
    assert "TakeOrderedAndProject" in plan
    assert "SinglePartition" not in plan


def test_partial_aggregation_before_the_shuffle(spark, small_dir):
    plan = _plan(casemix.drg_cost_ranking(spark, small_dir))
    assert "partial_count" in plan and "partial_sum" in plan


def test_fact_only_report_joins_nothing(spark, small_dir):
    plan = _plan(cube_query(star(spark, small_dir), ["discharge_year"], ["cases"]))
    assert "Join" not in plan


def test_field_profile_limits_top_k_before_the_shuffle(spark, small_dir):
    plan = _plan(quality.field_profile(spark, small_dir))
    assert "WindowGroupLimit" in plan


def test_quality_rules_are_one_scan(spark, small_dir):
    plan = _plan(quality.quality_ranges(spark, small_dir))
    assert _tree(plan).count("Scan parquet") == 1


def test_delivery_is_pruned_before_repeats_are_dropped(spark, small_dir):
    plan = _plan(cleaning.clean_money(spark, small_dir))
    read_schema = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert read_schema.count(":string") == 2 and "row_id" in read_schema
