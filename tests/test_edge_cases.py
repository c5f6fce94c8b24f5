"""Hand-made stars and columns for cases the generated tables do not show."""

import math
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.helpers import spark_rows
from wardlens.functions.quantiles import exact_median, index_quartiles, interpolated_percentiles
from wardlens.operators import casemix, cleaning, olap, stats
from wardlens.plans.model import Contains, StarModel, cube_query

FACT_SCHEMA = ("fact_id bigint, hospital_id bigint, patient_demo_id bigint, diagnosis_id bigint, procedure_id bigint, "
               "drg_id bigint, payment_id bigint, discharge_year int, type_of_admission string, "
               "patient_disposition string, emergency_department_indicator string, length_of_stay double, "
               "total_charges decimal(12,2), total_costs decimal(12,2), birth_weight double, batch_id bigint, "
               "loaded_at timestamp")


def _model(spark, facts):
    fact = spark.createDataFrame(facts, FACT_SCHEMA)
    dims = {
        "dim_hospital": spark.createDataFrame(
            [(1, 10, "North General", "0000001", "Area A", "County X"), (2, 11, "South Clinic", "0000002", None, None)],
            "hospital_id bigint, permanent_facility_id int, facility_name string, operating_certificate_number string, "
            "hospital_service_area string, hospital_county string"),
        "dim_patient": spark.createDataFrame([(1, "0-17", "F", "White", "Unknown", "123")],
                                             "patient_demo_id bigint, age_group string, gender string, race string, "
                                             "ethnicity string, zip_code_3digits string"),
        "dim_diagnosis": spark.createDataFrame([(1, "INF001", "SEPSIS 100% _X_")],
                                               "diagnosis_id bigint, ccsr_diagnosis_code string, ccsr_diagnosis_description string"),
        "dim_procedure": spark.createDataFrame([(1, "PR1", "ONE")], "procedure_id bigint, ccsr_procedure_code string, "
                                                                    "ccsr_procedure_description string"),
        "dim_drg": spark.createDataFrame(
            [(1, 100, "A", 1, "M1", 1, "Minor", "Minor", "Medical"), (2, 200, "B", 2, "M2", 4, "Extreme", None, "Surgical")],
            "drg_id bigint, apr_drg_code int, apr_drg_description string, apr_mdc_code int, apr_mdc_description string, "
            "apr_severity_code int, apr_severity_description string, apr_risk_of_mortality string, "
            "apr_medical_surgical_description string"),
        "dim_payment": spark.createDataFrame([(1, "Medicare", None, None)], "payment_id bigint, payment_typology_1 string, "
                                                                            "payment_typology_2 string, payment_typology_3 string"),
    }
    return StarModel(fact=fact, dims=dims)


def _row(fid, hosp=1, drg=1, year=2020, charge="100.00", stay=1.0, proc=1, cost=None):
    return (fid, hosp, 1, 1, proc, drg, 1, year, "Emergency", "Home", "Y", stay,
            None if charge is None else Decimal(charge), None if cost is None else Decimal(cost), None, 1, None)


@pytest.mark.parametrize("n", [1, 2, 3, 4, 7, 8, 9, 12, 25])
def test_order_statistics_match_sorting(spark, n):
    rng = random.Random(n)
    vals = [rng.choice([1.0, 2.0, 2.0, 3.5, rng.uniform(0, 100)]) for _ in range(n)]
    rows = [("g", v) for v in vals] + [("g", None), ("h", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    s = sorted(vals)
    med = exact_median(df, ["g"], "v").collect()
    assert len(med) == 1 and med[0].n == n
    want = (s[(n - 1) // 2] + s[n // 2]) / 2
    assert math.isclose(med[0].median, want)
    q = index_quartiles(df, ["g"], "v").first()
    assert q.q1 == (s[0] if n < 4 else s[n // 4]) and q.q3 == (s[-1] if n < 4 else s[3 * n // 4])
    p = interpolated_percentiles(df, ["g"], "v", {"p25": 0.25}).first()
    pos = 0.25 * (n - 1)
    lo, hi = s[math.floor(pos)], s[math.ceil(pos)]
    assert math.isclose(p.p25, lo + (pos - math.floor(pos)) * (hi - lo), abs_tol=1e-12)


def test_hot_group_median_is_exact(spark):
    # One group holds most rows; the bracket keeps the ranked set small and the answer exact.
    df = spark.range(0, 50000).select(F.when(F.col("id") % 10 == 0, F.lit("cold")).otherwise(F.lit("hot")).alias("g"),
                                      ((F.col("id") * 7919) % 100003).cast("double").alias("v"))
    got = {r.g: r.median for r in exact_median(df, ["g"], "v").collect()}
    rows = df.collect()
    for g in ("hot", "cold"):
        s = sorted(r.v for r in rows if r.g == g)
        assert got[g] == (s[(len(s) - 1) // 2] + s[len(s) // 2]) / 2


def test_null_keys_and_orphans_drop_out_of_joined_groups(spark):
    facts = [_row(1), _row(2, hosp=99), _row(3, proc=None), _row(4, hosp=2)]
    model = _model(spark, facts)
    by_county = {r["hospital_county"]: r["cases"] for r in spark_rows(cube_query(model, ["hospital_county"], ["cases"]))}
    assert by_county == {"County X": 2, None: 1}
    by_proc = spark_rows(cube_query(model, ["ccsr_procedure_code"], ["cases"]))
    assert by_proc == [{"ccsr_procedure_code": "PR1", "cases": 3}]
    assert spark_rows(olap.summary(model, ["cases"]))[0]["cases"] == 4


def test_contains_filter_treats_wildcards_literally(spark):
    model = _model(spark, [_row(1)])
    hit = cube_query(model, [], ["cases"], {"ccsr_diagnosis_description": Contains("100% _x")}).first()["cases"]
    miss = cube_query(model, [], ["cases"], {"ccsr_diagnosis_description": Contains("1%0")}).first()["cases"]
    assert (hit, miss) == (1, 0)


def test_list_and_null_filters(spark):
    model = _model(spark, [_row(1, hosp=1), _row(2, hosp=2)])
    got = cube_query(model, [], ["cases"], {"hospital_county": ["County X", None]}).first()["cases"]
    only_null = cube_query(model, [], ["cases"], {"hospital_county": None}).first()["cases"]
    assert (got, only_null) == (2, 1)


def test_growth_edges(spark):
    facts = [_row(1, year=2016, charge=None), _row(2, year=2017), _row(3, year=2019), _row(4, year=2019)]
    model = _model(spark, facts)
    out = {r["discharge_year"]: r for r in spark_rows(olap.time_rollup(model, ["cases", "total_charges"], compare_previous=True))}
    assert out[2016]["growth_cases"] is None
    assert out[2017]["growth_total_charges"] is None  # previous total is NULL
    assert out[2019]["growth_cases"] == 100.0  # against 2017: the gap is not filled
    yoy = {r["discharge_year"]: r for r in spark_rows(olap.calendar_change(model, ["cases"]))}
    assert yoy[2019]["yoy_cases"] is None and yoy[2017]["yoy_cases"] == 0.0


def test_cmi_with_all_null_group_and_zero_average(spark):
    model = _model(spark, [_row(1, hosp=1, charge="100.00"), _row(2, hosp=1, charge="300.00"), _row(3, hosp=2, charge=None)])
    rows = {r["facility_name"]: r for r in spark_rows(casemix.cmi_ranking(model, "hospital"))}
    overall = 400 / 3
    assert rows["North General"]["cmi"] == round(200 / overall, 4)
    assert rows["South Clinic"]["cmi"] is None and rows["South Clinic"]["weight_contribution"] is None
    zero = _model(spark, [_row(1, charge="0.00"), _row(2, hosp=2, charge="0.00")])
    assert {r["cmi"] for r in spark_rows(casemix.cmi_ranking(zero, "hospital"))} == {0.0}


def test_outliers_with_equal_values_flag_nothing(spark):
    model = _model(spark, [_row(i, drg=1 + i % 2, charge="50.00") for i in range(1, 9)])
    assert casemix.outliers(model, "avg_charges", "drg", "zscore").count() == 0
    assert casemix.outliers(model, "avg_charges", "drg", "iqr").count() == 0
    st = casemix.outlier_statistics(model, "avg_charges", "drg").first()
    assert (st["groups"], st["std"], st["outliers"]) == (2, 0.0, 0)
    with pytest.raises(ValueError):
        casemix.outliers(model, "avg_charges", "drg", "no_such_method")


def test_ratios_with_zero_divisors(spark):
    model = _model(spark, [_row(1, charge="0.00", stay=0.0, cost="5.00")])
    r = spark_rows(olap.summary(model, ["cost_ratio", "charges_per_day", "median_charges"]))[0]
    assert r["cost_ratio"] is None and r["charges_per_day"] is None and r["median_charges"] == 0.0
    empty = spark_rows(olap.summary(model, ["cases", "avg_charges", "median_charges"], {"discharge_year": 1900}))[0]
    assert empty == {"cases": 0, "avg_charges": None, "median_charges": None}


def test_pivot_with_null_row_value_and_missing_cell(spark):
    model = _model(spark, [_row(1, hosp=1, drg=1), _row(2, hosp=2, drg=2)])
    wide = spark_rows(olap.pivot_wide(model, "hospital_county", "apr_severity_description", "cases", values=["Minor", "Extreme"]))
    assert wide == [{"hospital_county": None, "Minor": None, "Extreme": 1}, {"hospital_county": "County X", "Minor": 1, "Extreme": None}]


def test_limit_ties_are_broken_by_dimensions(spark):
    model = _model(spark, [_row(1, hosp=1), _row(2, hosp=2)])
    top = spark_rows(cube_query(model, ["facility_name"], ["cases"], sort="cases", limit=1))
    assert top == [{"facility_name": "North General", "cases": 1}]


def test_survivor_dedup_counts_add_up(spark):
    rows = [(1, "k", None), (2, "k", None), (3, "k", 1), (4, None, None), (5, None, None)]
    df = spark.createDataFrame(rows, "id long, a string, b int")
    kept = cleaning.dedup_survivor(df, ["a", "b"], ["id"])
    assert sorted(r.id for r in kept.collect()) == [1, 3, 4]


def test_histogram_puts_maximum_in_last_bin(spark):
    df = spark.createDataFrame([(float(v),) for v in [0, 1, 2, 5, 10, 10]], "x double")
    rows = spark_rows(stats.histogram(df, "x", 10))
    assert [r["count"] for r in rows] == [1, 1, 1, 0, 0, 1, 0, 0, 0, 2]
    same = spark_rows(stats.histogram(spark.createDataFrame([(3.0,), (3.0,)], "x double"), "x", 10))
    assert same[0]["count"] == 2 and sum(r["count"] for r in same) == 2


def test_equal_values_reach_the_ranking_as_one_row(spark):
    from wardlens.functions.quantiles import MEDIAN_RANKS, bracketed_values, exact_median

    rows = spark.range(20_000).select(F.when(F.col("id") % 10 > 0, F.lit(3.0)).otherwise(F.col("id").cast("double")).alias("_x"))
    brackets = spark.createDataFrame([(3.0, 3.0, 9_999, 1, 3.0, 3.0, 10_000, 1)], ", ".join(
        f"_lo_{r.name} double, _hi_{r.name} double, _k_{r.name} long, _base_{r.name} long" for r in MEDIAN_RANKS))
    assert bracketed_values(rows, brackets, [], MEDIAN_RANKS).count() == 2
    assert exact_median(rows, [], "_x").first()["median"] == 3.0


def test_smoothing_of_long_series(spark):
    # Two made-up series with gaps, one of them cut into many ranges.
    draw = random.Random(4)
    rows = [("a" if i % 10 else None, i, None if i < 13 or draw.random() < 0.2 else draw.uniform(-5, 50)) for i in range(30_000)]
    found = {(r.g, r.t): r.smoothed for r in stats.exp_smoothing(spark.createDataFrame(rows, "g string, t int, v double"), "t", "v", 0.3, ["g"]).collect()}
    state = {}
    for g, t, v in rows:
        last = state.get(g)
        state[g] = last if v is None else v if last is None else 0.3 * v + 0.7 * last
        assert found[g, t] is None if state[g] is None else math.isclose(found[g, t], state[g], rel_tol=1e-9, abs_tol=1e-9)


def test_medians_shuffle_no_rows_by_group(spark, monkeypatch):
    from wardlens.functions import quantiles

    plans = []
    keep = quantiles.stored
    monkeypatch.setattr(quantiles, "stored", lambda df, name: plans.append(df._jdf.queryExecution().toString()) or keep(df, name))
    rows = spark.range(50_000).select((F.col("id") % 3).alias("hospital"), F.rand(1).alias("x"))
    found = quantiles.exact_median(rows, ["hospital"], "x")
    plans.append(found._jdf.queryExecution().toString())
    assert found.count() == 3 and len(plans) == 3
    # Rows meet their group's statistics by broadcast in both passes; only counted values of a bracket are ever shuffled.
    counting, ranking = (plan[plan.index("== Physical Plan =="):] for plan in plans[1:])
    assert "BroadcastHashJoin" in counting and "SortMergeJoin" not in counting
    assert "BroadcastHashJoin" in ranking[ranking.index("partial_count(1)"):]
