import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same, check_job, duck_rows, spark_rows
from wardlens.jobs import marts as jobs
from wardlens.jobs.common import star
from wardlens.operators.snapshots import sync_years
from wardlens.plans.model import METRICS, Between, Contains, cube_query
from wardlens.plans.sums import write_sums

JOBS = [("wide_table_build", ["fact_id"]), ("aggregate_store", ["dimension", "value", "discharge_year", "region"]), ("facility_benchmark", ["hospital_id"]),
        ("dashboard_rankings", ["dimension", "metric", "discharge_year", "region", "rank"]), ("charge_change_drivers", ["region", "discharge_year"]),
        ("bed_census_daily", ["hospital_id", "day"]), ("overview_panels", ["panel", "labels"]), ("yearly_copy_sync", ["discharge_year"])]


@pytest.mark.parametrize("name,keys", JOBS)
def test_matches_sql(spark, data_dir, name, keys):
    check_job(spark, data_dir, getattr(jobs, name), getattr(jobs, name.upper() + "_SQL"), keys, 1e-7)


def test_distinct_counts_come_near_the_exact_ones(spark, data_dir):
    def as_float(rows):
        return [row | {name: float(row[name]) for name in jobs.SPAN_COUNTS} for row in rows]

    found, exact = spark_rows(jobs.variety_in_year_spans(spark, data_dir)), duck_rows(data_dir, jobs.VARIETY_IN_YEAR_SPANS_SQL)
    assert_same(as_float(found), as_float(exact), ["region", "from_year", "to_year"], 0.08)


def test_stored_sums_answer_like_the_discharges(spark, data_dir, tmp_path):
    plain, fast = star(spark, data_dir), star(spark, data_dir)
    # Two loads, one after the other, into the same folder.
    early, late = star(spark, data_dir), star(spark, data_dir)
    early.fact, late.fact = plain.fact.where("fact_id % 3 = 0"), plain.fact.where("fact_id % 3 <> 0")
    dimensions = ["hospital_area", "facility_name", "year", "severity_desc", "hospital_id"]
    write_sums(early, dimensions, str(tmp_path / "sums"))
    fast.sums = [write_sums(late, dimensions, str(tmp_path / "sums"), "append")]
    metrics = [m for m in METRICS if METRICS[m].holistic is None]
    for by, filters in [([], {}), (["year"], {}), (["hospital", "severity_desc"], {"year_start": 2021}), (["hospital_service_area"], {"severity_desc": None}),
                        (["facility_name"], {"hospital_area": Contains("a"), "year": Between(None, 2022)}), (["year"], {"facility_name": "no such hospital"}), ([], {"year": 1})]:
        query = cube_query(fast, by, metrics, filters)
        assert_same(spark_rows(query), spark_rows(cube_query(plain, by, metrics, filters)), by or None)
        assert all("/sums" in file for file in query.inputFiles())
    for by, metric in [(["gender"], "cases"), (["year"], "median_charges")]:
        assert any("discharge_fact" in file for file in cube_query(fast, by, [metric]).inputFiles())


def test_only_changed_years_are_written(spark, tmp_path):
    def table(rows):
        return spark.createDataFrame(rows, "id int, a string, b string, year int")

    def sync(rows):
        return {r.year: r.status for r in sync_years(table(rows), target, "year").collect()}

    def files():
        return {f.name for f in (tmp_path / "copy" / "rows").rglob("*.parquet")}

    target = str(tmp_path / "copy")
    rows = [(1, "x", None, 2020), (1, "x", None, 2020), (2, "y", "z", 2021), (3, None, None, None)]
    assert sync(rows) == {2020: "new", 2021: "new", None: "new"}
    first = files()
    assert sync(rows[::-1]) == {2020: "unchanged", 2021: "unchanged", None: "unchanged"} and files() == first
    # A value moves to the column beside it, a repeated row goes, a year is missing, and another comes.
    changed = [(1, None, "x", 2020), (1, "x", None, 2020), (3, None, None, None), (4, "n", "n", 2022)]
    assert sync(changed) == {2020: "changed", 2021: "missing", None: "unchanged", 2022: "new"}
    stored = spark.read.parquet(f"{target}/rows").select("id", "a", "b", F.col("year").cast("int"))
    assert stored.exceptAll(table(changed + rows[2:3])).count() == 0 and stored.count() == 5
    assert sync([]) == {2020: "missing", 2021: "missing", None: "missing", 2022: "missing"}
