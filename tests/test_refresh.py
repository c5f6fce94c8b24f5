from tests.helpers import check_job, spark_rows
from wardlens.jobs import refresh as jobs
from wardlens.operators.marts import STORE_KEYS, merged_sums


def test_matches_sql(spark, data_dir):
    check_job(spark, data_dir, jobs.warehouse_refresh, jobs.WAREHOUSE_REFRESH_SQL, ["discharge_year", "ccsr_diagnosis_code"])


def test_second_run_adds_nothing_and_sums_follow(spark, small_dir, tmp_path):
    target = str(tmp_path / "warehouse")
    jobs._sums(jobs.tables(spark, small_dir)).write.parquet(f"{target}/sums")
    first = spark_rows(jobs.warehouse_refresh(spark, small_dir, target))
    again = spark_rows(jobs.warehouse_refresh(spark, small_dir, target))
    assert sum(r["added"] for r in first) > 0 and sum(r["added"] for r in again) == 0
    assert sum(r["discharges"] for r in first) == sum(r["discharges"] for r in again)
    star = jobs._with_additions(jobs.tables(spark, small_dir), target)
    keys = ["hospital_id", "patient_demo_id", "diagnosis_id", "drg_id", "payment_id"]
    added = spark.read.parquet(f"{target}/discharge_fact")
    assert added.where(" or ".join(f"{k} is null" for k in keys)).count() == 0
    assert star["discharge_fact"].select("fact_id").distinct().count() == star["discharge_fact"].count()
    sums = merged_sums(spark.read.parquet(f"{target}/sums"))
    assert sums.exceptAll(jobs._sums(star).select(*STORE_KEYS, *[c for c in sums.columns if c not in STORE_KEYS])).count() == 0
