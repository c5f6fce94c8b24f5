import os

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same, check_job, duck_rows, spark_rows
from wardlens.functions.parse import parse_int_strict
from wardlens.jobs import warehouse as jobs
from wardlens.operators import warehouse
from wardlens.operators.warehouse import FACT_MEASURES, STAR_DIMENSIONS, WAREHOUSE_DIMENSIONS, build_star
from wardlens.sources.delivery import distinct_lines

JOBS = [("fact_build", ["row_id"]), ("append_new_years", ["row_id"]), ("load_profile", ["item"]),
        ("refused_years", ["discharge_year"])]


@pytest.mark.parametrize("name,keys", JOBS)
def test_matches_sql(spark, data_dir, name, keys):
    check_job(spark, data_dir, getattr(jobs, name), getattr(jobs, name.upper() + "_SQL"), keys)


def _members_and_ids(df):
    rows = spark_rows(df)
    ids = [r["diagnosis_id"] for r in rows]
    assert len(set(ids)) == len(ids) and all(i > 0 for i in ids)
    return [{"ccsr_diagnosis_code": r["ccsr_diagnosis_code"], "ccsr_diagnosis_description": r["ccsr_diagnosis_description"]}
            for r in rows]


def test_dim_extract(spark, data_dir):
    members = _members_and_ids(jobs.dim_extract(spark, data_dir))
    assert_same(members, duck_rows(data_dir, jobs.DIM_EXTRACT_MEMBERS_SQL), ["ccsr_diagnosis_code"])


def test_dim_upsert_keeps_existing_and_is_idempotent(spark, data_dir):
    from wardlens.operators.warehouse import upsert_dim

    out = jobs.dim_upsert(spark, data_dir)
    members = _members_and_ids(out)
    assert_same(members, duck_rows(data_dir, jobs.DIM_UPSERT_MEMBERS_SQL), ["ccsr_diagnosis_code"])
    again = upsert_dim(out, jobs.diagnosis_members(jobs.delivery(spark, data_dir)), "ccsr_diagnosis_code", "diagnosis_id")
    assert again.count() == out.count()


def test_star_build_keys_resolve(spark, small_dir):
    fact = jobs.star_build(spark, small_dir)
    rows = fact.count()
    assert rows > 0
    assert fact.select("fact_id").distinct().count() == rows
    assert fact.where(F.col("total_charges") <= 0).count() == 0


def test_star_has_one_member_per_key_and_an_id_for_every_key(spark):
    # Made-up lines: copies of one discharge that differ in case or lack a part of a key.
    columns = list(dict.fromkeys(c for keys, attrs, _ in STAR_DIMENSIONS.values() for c in [*keys, *attrs])) + FACT_MEASURES
    line = {c: f"Some {c}" for c in columns} | {"gender": "M", "age_group": "0 to 17", "payment_typology_2": None}
    lines = [line, line | {"gender": "male", "age_group": "0-17", "ccsr_diagnosis_code": "some CCSR_diagnosis_code"},
             line | {"payment_typology_1": "some payment_typology_1", "permanent_facility_id": None}, line | {"race": None},
             line | {"ccsr_procedure_code": None}]
    flat = spark.createDataFrame([(i, *[x[c] for c in columns]) for i, x in enumerate(lines)],
                                 "row_id long, " + ", ".join(f"{c} string" for c in columns))
    star = build_star(flat)
    sizes = {name: star[name].count() for name in STAR_DIMENSIONS}
    assert sizes == {"dim_hospital": 2, "dim_patient": 2, "dim_diagnosis": 1, "dim_procedure": 1, "dim_drg": 1, "dim_payment": 1}
    ids = [id_col for _, _, id_col in STAR_DIMENSIONS.values()]
    missing = {r.fact_id: [c for c in ids if r[c] is None] for r in star["discharge_fact"].collect()}
    assert missing == {0: [], 1: [], 2: [], 3: [], 4: ["procedure_id"]}


def test_year_append_refuses_loaded_years(spark, small_dir):
    before = spark.read.parquet(f"{small_dir}/discharge_fact.parquet")
    after = jobs.delivery_year_append(spark, small_dir)
    loaded = {r[0] for r in before.select("discharge_year").distinct().collect()}
    grown = {r["discharge_year"]: r["count"] for r in spark_rows(after.groupBy("discharge_year").count())}
    old = {r["discharge_year"]: r["count"] for r in spark_rows(before.groupBy("discharge_year").count())}
    for y in loaded:
        assert grown[y] == old[y]
    assert sum(grown.values()) > sum(old.values())
    keys = ["hospital_id", "patient_demo_id", "diagnosis_id", "drg_id", "payment_id", "discharge_year"]
    assert after.where(" or ".join(f"{k} is null" for k in keys)).count() == 0
    assert after.select("fact_id").distinct().count() == after.count()


def test_year_append_builds_no_rows_of_loaded_years(spark, small_dir, monkeypatch):
    built = []
    fact_rows = warehouse.fact_rows
    monkeypatch.setattr(warehouse, "fact_rows", lambda lines, *rest: built.append(lines) or fact_rows(lines, *rest))
    jobs.delivery_year_append(spark, small_dir)
    loaded = spark.read.parquet(f"{small_dir}/discharge_fact.parquet").select("discharge_year").distinct()
    assert built[0].count() > 0 and built[0].join(loaded, "discharge_year").count() == 0


def test_large_delivery_is_not_broadcast_to_find_held_lines(spark, monkeypatch):
    lines = spark.createDataFrame([(1, "a", 5), (2, " A ", 5), (3, None, 5), (4, "b", None), (5, "b", 6)], "row_id long, code string, stay int")
    facts = spark.createDataFrame([("A", 5.0), (None, 5.0), ("B", None), ("b", 7.0)], "code string, stay double")
    for most, broadcast in ((100, True), (1, False)):
        monkeypatch.setattr(warehouse, "BROADCAST_KEYS", most)
        held = warehouse.held_lines(lines, facts, ["code", "stay"])
        assert sorted(r.row_id for r in held.collect()) == [1, 2, 3, 4]
        assert ("BroadcastHashJoin" in held._jdf.queryExecution().executedPlan().toString()) == broadcast


def test_year_append_force_replaces_slices(spark, small_dir):
    before = spark.read.parquet(f"{small_dir}/discharge_fact.parquet")
    after = jobs.delivery_year_append(spark, small_dir, force=True)
    assert after.select("fact_id").distinct().count() == after.count()
    lines = distinct_lines(jobs.delivery(spark, small_dir), ["Discharge_Year"]).select(parse_int_strict("Discharge_Year").alias("year"))
    delivered = {r["year"]: r["count"] for r in lines.groupBy("year").count().collect() if r["year"] is not None}
    old = {r["discharge_year"]: r["count"] for r in before.groupBy("discharge_year").count().collect()}
    assert {r["discharge_year"]: r["count"] for r in after.groupBy("discharge_year").count().collect()} == old | delivered


def test_refused_years_are_reported_and_forced_ones_replaced(spark, small_dir, tmp_path):
    target = str(tmp_path / "lines")
    accepted = jobs.append_new_years(spark, small_dir, target=target).count()
    refused = spark.read.parquet(f"{target}/refused_years")
    assert sorted(map(tuple, refused.collect()), key=str) == sorted(map(tuple, jobs.refused_years(spark, small_dir).collect()), key=str)
    more = refused.where("discharge_year is not null").agg(F.sum("lines")).first()[0]
    for _ in range(2):
        assert jobs.append_new_years(spark, small_dir, force=True, target=target).count() == accepted + more


def test_new_members_are_found_once(spark, data_dir, tmp_path):
    for name in WAREHOUSE_DIMENSIONS:
        spark.read.parquet(f"{data_dir}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    found = spark_rows(jobs.delivery_new_members(spark, data_dir, str(tmp_path)))
    assert_same(found, duck_rows(data_dir, jobs.DELIVERY_NEW_MEMBERS_SQL), ["dimension", "member"])
    assert spark_rows(jobs.delivery_new_members(spark, data_dir, str(tmp_path))) == []


def test_delivery_without_charges_gives_no_rows(spark, small_dir, tmp_path):
    for name in os.listdir(small_dir):
        if name.startswith(("dim_", "discharge_fact")):
            os.symlink(f"{small_dir}/{name}", tmp_path / name)
    lines = spark.read.parquet(f"{small_dir}/discharge_delivery.parquet").withColumn("Total_Charges", F.lit("0"))
    lines.write.parquet(f"{tmp_path}/discharge_delivery.parquet")
    assert jobs.star_build(spark, str(tmp_path)).collect() == []
    assert jobs.delivery_year_append(spark, str(tmp_path)).count() > 0


def test_loads_name_the_same_members(spark, small_dir, tmp_path):
    """Members added from a delivery are those that the yearly append finds: it adds none after them."""
    for name in WAREHOUSE_DIMENSIONS:
        spark.read.parquet(f"{small_dir}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    jobs.delivery_new_members(spark, small_dir, str(tmp_path))
    for name in ("discharge_fact", "discharge_delivery"):
        os.symlink(f"{small_dir}/{name}.parquet", tmp_path / f"{name}.parquet")
    before = {name: spark.read.parquet(f"{tmp_path}/{name}.parquet") for name in WAREHOUSE_DIMENSIONS}
    fact = jobs.delivery_year_append(spark, str(tmp_path))
    for name in before:
        key = WAREHOUSE_DIMENSIONS[name][2]
        assert fact.where(F.col(key).isNotNull()).select(key).distinct().join(before[name], key, "left_anti").join(
            spark.read.parquet(f"{small_dir}/discharge_fact.parquet").select(key), key, "left_anti").count() == 0  # orphans apart
