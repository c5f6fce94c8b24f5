import csv
import os
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same, check_job, duck_rows, spark_rows
from wardlens.jobs import streaming as jobs
from wardlens.sources.delivery import DELIVERY_FIELDS, delivery_schema
from wardlens.streaming import ingest


@pytest.mark.parametrize("name,keys", [("incremental_ingest", ["row_id"]), ("stream_year_totals", ["discharge_year"])])
def test_matches_sql(spark, data_dir, name, keys):
    check_job(spark, data_dir, getattr(jobs, name), getattr(jobs, name.upper() + "_SQL"), keys)


def _split_delivery(data_dir, landing, parts):
    """Write the stored delivery as several files, one per slice of batch ids (landing folder)."""
    t = pq.read_table(os.path.join(data_dir, "discharge_delivery.parquet"))
    batches = sorted(set(t.column("batch_id").to_pylist()))
    os.makedirs(landing, exist_ok=True)
    chunk = max(1, len(batches) // parts)
    for i in range(0, len(batches), chunk):
        keep = set(batches[i:i + chunk])
        mask = [b in keep for b in t.column("batch_id").to_pylist()]
        pq.write_table(t.filter(mask), os.path.join(landing, f"part-{i:04d}.parquet"))


def test_restart_and_replay_keep_exactly_once(spark, data_dir, tmp_path):
    landing, work = str(tmp_path / "landing"), str(tmp_path / "work")
    _split_delivery(data_dir, landing, 4)
    spark.read.parquet(os.path.join(data_dir, "dim_diagnosis.parquet")).write.parquet(f"{work}/dim")
    args = (spark, landing, f"{work}/table", f"{work}/dim", f"{work}/ckpt")
    ingest.incremental_ingest(*args, max_files_per_trigger=1).awaitTermination()
    first = spark_rows(ingest.read_ingested(spark, f"{work}/table"))
    # Restart on the same checkpoint: nothing new arrives, nothing is added.
    ingest.incremental_ingest(*args, max_files_per_trigger=1).awaitTermination()
    # Replay the last batch: drop its commit marker so the stream runs it again.
    commits = sorted(int(f) for f in os.listdir(f"{work}/ckpt/commits") if f.isdigit())
    os.remove(f"{work}/ckpt/commits/{commits[-1]}")
    crc = f"{work}/ckpt/commits/.{commits[-1]}.crc"
    if os.path.exists(crc):
        os.remove(crc)
    ingest.incremental_ingest(*args, max_files_per_trigger=1).awaitTermination()
    again = spark_rows(ingest.read_ingested(spark, f"{work}/table"))
    assert len(commits) >= 2
    assert_same(again, first, ["row_id"])
    assert_same(first, duck_rows(data_dir, jobs.INCREMENTAL_INGEST_SQL), ["row_id"])
    dim = spark.read.parquet(f"{work}/dim")
    assert dim.select("ccsr_diagnosis_code").distinct().count() == dim.count()
    codes = {r[0] for r in dim.select("ccsr_diagnosis_code").collect()}
    assert {r["ccsr_diagnosis_code"] for r in first if r["ccsr_diagnosis_code"]} <= codes


def test_year_totals_survive_restart(spark, data_dir, tmp_path):
    landing, work = str(tmp_path / "landing"), str(tmp_path / "work")
    _split_delivery(data_dir, landing, 3)
    ingest.stream_year_totals(spark, landing, f"{work}/totals", f"{work}/ckpt", max_files_per_trigger=1).awaitTermination()
    ingest.stream_year_totals(spark, landing, f"{work}/totals", f"{work}/ckpt", max_files_per_trigger=1).awaitTermination()
    got = spark_rows(ingest.read_year_totals(spark, f"{work}/totals"))
    assert_same(got, duck_rows(data_dir, jobs.STREAM_YEAR_TOTALS_SQL), ["discharge_year"])


def test_files_that_arrive_newest_first_count_every_line_once(spark, data_dir, tmp_path):
    landing, work = str(tmp_path / "landing"), str(tmp_path / "work")
    os.makedirs(landing)
    lines = spark.read.parquet(os.path.join(data_dir, "discharge_delivery.parquet")).toPandas().sort_values("received_at", ascending=False)
    size = -(-len(lines) // 4)
    for i in range(4):
        part = lines.iloc[i * size:(i + 1) * size]
        spark.createDataFrame(part, delivery_schema()).coalesce(1).write.mode("append").parquet(landing)
        ingest.stream_year_totals(spark, landing, f"{work}/totals", f"{work}/ckpt").awaitTermination()
    got = spark_rows(ingest.read_year_totals(spark, f"{work}/totals"))
    assert_same(got, duck_rows(data_dir, jobs.STREAM_YEAR_TOTALS_SQL), ["discharge_year"])


def _write_csv(path, batch, ids, reverse):
    """A file of lines made up for the test, with the columns in one order or the other."""
    names = ["batch_id", "row_id", *[f.replace("_", " ") for f in DELIVERY_FIELDS]]
    rows = [[batch, i, *[f'line {i}, "{k}"\n' if k % 9 == 0 else "" if k % 5 == 0 else f" {k}" for k in range(len(DELIVERY_FIELDS))]] for i in ids]
    with open(path, "w", encoding="utf-8-sig", newline="") as file:
        csv.writer(file, lineterminator="\n").writerows([r[::-1] if reverse else r for r in [names, *rows]])


def test_csv_files_in_any_order_keep_each_line_once(spark, tmp_path):
    landing, table, checkpoint = tmp_path / "landing", str(tmp_path / "table"), str(tmp_path / "ckpt")
    landing.mkdir()
    arrivals = [(2, [5, 6], True), (1, [1, 2, 3], False), (2, [6, 7], False), (1, [3, 1], True), (1, [4], True)]
    for turn, (batch, ids, reverse) in enumerate(arrivals):
        _write_csv(landing / f"{turn}.csv", batch, ids, reverse)
        if turn != 1:
            ingest.ingest_csv(spark, str(landing), table, checkpoint, max_files_per_trigger=1).awaitTermination()
    commits = sorted((int(f) for f in os.listdir(f"{checkpoint}/commits") if f.isdigit()))
    for file in (f"{commits[-1]}", f".{commits[-1]}.crc"):  # the last batch runs again
        os.remove(f"{checkpoint}/commits/{file}")
    ingest.ingest_csv(spark, str(landing), table, checkpoint).awaitTermination()
    rows = ingest.read_csv_lines(spark, table).orderBy("row_id").collect()
    assert [(r.row_id, r.batch_id) for r in rows] == [(1, 1), (2, 1), (3, 1), (4, 1), (5, 2), (6, 2), (7, 2)]
    assert all(tuple(r)[2:] == tuple(f'line {r.row_id}, "{k}"\n' if k % 9 == 0 else None if k % 5 == 0 else f" {k}" for k in range(33)) for r in rows)
    assert not os.path.exists(f"{checkpoint}/state")


def test_only_the_batches_at_hand_are_compared(spark, tmp_path):
    table = str(tmp_path / "table")
    ingest.append_unseen(spark.createDataFrame([(1, 1), (2, 2)], "row_id long, batch_id long"), 0, table, ["batch_id"])
    shutil.move(f"{table}/batch_id=1", tmp_path / "elsewhere")  # reading it again would now fail or count line 1 as new
    ingest.append_unseen(spark.createDataFrame([(2, 2), (3, 2)], "row_id long, batch_id long"), 1, table, ["batch_id"])
    assert sorted(r.row_id for r in spark.read.parquet(table).collect()) == [2, 3]


def test_delivery_without_charges_gives_no_rows(spark, data_dir, tmp_path):
    lines = spark.read.parquet(os.path.join(data_dir, "discharge_delivery.parquet")).limit(50)
    lines.withColumn("Total_Charges", F.lit("0")).withColumn("CCSR_Diagnosis_Code", F.lit("NEW999")).write.parquet(f"{tmp_path}/landing")
    spark.read.parquet(os.path.join(data_dir, "dim_diagnosis.parquet")).write.parquet(f"{tmp_path}/dim")
    ingest.incremental_ingest(spark, f"{tmp_path}/landing", f"{tmp_path}/table", f"{tmp_path}/dim", f"{tmp_path}/ckpt").awaitTermination()
    assert ingest.read_ingested(spark, f"{tmp_path}/table").collect() == []
    assert spark.read.parquet(f"{tmp_path}/dim").where("ccsr_diagnosis_code = 'NEW999'").count() == 1
