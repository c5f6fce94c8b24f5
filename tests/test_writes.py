"""Write paths: slice replacement commits only when rows were removed."""

from pyspark.sql import DataFrameWriter

from tests.helpers import spark_rows
from wardlens.operators.warehouse import replace_year_slice, write_partitioned


def _table(spark, rows):
    return spark.createDataFrame(rows, "id long, year int, a string")


def test_table_without_rows_reads_back(spark, tmp_path):
    assert write_partitioned(_table(spark, []), str(tmp_path / "none"), "year").columns == ["id", "a", "year"]


def test_slice_without_repeats_is_left_as_it_was(spark, tmp_path):
    path = str(tmp_path / "t")
    write_partitioned(_table(spark, [(1, 2022, "x"), (2, 2022, "y"), (3, 2021, "x")]), path, "year")
    before = sorted(spark_rows(spark.read.parquet(path)), key=lambda r: r["id"])
    report = spark_rows(replace_year_slice(spark, path, 2022, ["year", "a"], ["id"], str(tmp_path / "stage"), year_col="year"))
    assert report == [{"year": 2022, "rows_before": 2, "rows_after": 2, "committed": False}]
    assert sorted(spark_rows(spark.read.parquet(path)), key=lambda r: r["id"]) == before


def test_slice_with_repeats_is_replaced_and_other_years_kept(spark, tmp_path):
    path = str(tmp_path / "t")
    rows = [(1, 2022, "x"), (2, 2022, "x"), (3, 2022, None), (4, 2022, None), (5, 2021, "x"), (6, 2021, "x")]
    write_partitioned(_table(spark, rows), path, "year")
    report = spark_rows(replace_year_slice(spark, path, 2022, ["year", "a"], ["id"], str(tmp_path / "stage"), year_col="year"))
    assert report[0]["committed"] and report[0]["rows_after"] == 2
    assert sorted(r["id"] for r in spark_rows(spark.read.parquet(path))) == [1, 3, 5, 6]


def test_partitioned_write_needs_no_sort(spark, tmp_path, monkeypatch):
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before, seen, write = spark.conf.get(name), [], DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, *args, **options: seen.append(int(spark.conf.get(name))) or write(self, *args, **options))
    rows = spark.range(0, 1000, 1, 1).selectExpr("id", "int(2000 + id % 60) as year")
    stored = write_partitioned(rows, str(tmp_path / "t"), "year")
    assert seen[0] > 1 and spark.conf.get(name) == before
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, rows.collect()))
