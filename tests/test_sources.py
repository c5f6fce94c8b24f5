import csv
import os

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tests.helpers import spark_rows
from wardlens.functions import parse_decimal_money, parse_truncated_int, utrim
from wardlens.operators import cleaning
from wardlens.sources.delivery import DELIVERY_FIELDS, load_delivery_csv, read_delivery_csv, read_delivery_csv_by_header


def test_csv_round_trip_with_bom_and_spaced_headers(spark, small_dir, tmp_path):
    lines = spark.read.parquet(os.path.join(small_dir, "discharge_delivery.parquet")).select(*DELIVERY_FIELDS)
    rows = lines.limit(300).collect()
    path = tmp_path / "upload.csv"
    with open(path, "w", encoding="utf-8-sig", newline="") as fh:
        w = csv.writer(fh)
        w.writerow([{"Zip_Code_3digits": "Zip Code - 3 digits"}.get(f, f.replace("_", " ")) for f in DELIVERY_FIELDS])
        for r in rows:
            w.writerow(["" if v is None else v for v in r])
    by_position = read_delivery_csv(spark, str(path))
    by_header = read_delivery_csv_by_header(spark, str(path)).select(*DELIVERY_FIELDS)
    want = [{k: ("" if v is None else v) for k, v in r.asDict().items()} for r in rows]
    for df in (by_position, by_header):
        got = [{k: ("" if v is None else v) for k, v in r.items()} for r in spark_rows(df)]
        assert len(got) == len(want)
        assert sorted(map(lambda d: tuple(d.values()), got)) == sorted(map(lambda d: tuple(d.values()), want))


def test_parsers_on_hand_made_text(spark):
    # Made-up money and integer text, including the awkward spellings seen in deliveries.
    rows = [("$1,234.50", "120 +"), ("¥10", "3.7"), ("", " 12 "), ("abc", "1,000"), ("nan", ""), (None, "1e400"),
            ("\xa0-5.005\n", "-1"), ("99999999999.99", "2147483648"), ("12.", "-7.9")]
    df = spark.createDataFrame(rows, "m string, i string")
    got = df.select(parse_decimal_money("m", "$,¥").alias("m"), parse_truncated_int("i").alias("i")).collect()
    money = [None if r.m is None else str(r.m) for r in got]
    ints = [r.i for r in got]
    assert money == ["1234.50", "10.00", None, None, None, None, "-5.01", None, None]
    assert ints == [None, 3, 12, 1000, None, None, -1, None, -7]


def test_text_repair_on_hand_made_values(spark):
    # Made-up delivered values: missing-value tokens, stray white space and spelling variants.
    vals = ["nan", "NaN", " a\n", "\xa0a", "", None, "N/A", " 0 to 17 ", "Male", "f"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "row_id int, v string")
    trimmed = [r[1] for r in df.select("row_id", utrim("v")).orderBy("row_id").collect()]
    assert trimmed == ["nan", "NaN", "a", "a", "", None, "N/A", "0 to 17", "Male", "f"]
    tok = cleaning.null_tokens(df, ["v"]).orderBy("row_id").collect()
    assert [r.v for r in tok] == [None, None, " a\n", "\xa0a", None, None, "N/A", " 0 to 17 ", "Male", "f"]
    enums = cleaning.normalize_enums(df.select("row_id", F.col("v").alias("Gender"), F.col("v").alias("Age_Group")))
    out = enums.orderBy("row_id").collect()
    assert out[7].Age_Group == "0 to 17" and out[8].Gender == "M" and out[9].Gender == "F"


def test_median_of_two_amounts_is_rounded_half_up(spark):
    amounts = spark.sql("select * from values (1, 41561.10bd), (2, 41561.11bd), (3, null) t(id, x)").selectExpr("id", "cast(x as decimal(12,2)) x")
    assert {r.id: str(r.x) for r in cleaning.impute_median(amounts, ["x"]).collect()}[3] == "41561.11"


def test_impute_median_over_made_up_column(spark):
    df = spark.createDataFrame([(1, 3), (2, None), (3, 1), (4, 4), (5, None), (6, 2)], "id int, x int")
    got = {r.id: r.x for r in cleaning.impute_median(df, ["x"]).collect()}
    assert got == {1: 3, 2: 3, 3: 1, 4: 4, 5: 3, 6: 2}  # median of 1,2,3,4 is 2.5, rounded half up to 3
    empty = spark.createDataFrame([(1, None)], "id int, x int")
    assert cleaning.impute_median(empty, ["x"]).first().x == 0


def _write_csv(folder, header, rows):
    folder.mkdir(parents=True)
    with open(folder / "part.csv", "w", encoding="utf-8-sig", newline="") as file:
        csv.writer(file, lineterminator="\n").writerows([header, *rows])


def test_csv_files_keep_every_value_whatever_their_column_order(spark, tmp_path):
    # Made-up values with everything that quoting has to protect.
    values = ["a\r\nb", "a\nb", " x ", "\\", 'q"q', '\\"', ",", "nan", "N/A", "\u2028\xa0", "é", "#c", "\t", "'", '""', ""]
    row = [values[i % len(values)] for i in range(len(DELIVERY_FIELDS))]
    header = [{"Zip_Code_3digits": "Zip Code - 3 digits"}.get(f, f.replace("_", " ")) for f in DELIVERY_FIELDS]
    _write_csv(tmp_path / "files/source_file=one", header, [row, row])
    _write_csv(tmp_path / "files/source_file=2024", header[::-1], [row[::-1]])
    got = sorted(tuple(r) for r in load_delivery_csv(spark, str(tmp_path / "files")).collect())
    want = tuple(v or None for v in row)
    assert [r[0] for r in got] == ["2024", "one", "one"] and all(r[1:] == want for r in got)


def test_csv_file_with_another_header_is_refused(spark, tmp_path):
    _write_csv(tmp_path / "files/source_file=one", ["Gender", "Shoe Size"], [["F", "38"]])
    with pytest.raises(PythonException, match="Shoe Size"):
        load_delivery_csv(spark, str(tmp_path / "files")).collect()


def test_csv_line_with_a_value_too_many_is_refused(spark, tmp_path):
    _write_csv(tmp_path / "files/source_file=one", DELIVERY_FIELDS, [["x"] * 33, ["x"] * 34])
    with pytest.raises(PythonException, match="more or fewer values"):
        load_delivery_csv(spark, str(tmp_path / "files")).collect()
