"""The raw flat delivery: 33 upstream fields as text plus delivery metadata."""

from __future__ import annotations

import csv
import re
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamReader

# The 33 upstream fields, in upstream order and spelling.
DELIVERY_FIELDS = [
    "Hospital_Service_Area", "Hospital_County", "Operating_Certificate_Number", "Permanent_Facility_Id",
    "Facility_Name", "Age_Group", "Zip_Code_3digits", "Gender", "Race", "Ethnicity", "Length_of_Stay",
    "Type_of_Admission", "Patient_Disposition", "Discharge_Year", "CCSR_Diagnosis_Code",
    "CCSR_Diagnosis_Description", "CCSR_Procedure_Code", "CCSR_Procedure_Description", "APR_DRG_Code",
    "APR_DRG_Description", "APR_MDC_Code", "APR_MDC_Description", "APR_Severity_of_Illness_Code",
    "APR_Severity_of_Illness_Description", "APR_Risk_of_Mortality", "APR_Medical_Surgical_Description",
    "Payment_Typology_1", "Payment_Typology_2", "Payment_Typology_3", "Birth_Weight",
    "Emergency_Department_Indicator", "Total_Charges", "Total_Costs",
]

# Quotes inside quoted values are doubled, and a backslash is an ordinary character.
CSV_FORMAT = {"header": True, "escape": '"'}

METADATA_FIELDS = [
    T.StructField("row_id", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("source_file", T.StringType()),
]


def delivery_schema() -> T.StructType:
    """Explicit schema of stored deliveries: metadata, then every field as text."""
    return T.StructType(METADATA_FIELDS + [T.StructField(f, T.StringType()) for f in DELIVERY_FIELDS])


def csv_schema() -> T.StructType:
    """Explicit all-text schema of an upstream CSV file (the 33 fields only)."""
    return T.StructType([T.StructField(f, T.StringType()) for f in DELIVERY_FIELDS])


def read_delivery(spark: SparkSession, path: str) -> DataFrame:
    """Stored delivery lines (Parquet) under an explicit schema, no inference."""
    return spark.read.schema(delivery_schema()).parquet(path)


def read_delivery_csv(spark: SparkSession, path: str, limit: int | None = None, multi_line: bool = True) -> DataFrame:
    """Upstream CSV files with a header row; every field is read as text.

    Headers with spaces are matched by position, since the schema is explicit.
    Spark removes a UTF-8 byte-order mark itself.  ``limit`` gives a smoke-test
    subset and is meant for trial loads only.  Files without line breaks inside
    quoted values can be read with ``multi_line=False``, which lets Spark split them.
    """
    df = spark.read.schema(csv_schema()).options(**CSV_FORMAT).option("multiLine", multi_line).csv(path)
    return df.limit(limit) if limit is not None else df


def _letters_and_digits(header: str) -> str:
    return re.sub(r"[^a-z0-9]", "", header.lower())


def rename_headers(df: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """Upstream headers (spaces, dashes, mixed case, a stray byte-order mark) -> the field names;
    headers are matched by their letters and digits alone."""
    fields = fields or DELIVERY_FIELDS
    wanted = {_letters_and_digits(f): f for f in fields}
    renames = {c: wanted[key] for c in df.columns if (key := _letters_and_digits(c)) in wanted}
    return df.withColumnsRenamed(renames)


def read_delivery_csv_by_header(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Upstream CSV files whose header names the fields (in any order, with spaces);
    every column is read as text and renamed to the field names."""
    raw = spark.read.options(**CSV_FORMAT).option("multiLine", multi_line).option("inferSchema", False).csv(path)
    return rename_headers(raw)


def _places(header: list[str | None], fields: list[str], path: str) -> list[int]:
    """Where a file's header has each of ``fields``; a header without exactly these fields is refused."""
    by_letters = {_letters_and_digits(f): f for f in fields}
    names = [by_letters.get(_letters_and_digits(h or ""), h or "") for h in header]
    if sorted(names) != sorted(fields):
        missing, other = sorted(set(fields) - set(names)), sorted(set(names) - set(fields))
        raise ValueError(f"{path}: header lacks {missing} and has unknown {other}")
    return [names.index(f) for f in fields]


def csv_lines(reader: DataFrameReader | DataStreamReader, root: str, fields: list[str], folders: Sequence[str] = ()) -> DataFrame:
    """The lines of all CSV files under ``root`` as a table or a stream: ``fields`` as text, under their names.

    Every file's header is checked where the file is read and tells the order of its columns, which may
    differ between files.  Values stay as they are; only the empty string becomes NULL.  A line with
    more or fewer values than the header is an error.  ``folders`` are columns that folder names give.
    """
    values = [f"_value{i}" for i in range(len(fields))]
    # A file is read by one task from its first line on, as quoted values may hold line breaks.
    schema = T.StructType([T.StructField(c, T.StringType()) for c in (*values, "_malformed", *folders)])
    options = CSV_FORMAT | {"header": False, "multiLine": True, "columnNameOfCorruptRecord": "_malformed"}
    if folders:
        options["basePath"] = root
    raw = reader.schema(schema).options(**options).csv(root).select("*", F.col("_metadata.file_path").alias("_path"))

    def named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, places = None, []
        for batch in batches:
            paths = batch["_path"].to_pylist()
            starts = [i for i, p in enumerate(paths) if i == 0 or p != paths[i - 1]]
            for start, end in zip(starts, [*starts[1:], len(paths)]):
                rows = batch.slice(start, end - start)
                malformed = rows["_malformed"].drop_null()
                if paths[start] != path:
                    path = paths[start]
                    header = [rows[v][0].as_py() for v in values]
                    if rows["_malformed"][0].is_valid:
                        header = next(csv.reader([malformed[0].as_py()]))
                    places = _places(header, fields, path)
                    rows = rows.slice(1)
                if len(malformed):
                    raise ValueError(f"{path}: a line has more or fewer values than the header: {malformed[0].as_py()[:200]}")
                yield pa.RecordBatch.from_arrays([*[rows[c] for c in folders], *[rows[values[i]] for i in places]], [*folders, *fields])

    lines = raw.mapInArrow(named, T.StructType([T.StructField(c, T.StringType()) for c in (*folders, *fields)]))
    return lines.select(*folders, *[F.nullif(F.col(f), F.lit("")).alias(f) for f in fields])


def load_delivery_csv(spark: SparkSession, root: str) -> DataFrame:
    """All upstream CSV files under ``root``, in folders ``source_file=<name>``: that name and the 33 fields as text."""
    return csv_lines(spark.read, root, DELIVERY_FIELDS, ["source_file"])


def distinct_lines(delivery: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """One row per row_id: a resent line (same row_id, identical content) counts once.

    Name the ``columns`` needed besides row_id, so that only those are read and shuffled.

    Lines sharing a row_id are identical copies, so a full-row ``distinct`` gives
    one row per row_id; it plans as a hash aggregate (``dropDuplicates`` on the id
    would carry 36 text columns through ``first`` in a sort-based aggregate).
    """
    if columns is not None:
        delivery = delivery.select("row_id", *dict.fromkeys(columns))
    return delivery.distinct()
