"""Warehouse load jobs: dimension extraction and upsert, fact build, the new-year guard,
the dry-run profile, the star build and the yearly append."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.functions.parse import parse_int_strict
from wardlens.functions.text import utrim
from wardlens.jobs.cleaning import FACT_COLUMNS
from wardlens.jobs.common import delivery, table, tables
from wardlens.jobs.sqltext import DISTINCT_LINES, clean, money, strict_int, trim, trunc_int
from wardlens.operators import warehouse
from wardlens.operators.cleaning import INT_FIELDS, UNKNOWN_FIELDS, clean_delivery
from wardlens.session import new_work_dir
from wardlens.sources.delivery import DELIVERY_FIELDS, distinct_lines


def _diagnosis_code():
    code = F.upper(utrim("CCSR_Diagnosis_Code"))
    return F.when((code != "") & (code != "NAN"), code)


def diagnosis_members(lines: DataFrame) -> DataFrame:
    """Diagnosis members named by delivered lines: one per code, first line's description."""
    return warehouse.extract_dim(
        lines, _diagnosis_code(), {"ccsr_diagnosis_description": utrim("CCSR_Diagnosis_Description")},
        "ccsr_diagnosis_code", "diagnosis_id",
    )


def dim_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The diagnosis dimension extracted from the delivery, written and read back."""
    work = new_work_dir(spark, "dim_extract")
    dim = diagnosis_members(delivery(spark, data_dir))
    dim.write.parquet(f"{work}/dim_diagnosis")
    return spark.read.parquet(f"{work}/dim_diagnosis")


# Code -> description part of the extraction (ids are any distinct positive numbers).
DIM_EXTRACT_MEMBERS_SQL = f"""
SELECT code AS ccsr_diagnosis_code, arg_min_null(descr, row_id) AS ccsr_diagnosis_description
FROM (SELECT upper({trim('CCSR_Diagnosis_Code')}) AS code, {trim('CCSR_Diagnosis_Description')} AS descr, row_id
      FROM discharge_delivery)
WHERE code IS NOT NULL AND code <> '' AND code <> 'NAN' GROUP BY 1
"""


def dim_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diagnosis codes first seen in the delivery appended to a stored copy of the diagnosis
    dimension; existing members stay untouched.  Returns the stored dimension."""
    work = new_work_dir(spark, "dim_upsert")
    path = f"{work}/dim_diagnosis"
    table(spark, data_dir, "dim_diagnosis").write.parquet(path)
    existing = spark.read.parquet(path)
    merged = warehouse.upsert_dim(existing, diagnosis_members(delivery(spark, data_dir)), "ccsr_diagnosis_code", "diagnosis_id")
    warehouse.new_members(existing, merged, "ccsr_diagnosis_code").write.mode("append").parquet(path)
    return spark.read.parquet(path)


DIM_UPSERT_MEMBERS_SQL = f"""
SELECT ccsr_diagnosis_code, ccsr_diagnosis_description FROM dim_diagnosis
UNION ALL
SELECT m.* FROM ({DIM_EXTRACT_MEMBERS_SQL}) m
WHERE m.ccsr_diagnosis_code NOT IN (SELECT ccsr_diagnosis_code FROM dim_diagnosis)
"""


# Natural codes and measures of a delivered line.
FACT_BUILD_FIELDS = ["Operating_Certificate_Number", "Permanent_Facility_Id", "CCSR_Diagnosis_Code", "CCSR_Procedure_Code", "APR_DRG_Code",
                     "APR_Severity_of_Illness_Code", "APR_Risk_of_Mortality", "Discharge_Year", "Length_of_Stay", "Total_Charges"]


def fact_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered lines turned into fact rows by dimension-key lookup and measure parsing."""
    t = tables(spark, data_dir)
    return warehouse.build_fact(distinct_lines(delivery(spark, data_dir), FACT_BUILD_FIELDS), t)


FACT_BUILD_SQL = f"""
WITH l AS (SELECT *, {clean('Operating_Certificate_Number')} AS cert, {clean('Permanent_Facility_Id')} AS fac,
             upper({clean('CCSR_Diagnosis_Code')}) AS dx, upper({clean('CCSR_Procedure_Code')}) AS pr,
             {trunc_int('APR_DRG_Code')} AS drg, {trunc_int('APR_Severity_of_Illness_Code')} AS sev,
             {clean('APR_Risk_of_Mortality')} AS risk
           FROM {DISTINCT_LINES}),
h AS (SELECT operating_certificate_number AS cert, permanent_facility_id::VARCHAR AS fac, min(hospital_id) AS hospital_id
      FROM dim_hospital GROUP BY 1, 2),
g AS (SELECT ccsr_diagnosis_code AS dx, min(diagnosis_id) AS diagnosis_id FROM dim_diagnosis GROUP BY 1),
p AS (SELECT ccsr_procedure_code AS pr, min(procedure_id) AS procedure_id FROM dim_procedure GROUP BY 1),
d AS (SELECT apr_drg_code AS drg, apr_severity_code AS sev, apr_risk_of_mortality AS risk, min(drg_id) AS drg_id
      FROM dim_drg GROUP BY 1, 2, 3)
SELECT l.row_id, h.hospital_id, g.diagnosis_id, p.procedure_id, d.drg_id,
       {strict_int('l.Discharge_Year')} AS discharge_year, ({trunc_int('l.Length_of_Stay')})::DOUBLE AS length_of_stay,
       {money('l.Total_Charges')} AS total_charges
FROM l LEFT JOIN h ON l.cert = h.cert AND l.fac = h.fac LEFT JOIN g ON l.dx = g.dx LEFT JOIN p ON l.pr = p.pr
LEFT JOIN d ON l.drg = d.drg AND l.sev = d.sev AND l.risk = d.risk
"""


def _lines_with_year(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = distinct_lines(delivery(spark, data_dir), ["Discharge_Year"])
    return lines.select("row_id", parse_int_strict("Discharge_Year").alias("discharge_year"))


def append_new_years(spark: SparkSession, data_dir: str, force: bool = False, target: str | None = None) -> DataFrame:
    """Delivered lines whose discharge year is not in the fact table yet, as stored under ``target``.

    Refused years and their line counts are written to ``<target>/refused_years``.  With ``force``
    loaded years are accepted too.  Accepted years replace their slices in ``<target>/lines``, so
    loading them again doesn't double them.  ``target`` is a fresh folder by default.
    """
    target = target or new_work_dir(spark, "append_new_years")
    lines, fact = _lines_with_year(spark, data_dir), table(spark, data_dir, "discharge_fact")
    refused = warehouse.refused_years(lines, fact)
    accepted = lines.where("discharge_year is not null") if force else warehouse.accept_new_years(lines, fact)
    (refused.where("discharge_year is null") if force else refused).write.mode("overwrite").parquet(f"{target}/refused_years")
    warehouse.overwrite_partitions(accepted, f"{target}/lines", "discharge_year")
    return spark.read.schema("row_id long, discharge_year int").parquet(f"{target}/lines")


APPEND_NEW_YEARS_SQL = f"""
SELECT row_id, y AS discharge_year FROM (SELECT row_id, {strict_int('Discharge_Year')} AS y FROM {DISTINCT_LINES})
WHERE y IS NOT NULL AND y NOT IN (SELECT discharge_year FROM discharge_fact WHERE discharge_year IS NOT NULL)
"""


def refused_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered years already loaded (or unparsable), with their line counts."""
    return warehouse.refused_years(_lines_with_year(spark, data_dir), table(spark, data_dir, "discharge_fact"))


REFUSED_YEARS_SQL = f"""
SELECT y AS discharge_year, count(*)::BIGINT AS lines
FROM (SELECT {strict_int('Discharge_Year')} AS y FROM {DISTINCT_LINES})
WHERE y IS NULL OR y IN (SELECT discharge_year FROM discharge_fact WHERE discharge_year IS NOT NULL)
GROUP BY 1
"""


def load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run profile of the delivery: lines, lines per year and would-be dimension sizes."""
    return warehouse.load_profile(distinct_lines(delivery(spark, data_dir), FACT_BUILD_FIELDS))


LOAD_PROFILE_SQL = f"""
WITH l AS (SELECT * FROM {DISTINCT_LINES})
SELECT 'lines' AS item, count(*)::BIGINT AS value FROM l
UNION ALL SELECT 'facilities', count(DISTINCT ({clean('Operating_Certificate_Number')}, {clean('Permanent_Facility_Id')}))
  FILTER (WHERE {clean('Operating_Certificate_Number')} IS NOT NULL AND {clean('Permanent_Facility_Id')} IS NOT NULL)::BIGINT FROM l
UNION ALL SELECT 'diagnoses', count(DISTINCT upper({clean('CCSR_Diagnosis_Code')}))::BIGINT FROM l
UNION ALL SELECT 'procedures', count(DISTINCT upper({clean('CCSR_Procedure_Code')}))::BIGINT FROM l
UNION ALL SELECT 'drgs', count(DISTINCT {trunc_int('APR_DRG_Code')})::BIGINT FROM l
UNION ALL SELECT CASE WHEN y IS NULL THEN 'year:none' ELSE 'year:' || y END, count(*)::BIGINT
  FROM (SELECT {strict_int('Discharge_Year')} AS y FROM l) GROUP BY y
"""


def delivery_new_members(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Facilities, patient groups, diagnoses, procedures, DRGs and payers that the delivery names and the star lacks.

    They are appended to the dimensions stored under ``target``, by default a fresh copy of the star's;
    stored members stay as they are, and a second run on the same ``target`` finds none.
    """
    names = list(warehouse.WAREHOUSE_DIMENSIONS)
    if target is None:
        target = new_work_dir(spark, "delivery_new_members")
        for name in names:
            table(spark, data_dir, name).write.parquet(f"{target}/{name}.parquet")
    dims = {name: table(spark, target, name) for name in names}
    path = f"{new_work_dir(spark, 'new_members')}/found"
    warehouse.missing_members(distinct_lines(delivery(spark, data_dir)), dims).write.parquet(path)
    missing = spark.read.parquet(path)
    for name, dim in dims.items():
        warehouse.member_rows(missing, name, dim).write.mode("append").parquet(f"{target}/{name}.parquet")
    return missing.select(F.replace("dimension", F.lit("dim_"), F.lit("")).alias("dimension"), "member", "lines")


def _member_sql(dim: str) -> str:
    keys = warehouse.WAREHOUSE_DIMENSIONS[dim][0]

    def alike(key: str, value: str) -> str:
        text = f"upper({value})"
        if key == "gender":
            return f"CASE {text} WHEN 'MALE' THEN 'M' WHEN 'FEMALE' THEN 'F' ELSE {text} END"
        if key == "age_group":
            return f"CASE WHEN {text} IN ('0 TO 17', '18 TO 29', '30 TO 49', '50 TO 69') THEN replace({text}, ' TO ', '-') ELSE {text} END"
        return text

    def delivered(key: str) -> str:
        field = next(f for f in DELIVERY_FIELDS if f.lower() == warehouse.DELIVERED_NAMES.get(key, key))
        value = f"({trunc_int(field)})::VARCHAR" if field in INT_FIELDS else clean(field)
        return alike(key, f"coalesce({value}, 'Unknown')" if field in UNKNOWN_FIELDS else value)

    stored = ", ".join(alike(k, trim(f"{k}::VARCHAR")) for k in keys)
    named = f"WHERE {clean('CCSR_Procedure_Code')} IS NOT NULL" if dim == "dim_procedure" else ""
    return f"""SELECT '{dim[4:]}' AS dimension, member, count(*)::BIGINT AS lines
FROM (SELECT [{", ".join(map(delivered, keys))}] AS member FROM {DISTINCT_LINES} {named}) l
WHERE NOT EXISTS (SELECT 1 FROM (SELECT [{stored}] AS known FROM {dim}) WHERE known IS NOT DISTINCT FROM member) GROUP BY member"""


DELIVERY_NEW_MEMBERS_SQL = " UNION ALL ".join(map(_member_sql, warehouse.WAREHOUSE_DIMENSIONS))


def star_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven-table star built from the cleaned delivery and written under a fresh folder;
    returns the written fact table (one row per cleaned discharge, keys into six dimensions)."""
    work = new_work_dir(spark, "star_build")
    flat = clean_delivery(delivery(spark, data_dir), keep_id="row_id", staging=f"{work}/parsed")
    flat.write.parquet(f"{work}/flat")
    star = warehouse.build_star(spark.read.schema(flat.schema).parquet(f"{work}/flat"), order="row_id")
    for name, df in star.items():
        if name == "discharge_fact":
            fact = warehouse.write_partitioned(df, f"{work}/{name}", "discharge_year")
        else:
            df.write.parquet(f"{work}/{name}")
    return fact.select(*star["discharge_fact"].columns)


def delivery_year_append(spark: SparkSession, data_dir: str, force: bool = False) -> DataFrame:
    """Load the delivery's new years into a stored copy of the star.

    The star is first copied to a fresh folder (fact partitioned by year).
    Members first seen in the delivery are appended to all six dimensions; fact rows are built by key lookup with ids above the
    largest stored fact id; lines of years already loaded are refused unless
    ``force``, which replaces those years' stored slices instead of duplicating
    them.  Returns the stored fact table afterwards.
    """
    work = new_work_dir(spark, "delivery_year_append")
    src = tables(spark, data_dir)
    stored = {name: warehouse.write_partitioned(df, f"{work}/{name}", "discharge_year") if name == "discharge_fact" else df for name, df in src.items()}
    raw = delivery(spark, data_dir)
    missing = warehouse.missing_members(raw, src)
    missing.write.parquet(f"{work}/members")
    missing = spark.read.schema(missing.schema).parquet(f"{work}/members")
    for name in warehouse.WAREHOUSE_DIMENSIONS:
        src[name].unionByName(warehouse.member_rows(missing, name, src[name])).write.parquet(f"{work}/{name}")
        stored[name] = spark.read.schema(src[name].schema).parquet(f"{work}/{name}")
    lines = warehouse.cleaned_lines(raw, "row_id", "batch_id", "received_at").where("discharge_year is not null")
    if not force:
        lines = lines.join(F.broadcast(warehouse.loaded_years(src["discharge_fact"])), "discharge_year", "left_anti")
    top = src["discharge_fact"].agg(F.coalesce(F.max("fact_id"), F.lit(0)).alias("_top"))
    rows = warehouse.fact_rows(lines.distinct(), stored, top).select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in src["discharge_fact"].schema])
    fact_path = f"{work}/discharge_fact"
    # Accepted years replace their stored slices, which only ``force`` lets exist.
    warehouse.overwrite_partitions(rows.select(*FACT_COLUMNS), fact_path, "discharge_year")
    return spark.read.schema(stored["discharge_fact"].schema).parquet(fact_path).select(*FACT_COLUMNS)
