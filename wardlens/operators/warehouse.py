"""Warehouse load operators: dimension extraction and upsert, fact build by key
lookup, the new-year guard, slice replacement and the star build.

Dimension lookups are left joins of the (large) lines against one row per
natural key of each (small) dimension; the dimension side is reduced to one
row per key first, so a dirty dimension can never multiply fact rows.
Surrogate ids of new dimension members are given out per partition and written
once, never by a single-partition window.  Writes never read and overwrite the same path: a slice is staged
first, checked, then swapped in with dynamic partition overwrite.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardlens.functions.parse import parse_decimal_money, parse_int_strict, parse_truncated_int
from wardlens.functions.text import age_group_order, clean_text, normalize_gender, utrim
from wardlens.operators.cleaning import dedup_survivor, fix_negative, impute_unknown, typed_delivery
from wardlens.session import growing, new_work_dir, stored, unsorted_partitions


def write_partitioned(df: DataFrame, path: str, column: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as Parquet partitioned by ``column``; return the stored table, which may be empty."""
    with unsorted_partitions(df.sparkSession):
        df.write.mode(mode).partitionBy(column).parquet(path)
    schema = T.StructType([f for f in df.schema if f.name != column] + [df.schema[column]])
    return df.sparkSession.read.schema(schema).parquet(path)


def overwrite_partitions(df: DataFrame, path: str, column: str) -> None:
    """Replace exactly the ``column`` partitions present in ``df`` (dynamic partition overwrite)."""
    with unsorted_partitions(df.sparkSession):
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(column)
            .parquet(path)
        )


def replace_year_slice(
    spark: SparkSession,
    path: str,
    year: int,
    content: Sequence[str],
    order: Sequence[str],
    staging: str,
    year_col: str = "discharge_year",
) -> DataFrame:
    """De-duplicate one year's slice of a table stored partitioned by year.

    Rows of the slice equal in ``content`` (NULL equal to NULL) keep only the
    smallest ``order``; the de-duplicated slice is staged, and swapped in only
    if it lost rows.  Other years are never rewritten.  Returns a one-row
    report: rows_before, rows_after, committed.
    """
    table = spark.read.parquet(path)
    columns = table.columns
    before = table.where(F.col(year_col) == year)
    deduped = dedup_survivor(before, [c for c in content], list(order)).select(*columns)
    deduped.write.parquet(staging)
    staged = spark.read.parquet(staging)
    n_before, n_after = before.count(), staged.count()
    committed = n_after < n_before
    if committed:
        overwrite_partitions(staged.select(*columns), path, year_col)
    return spark.createDataFrame(
        [(year, n_before, n_after, committed)], "year int, rows_before bigint, rows_after bigint, committed boolean"
    )


def surrogate_ids(df: DataFrame, start: Column | int = 1, name: str = "id") -> DataFrame:
    """Distinct ids from ``start`` upwards, with gaps, in column ``name``.

    The numbered rows are written once and read back, so an id never changes
    when the result is used again or an executor is lost.
    """
    base = start if isinstance(start, Column) else F.lit(start)
    path = new_work_dir(df.sparkSession, "surrogate_ids")
    out = df.withColumn(name, (base + F.monotonically_increasing_id()).cast("long"))
    out.write.parquet(path)
    return df.sparkSession.read.schema(out.schema).parquet(path)


def extract_dim(
    lines: DataFrame,
    code: Column,
    attrs: Mapping[str, Column],
    code_name: str,
    id_name: str,
    order: str = "row_id",
) -> DataFrame:
    """One row per natural code (NULL codes skipped); attributes from the line with the
    smallest ``order`` carrying the code; ids are distinct and positive."""
    keyed = lines.select(code.alias(code_name), F.col(order).alias("_ord"), *[e.alias(k) for k, e in attrs.items()])
    keyed = keyed.where(F.col(code_name).isNotNull())
    first = keyed.groupBy(code_name).agg(F.min(F.struct("_ord", *attrs.keys())).alias("_first"))
    members = first.select(code_name, *[F.col(f"_first.{k}").alias(k) for k in attrs])
    return surrogate_ids(members, 1, id_name).select(id_name, code_name, *attrs.keys())


def upsert_dim(existing: DataFrame, incoming: DataFrame, code_name: str, id_name: str) -> DataFrame:
    """Existing members unchanged plus incoming members with unseen codes; new ids continue
    above the largest existing id.  Running it again on its own output adds nothing."""
    new = incoming.join(existing.select(code_name), code_name, "left_anti")
    top = existing.agg(F.coalesce(F.max(id_name), F.lit(0)).alias("_top"))
    new = new.drop(id_name).crossJoin(F.broadcast(top))
    added = surrogate_ids(new, F.col("_top") + 1, id_name).drop("_top")
    return existing.unionByName(added.select(*existing.columns))


def new_members(existing: DataFrame, upserted: DataFrame, code_name: str) -> DataFrame:
    """Members of ``upserted`` whose code ``existing`` does not hold (what to append)."""
    return upserted.join(existing.select(code_name), code_name, "left_anti")


def _one_per_key(dim: DataFrame, keys: Mapping[str, Column], id_col: str) -> DataFrame:
    return dim.select(*[e.alias(k) for k, e in keys.items()], F.col(id_col)).groupBy(*keys.keys()).agg(
        F.min(id_col).alias(id_col)
    )


def lookup(lines: DataFrame, dim: DataFrame, line_keys: Mapping[str, Column], dim_keys: Mapping[str, Column], id_col: str,
           null_safe: bool = False) -> DataFrame:
    """Left lookup of ``id_col`` by natural key; no match gives NULL, and so does a NULL key unless ``null_safe``."""
    names = list(line_keys)
    ref = _one_per_key(dim, dict(zip(names, dim_keys.values())), id_col)
    prefixed = ref.select(*[F.col(n).alias(f"_lk_{n}") for n in names], F.col(id_col))
    keyed = lines.withColumns({f"_lv_{n}": e for n, e in line_keys.items()})
    cond = None
    for n in names:
        line, ref_key = keyed[f"_lv_{n}"], prefixed[f"_lk_{n}"]
        c = line.eqNullSafe(ref_key) if null_safe else line == ref_key
        cond = c if cond is None else cond & c
    return keyed.join(prefixed, cond, "left").drop(*[f"_lv_{n}" for n in names], *[f"_lk_{n}" for n in names])


def _caseless(keys: Sequence[str]) -> dict[str, Column]:
    return {k: F.upper(F.col(k).cast("string")) for k in keys}


def members(rows: DataFrame, keys: Sequence[str], attrs: Sequence[str], order: str) -> DataFrame:
    """One row per natural key of ``rows`` whose first key column is not NULL.

    Keys that differ only in upper and lower case are one member; NULL equals NULL
    in the other key columns.  Attributes come from the row with the smallest ``order``.
    """
    match = {f"_m_{k}": e for k, e in _caseless(keys).items()}
    found = rows.where(F.col(keys[0]).isNotNull()).withColumns(match).groupBy(*match).agg(
        *[F.min(k).alias(k) for k in keys], F.min(F.struct(order, *attrs)).alias("_first"))
    return found.select(*keys, *[F.col(f"_first.{a}").alias(a) for a in attrs])


def member_ids(rows: DataFrame, dim: DataFrame, keys: Sequence[str], id_col: str) -> DataFrame:
    """``rows`` with the id of their member of ``dim``, matched as ``members`` tells them apart."""
    return lookup(rows, dim, _caseless(keys), _caseless(keys), id_col, null_safe=True)


# Warehouse spelling of the age groups, youngest first.
WAREHOUSE_AGE_GROUPS = ["0-17", "18-29", "30-49", "50-69", "70 or Older"]


def lookup_keys(lines: DataFrame, dims: Mapping[str, DataFrame]) -> DataFrame:
    """Append dimension keys looked up from the natural codes of delivered lines.

    hospital by (operating certificate, facility id as text); diagnosis and
    procedure by upper-cased code; DRG as the smallest id with equal DRG code,
    severity code and risk of mortality.  No match gives NULL; the line is kept.
    """
    t = {c: clean_text(c) for c in ["Operating_Certificate_Number", "Permanent_Facility_Id", "CCSR_Diagnosis_Code",
                                    "CCSR_Procedure_Code", "APR_Risk_of_Mortality"]}
    df = lookup(
        lines, dims["dim_hospital"],
        {"cert": t["Operating_Certificate_Number"], "fac": t["Permanent_Facility_Id"]},
        {"cert": F.col("operating_certificate_number"), "fac": F.col("permanent_facility_id").cast("string")},
        "hospital_id",
    )
    df = lookup(df, dims["dim_diagnosis"], {"code": F.upper(t["CCSR_Diagnosis_Code"])},
                {"code": F.col("ccsr_diagnosis_code")}, "diagnosis_id")
    df = lookup(df, dims["dim_procedure"], {"code": F.upper(t["CCSR_Procedure_Code"])},
                {"code": F.col("ccsr_procedure_code")}, "procedure_id")
    return lookup(
        df, dims["dim_drg"],
        {"drg": parse_truncated_int("APR_DRG_Code"), "sev": parse_truncated_int("APR_Severity_of_Illness_Code"),
         "risk": t["APR_Risk_of_Mortality"]},
        {"drg": F.col("apr_drg_code"), "sev": F.col("apr_severity_code"), "risk": F.col("apr_risk_of_mortality")},
        "drg_id",
    )


def build_fact(lines: DataFrame, dims: Mapping[str, DataFrame]) -> DataFrame:
    """Delivered lines -> fact rows: dimension keys looked up from natural codes, year, stay
    and charges parsed."""
    return lookup_keys(lines, dims).select(
        "row_id", "hospital_id", "diagnosis_id", "procedure_id", "drg_id",
        parse_int_strict("Discharge_Year").alias("discharge_year"),
        parse_truncated_int("Length_of_Stay").cast("double").alias("length_of_stay"),
        parse_decimal_money("Total_Charges", "$,").alias("total_charges"),
    )


def loaded_years(fact: DataFrame, year_col: str = "discharge_year") -> DataFrame:
    """Distinct years present in a fact table (partition values when stored by year)."""
    return fact.select(year_col).where(F.col(year_col).isNotNull()).distinct()


def accept_new_years(lines: DataFrame, fact: DataFrame, year_col: str = "discharge_year") -> DataFrame:
    """Lines whose (non-NULL) year is not loaded yet.  The loaded years are few, so the
    anti-join broadcasts them once Spark has checked their size."""
    return lines.where(F.col(year_col).isNotNull()).join(loaded_years(fact, year_col), year_col, "left_anti")


def refused_years(lines: DataFrame, fact: DataFrame, year_col: str = "discharge_year") -> DataFrame:
    """Years of the lines that are already loaded (or NULL), with their line counts."""
    loaded = loaded_years(fact, year_col).withColumn("_loaded", F.lit(True))
    marked = lines.join(loaded, year_col, "left")
    return (
        marked.where(F.col("_loaded") | F.col(year_col).isNull())
        .groupBy(year_col)
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def load_profile(lines: DataFrame) -> DataFrame:
    """Dry-run profile: lines, lines per year, and sizes of the would-be dimensions, as (item, value)."""
    year = parse_int_strict("Discharge_Year")
    fac = F.when(
        clean_text("Operating_Certificate_Number").isNotNull() & clean_text("Permanent_Facility_Id").isNotNull(),
        F.struct(clean_text("Operating_Certificate_Number"), clean_text("Permanent_Facility_Id")),
    )
    totals = lines.agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct(fac).alias("facilities"),
        F.count_distinct(F.upper(clean_text("CCSR_Diagnosis_Code"))).alias("diagnoses"),
        F.count_distinct(F.upper(clean_text("CCSR_Procedure_Code"))).alias("procedures"),
        F.count_distinct(parse_truncated_int("APR_DRG_Code")).alias("drgs"),
    )
    items = totals.select(
        F.explode(
            F.array(*[F.struct(F.lit(k).alias("item"), F.col(k).cast("long").alias("value"))
                      for k in ["lines", "facilities", "diagnoses", "procedures", "drgs"]])
        ).alias("kv")
    ).select("kv.item", "kv.value")
    years = lines.groupBy(year.alias("y")).agg(F.count(F.lit(1)).alias("value")).select(
        F.when(F.col("y").isNull(), F.lit("year:none")).otherwise(F.concat(F.lit("year:"), F.col("y").cast("string"))).alias("item"),
        "value",
    )
    return items.unionByName(years)


# Star build: dimension -> (natural key columns, attribute columns) in the cleaned flat table.
STAR_DIMENSIONS = {
    "dim_hospital": (["operating_certificate_number", "permanent_facility_id"],
                     ["facility_name", "hospital_service_area", "hospital_county"], "hospital_id"),
    "dim_patient": (["age_group", "gender", "race", "ethnicity", "zip_code_3digits"], [], "patient_demo_id"),
    "dim_diagnosis": (["ccsr_diagnosis_code"], ["ccsr_diagnosis_description"], "diagnosis_id"),
    "dim_procedure": (["ccsr_procedure_code"], ["ccsr_procedure_description"], "procedure_id"),
    "dim_drg": (["apr_drg_code", "apr_severity_of_illness_code", "apr_risk_of_mortality"],
                ["apr_drg_description", "apr_mdc_code", "apr_mdc_description", "apr_severity_of_illness_description",
                 "apr_medical_surgical_description"], "drg_id"),
    "dim_payment": (["payment_typology_1", "payment_typology_2", "payment_typology_3"], [], "payment_id"),
}
# The same for the stored warehouse, whose DRG columns have shorter names.
WAREHOUSE_DIMENSIONS = STAR_DIMENSIONS | {
    "dim_drg": (["apr_drg_code", "apr_severity_code", "apr_risk_of_mortality"],
                ["apr_drg_description", "apr_mdc_code", "apr_mdc_description", "apr_severity_description",
                 "apr_medical_surgical_description"], "drg_id"),
}
FACT_MEASURES = ["discharge_year", "type_of_admission", "patient_disposition", "emergency_department_indicator",
                 "length_of_stay", "total_charges", "total_costs", "birth_weight"]


def build_star(flat: DataFrame, order: str = "row_id") -> dict[str, DataFrame]:
    """Six dimensions and the fact from a cleaned flat table carrying a unique ``order`` column.

    Each dimension holds one row per natural key (see ``members``) and is stored before the fact
    looks its ids up; the fact keeps ``order`` as its ``fact_id``.  Age groups and genders are
    brought to the warehouse's spelling.  Only a line without a natural key has no foreign key.
    """
    age = F.element_at(F.array(*[F.lit(a) for a in WAREHOUSE_AGE_GROUPS]), age_group_order("age_group"))
    fact = flat = flat.withColumns({"gender": normalize_gender("gender"), "age_group": F.coalesce(age, F.col("age_group"))})
    out: dict[str, DataFrame] = {}
    for name, (keys, attrs, id_col) in STAR_DIMENSIONS.items():
        out[name] = surrogate_ids(members(flat, keys, attrs, order), 1, id_col).select(id_col, *keys, *attrs)
        fact = member_ids(fact, out[name], keys, id_col)
    out["discharge_fact"] = fact.select(
        F.col(order).alias("fact_id"), *[spec[2] for spec in STAR_DIMENSIONS.values()], *FACT_MEASURES
    )
    return out


def _alike(name: str, value: Column) -> Column:
    """A part of a natural key as it is compared: trimmed text in upper case, genders and age groups in the warehouse's spelling."""
    text = F.upper(utrim(value.cast("string")))
    if name == "gender":
        return F.when(text == "MALE", F.lit("M")).when(text == "FEMALE", F.lit("F")).otherwise(text)
    if name == "age_group":
        return F.when(text.isin("0 TO 17", "18 TO 29", "30 TO 49", "50 TO 69"), F.replace(text, F.lit(" TO "), F.lit("-"))).otherwise(text)
    return text


# Warehouse columns whose delivered field has a longer name.
DELIVERED_NAMES = {"apr_severity_code": "apr_severity_of_illness_code", "apr_severity_description": "apr_severity_of_illness_description"}


def cleaned_lines(delivery: DataFrame, *keep: str) -> DataFrame:
    """Every delivered line typed, with negative stays as 0 and missing categories as 'Unknown', under lower-case names.

    The columns in ``keep`` stay as they are.
    """
    lines = impute_unknown(fix_negative(typed_delivery(delivery, keep=keep), ["Length_of_Stay"]))
    return lines.toDF(*[c.lower() for c in lines.columns])


def _named_members(delivery: DataFrame, order: str, with_values: bool) -> DataFrame:
    """The members that each delivered line names: ``(order, dimension, member)``, and their ``values`` in the line if wanted."""
    named = []
    for table, (keys, attrs, _) in WAREHOUSE_DIMENSIONS.items():
        def field(c: str) -> Column:
            return F.col(DELIVERED_NAMES.get(c, c))

        parts = [F.lit(table).alias("dimension"), F.array(*[_alike(k, field(k)) for k in keys]).alias("member")]
        if with_values:
            parts.append(F.array(*[field(c).cast("string") for c in [*keys, *attrs]]).alias("values"))
        entry = F.struct(*parts)
        named.append(F.when(field(keys[0]).isNotNull(), entry) if table == "dim_procedure" else entry)
    return cleaned_lines(delivery, order).select(order, F.explode(F.array_compact(F.array(*named))).alias("m")).select(order, "m.*")


def missing_members(delivery: DataFrame, dims: Mapping[str, DataFrame], order: str = "row_id") -> DataFrame:
    """Members that delivered lines name and the dimensions lack: ``(dimension, member, lines, first)``.

    ``member`` has the key's parts as they are compared (see ``_alike``; NULL equals NULL) and ``first``
    the parts and attributes of the line with the smallest ``order``.  Only a NULL procedure is no member.
    Lines are counted per member before the shuffle, for all dimensions at once; only the first lines of
    missing members are read again for their attributes.  ``lines`` counts resent lines as often as they come.
    """
    known = reduce(DataFrame.unionByName, [
        dims[table].select(F.lit(table).alias("dimension"), F.array(*[_alike(k, F.col(k)) for k in keys]).alias("member"))
        for table, (keys, _, _) in WAREHOUSE_DIMENSIONS.items()])
    counted = _named_members(delivery, order, False).groupBy("dimension", "member").agg(F.count(F.lit(1)).alias("lines"), F.min(order).alias("_line"))
    missing = stored(counted.join(known, ["dimension", "member"], "left_anti"), "missing_members")
    lines = missing.select("_line").distinct()
    values = _named_members(delivery.join(lines, delivery[order].eqNullSafe(lines["_line"]), "left_semi"), order, True)
    same = values["dimension"].eqNullSafe(missing["dimension"]) & values["member"].eqNullSafe(missing["member"]) & values[order].eqNullSafe(missing["_line"])
    first = missing.join(values, same).groupBy(missing["dimension"], missing["member"], "lines").agg(F.min("values").alias("first"))
    return first.select("dimension", "member", "lines", "first")


def member_rows(missing: DataFrame, table: str, dim: DataFrame) -> DataFrame:
    """The ``missing`` members of one dimension as new rows of ``dim``, with ids above its largest."""
    keys, attrs, id_col = WAREHOUSE_DIMENSIONS[table]
    values = {c: F.col("first")[i] for i, c in enumerate([*keys, *attrs])}
    if table == "dim_patient":
        values |= {"gender": normalize_gender(values["gender"]), "age_group": F.regexp_replace(values["age_group"], r"(?i)^(\d+) to (\d+)$", "$1-$2")}
    top = dim.agg(F.coalesce(F.max(id_col), F.lit(0)).alias("_top"))
    rows = missing.where(F.col("dimension") == table).select(*[v.alias(c) for c, v in values.items()]).crossJoin(F.broadcast(top))
    numbered = surrogate_ids(rows, F.col("_top") + 1, id_col)
    return numbered.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in dim.schema])


def fact_rows(lines: DataFrame, dims: Mapping[str, DataFrame], top: DataFrame, order: str = "row_id") -> DataFrame:
    """Cleaned delivered lines as fact rows in the warehouse's columns, with new ids above the one in ``top``.

    Members are found as ``missing_members`` compares them, so once those are in ``dims`` every line has its keys.
    ``batch_id`` and ``received_at`` of the lines become the load marks.
    """
    for name, (keys, _, id_col) in WAREHOUSE_DIMENSIONS.items():
        delivered = {k: _alike(k, F.col(DELIVERED_NAMES.get(k, k))) for k in keys}
        lines = lookup(lines, dims[name], delivered, {k: _alike(k, F.col(k)) for k in keys}, id_col, null_safe=True)
    measures = [F.col(c).cast("double").alias(c) if c in ("length_of_stay", "birth_weight") else F.col(c) for c in FACT_MEASURES]
    rows = lines.select(*[spec[2] for spec in WAREHOUSE_DIMENSIONS.values()], *measures, "batch_id", F.col("received_at").alias("loaded_at"), order)
    return surrogate_ids(rows.crossJoin(F.broadcast(top)), F.col("_top") + 1, "fact_id").drop("_top")


# Keys of a delivery that every executor can hold, with some 500 bytes each.
BROADCAST_KEYS = 50_000


def held_lines(lines: DataFrame, facts: DataFrame, fields: Sequence[str], order: str = "row_id") -> DataFrame:
    """The ``order`` of lines for which ``facts``, joined to its dimensions, has a row equal in ``fields``.

    Text is compared as member keys are (see ``_alike``), numbers by value, NULL equal to NULL.  Facts are first
    cut down to those equal to some line, so a large fact table isn't shuffled for a small delivery; a large
    delivery is not broadcast.
    """
    texts = {f for f in fields if isinstance(lines.schema[f].dataType, T.StringType)}

    def compared(rows: DataFrame) -> list[Column]:
        return [(_alike(f, F.col(f)) if f in texts else F.col(f).cast("decimal(18,2)")).alias(f"_k{i}") for i, f in enumerate(fields)]

    def equal(left: DataFrame, right: DataFrame) -> Column:
        conditions = [left[f"_k{i}"].eqNullSafe(right[f"_k{i}"]) for i in range(len(fields))]
        return reduce(Column.__and__, conditions)

    named, held = lines.select(order, *compared(lines)), facts.select(*compared(facts))
    wanted = stored(named.drop(order).distinct(), "wanted_lines")
    wanted = F.broadcast(wanted) if wanted.count() <= BROADCAST_KEYS else growing(wanted)
    found = growing(held.join(wanted, equal(held, wanted), "left_semi").distinct())
    return named.join(found, equal(named, found), "left_semi").select(order)
