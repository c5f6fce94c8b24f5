"""Cleaning jobs over the raw delivery and the fact table."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.jobs.common import delivery, table
from wardlens.jobs.sqltext import DISTINCT_LINES, FIELDS, clean, missing, money, trim, trunc_int
from wardlens.operators import cleaning
from wardlens.operators.warehouse import replace_year_slice, write_partitioned
from wardlens.session import growing, new_work_dir
from wardlens.sources.delivery import distinct_lines

FACT_COLUMNS = [
    "fact_id", "hospital_id", "patient_demo_id", "diagnosis_id", "procedure_id", "drg_id", "payment_id",
    "discharge_year", "type_of_admission", "patient_disposition", "emergency_department_indicator", "length_of_stay",
    "total_charges", "total_costs", "birth_weight", "batch_id", "loaded_at",
]
# Columns that identify a discharge record regardless of the load that wrote it.
FACT_CONTENT = [c for c in FACT_COLUMNS if c not in ("fact_id", "batch_id", "loaded_at")]
# Business key of a discharge record in the fact table.
FACT_BUSINESS_KEY = ["hospital_id", "patient_demo_id", "diagnosis_id", "drg_id", "length_of_stay", "total_charges",
                     "total_costs"]


def _lines(spark: SparkSession, data_dir: str, columns: Iterable[str] | None = None) -> DataFrame:
    return distinct_lines(delivery(spark, data_dir), columns)


def clean_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered charges and costs parsed into decimal(12,2)."""
    out = cleaning.parse_money(_lines(spark, data_dir, ["Total_Charges", "Total_Costs"]), ["Total_Charges", "Total_Costs"], strip="$,¥")
    return out.select("row_id", F.col("Total_Charges").alias("total_charges"), F.col("Total_Costs").alias("total_costs"))


CLEAN_MONEY_SQL = f"""
SELECT row_id, {money('Total_Charges', '$,¥')} AS total_charges, {money('Total_Costs', '$,¥')} AS total_costs
FROM {DISTINCT_LINES}
"""


def clean_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered stay, birth weight, year and codes parsed into integers."""
    out = cleaning.parse_ints(_lines(spark, data_dir, cleaning.INT_FIELDS), cleaning.INT_FIELDS)
    return out.select("row_id", *[F.col(c).alias(c.lower()) for c in cleaning.INT_FIELDS])


CLEAN_INT_SQL = (
    "SELECT row_id, "
    + ", ".join(f"{trunc_int(c)} AS {c.lower()}" for c in cleaning.INT_FIELDS)
    + f" FROM {DISTINCT_LINES}"
)


def null_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blank and 'nan' stand-ins turned into real NULLs in every delivered field."""
    return cleaning.null_tokens(_lines(spark, data_dir)).select("row_id", *FIELDS)


NULL_TOKENS_SQL = (
    "SELECT row_id, " + ", ".join(f"CASE WHEN NOT {missing(c)} THEN {c} END AS {c}" for c in FIELDS)
    + f" FROM {DISTINCT_LINES}"
)


def trim_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered field stripped of leading and trailing white space."""
    return cleaning.trim_strings(_lines(spark, data_dir)).select("row_id", *FIELDS)


TRIM_STRINGS_SQL = "SELECT row_id, " + ", ".join(f"{trim(c)} AS {c}" for c in FIELDS) + f" FROM {DISTINCT_LINES}"


def normalize_enums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gender and age-group spellings brought to one standard form."""
    out = cleaning.normalize_enums(_lines(spark, data_dir, ["Gender", "Age_Group"]))
    return out.select("row_id", F.col("Gender").alias("gender"), F.col("Age_Group").alias("age_group"))


_AGE_PAIRS = [("0 to 17", "0-17"), ("18 to 29", "18-29"), ("30 to 49", "30-49"), ("50 to 69", "50-69"),
              ("70 or older", None)]
_AGE_LABELS = ["0 to 17", "18 to 29", "30 to 49", "50 to 69", "70 or Older"]


def _age_index_sql(x: str) -> str:
    t = f"lower({trim(x)})"
    whens = []
    for i, (a, b) in enumerate(_AGE_PAIRS):
        opts = ", ".join(f"'{v}'" for v in (a, b) if v)
        whens.append(f"WHEN {t} IN ({opts}) THEN {i + 1}")
    return "CASE " + " ".join(whens) + " END"


NORMALIZE_ENUMS_SQL = f"""
SELECT row_id,
  CASE WHEN lower({trim('Gender')}) IN ('m', 'male') THEN 'M' WHEN lower({trim('Gender')}) IN ('f', 'female') THEN 'F'
       ELSE {trim('Gender')} END AS gender,
  coalesce([{", ".join(f"'{a}'" for a in _AGE_LABELS)}][{_age_index_sql('Age_Group')}], {trim('Age_Group')}) AS age_group
FROM {DISTINCT_LINES}
"""


def age_group_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """A sortable 1 to 5 order number of the delivered age group."""
    return cleaning.add_age_group_order(_lines(spark, data_dir, ["Age_Group"])).select("row_id", "age_group_order")


AGE_GROUP_ORDER_SQL = f"SELECT row_id, ({_age_index_sql('Age_Group')})::INTEGER AS age_group_order FROM {DISTINCT_LINES}"


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing stay, birth weight, charges and costs filled with their column medians."""
    df = _lines(spark, data_dir, cleaning.MEDIAN_FIELDS)
    df = cleaning.parse_ints(df, ["Length_of_Stay", "Birth_Weight"])
    df = cleaning.parse_money(df, ["Total_Charges", "Total_Costs"], strip="$,")
    df = cleaning.impute_median(df, cleaning.MEDIAN_FIELDS, round_to_type=False)
    return df.select("row_id", *[F.col(c).cast("double").alias(c.lower()) for c in cleaning.MEDIAN_FIELDS])


IMPUTE_MEDIAN_SQL = f"""
WITH p AS (
  SELECT row_id, {trunc_int('Length_of_Stay')}::DOUBLE AS length_of_stay, {trunc_int('Birth_Weight')}::DOUBLE AS birth_weight,
         {money('Total_Charges')}::DOUBLE AS total_charges, {money('Total_Costs')}::DOUBLE AS total_costs
  FROM {DISTINCT_LINES}
), m AS (
  SELECT coalesce(median(length_of_stay), 0) AS a, coalesce(median(birth_weight), 0) AS b,
         coalesce(median(total_charges), 0) AS c, coalesce(median(total_costs), 0) AS d FROM p
)
SELECT row_id, coalesce(length_of_stay, a) AS length_of_stay, coalesce(birth_weight, b) AS birth_weight,
       coalesce(total_charges, c) AS total_charges, coalesce(total_costs, d) AS total_costs
FROM p, m
"""


def impute_unknown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values of the nine category fields filled with 'Unknown'."""
    out = cleaning.impute_unknown(_lines(spark, data_dir, cleaning.UNKNOWN_FIELDS), cleaning.UNKNOWN_FIELDS)
    return out.select("row_id", *[F.col(c).alias(c.lower()) for c in cleaning.UNKNOWN_FIELDS])


IMPUTE_UNKNOWN_SQL = (
    "SELECT row_id, "
    + ", ".join(f"CASE WHEN {missing(c)} THEN 'Unknown' ELSE {trim(c)} END AS {c.lower()}" for c in cleaning.UNKNOWN_FIELDS)
    + f" FROM {DISTINCT_LINES}"
)


def dedup_survivor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows de-duplicated by business key, keeping the earliest loaded record (smallest fact_id)."""
    return cleaning.dedup_survivor(table(spark, data_dir, "discharge_fact"), FACT_BUSINESS_KEY, ["fact_id"])


DEDUP_SURVIVOR_SQL = f"""
SELECT * FROM discharge_fact
QUALIFY row_number() OVER (PARTITION BY {", ".join(FACT_BUSINESS_KEY)} ORDER BY fact_id) = 1
"""


def dedup_full_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered lines equal in all 33 fields collapsed into one row with the smallest row_id."""
    return cleaning.dedup_full_row(delivery(spark, data_dir))


DEDUP_FULL_ROW_SQL = f"SELECT min(row_id) AS row_id, {', '.join(FIELDS)} FROM discharge_delivery GROUP BY ALL"


def _rejects(spark: SparkSession, data_dir: str, columns: Iterable[str] | None = None) -> DataFrame:
    return cleaning.with_reject_reason(_lines(spark, data_dir, columns))


_REASON_SQL = f"""CASE
  WHEN upper({trim('Gender')}) = 'U' THEN 'gender_unknown'
  WHEN Permanent_Facility_Id IS NULL OR {trim('Permanent_Facility_Id')} = '' THEN 'facility_missing'
  WHEN {missing('Zip_Code_3digits')} THEN 'zip_missing'
  WHEN {missing('CCSR_Diagnosis_Code')} THEN 'diagnosis_missing' END"""


def strict_reject(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict validation of every delivered line: kept lines and quarantined lines are written
    apart (the quarantine with its reason) together with the count of lines per reason; the
    result lists each line with its reason."""
    work = new_work_dir(spark, "strict_reject")
    marked = _rejects(spark, data_dir)
    kept, rejected = cleaning.split_rejects(marked, f"{work}/lines")
    counts = cleaning.reject_counts(rejected.unionByName(kept.withColumn("reject_reason", F.lit(None).cast("string"))))
    counts.write.parquet(f"{work}/reject_counts")
    return kept.select("row_id", F.lit(None).cast("string").alias("reject_reason")).unionByName(
        rejected.select("row_id", "reject_reason")
    )


STRICT_REJECT_SQL = f"SELECT row_id, {_REASON_SQL} AS reject_reason FROM {DISTINCT_LINES}"


def reject_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered lines per strict-validation reject reason, and the kept ones."""
    return cleaning.reject_counts(_rejects(spark, data_dir, cleaning.STRICT_FIELDS))


REJECT_COUNTS_SQL = f"""
WITH r AS (SELECT coalesce({_REASON_SQL}, 'kept') AS reason FROM {DISTINCT_LINES}),
l AS (SELECT * FROM (VALUES ('gender_unknown'), ('facility_missing'), ('zip_missing'), ('diagnosis_missing'), ('kept')) t(reason))
SELECT l.reason, count(r.reason)::BIGINT AS lines FROM l LEFT JOIN r USING (reason) GROUP BY l.reason
"""

CLEAN_COLUMNS = [c.lower() for c in FIELDS]


def delivery_clean_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delivery cleaned into a typed, repaired, imputed and de-duplicated table, written
    partitioned by discharge year, with its retention report (lines in, rows out, removed,
    percent kept) written beside it; returns the stored table."""
    work = new_work_dir(spark, "delivery_clean_load")
    raw = delivery(spark, data_dir)
    cleaned = cleaning.clean_delivery(raw, staging=f"{work}/parsed")
    stored = write_partitioned(cleaned, f"{work}/discharges", "discharge_year")
    cleaning.retention_report(raw, stored).write.parquet(f"{work}/retention_report")
    return stored.select(*CLEAN_COLUMNS)


def _repaired_sql(source: str, ids: str = "") -> str:
    parsed = []
    for c in FIELDS:
        if c in cleaning.MONEY_FIELDS:
            parsed.append(f"{money(c)} AS {c}")
        elif c in cleaning.INT_FIELDS:
            e = trunc_int(c)
            if c == "Length_of_Stay":
                e = f"CASE WHEN ({e}) < 0 THEN 0 ELSE ({e}) END"
            parsed.append(f"{e} AS {c}")
        else:
            parsed.append(f"{clean(c)} AS {c}")
    kept = f"SELECT {ids}{', '.join(parsed)} FROM {source}"
    med = ("SELECT coalesce(round(median(Length_of_Stay::DOUBLE)), 0)::INTEGER AS m_los, "
           "coalesce(round(median(Birth_Weight::DOUBLE)), 0)::INTEGER AS m_bw, "
           "coalesce(round(median(Total_Costs::DOUBLE), 2), 0)::DECIMAL(12,2) AS m_cost FROM k")
    outs = []
    for c in FIELDS:
        if c == "Length_of_Stay":
            outs.append("coalesce(Length_of_Stay, m_los) AS length_of_stay")
        elif c == "Birth_Weight":
            outs.append("coalesce(Birth_Weight, m_bw) AS birth_weight")
        elif c == "Total_Costs":
            outs.append("coalesce(Total_Costs, m_cost) AS total_costs")
        elif c in cleaning.UNKNOWN_FIELDS:
            outs.append(f"coalesce({c}, 'Unknown') AS {c.lower()}")
        else:
            outs.append(f"{c} AS {c.lower()}")
    return (f"WITH p AS ({kept}), k AS (SELECT * FROM p WHERE Total_Charges > 0), m AS ({med}) "
            f"SELECT {ids}{', '.join(outs)} FROM k, m")


DELIVERY_CLEAN_LOAD_SQL = f"SELECT DISTINCT * FROM ({_repaired_sql('discharge_delivery')})"

# Lines equal in these fields tell of the same discharge.
STRICT_KEY = ["permanent_facility_id", "age_group", "gender", "race", "ethnicity", "zip_code_3digits", "ccsr_diagnosis_code", "apr_drg_code",
              "length_of_stay", "total_charges", "total_costs"]


def strict_load(spark: SparkSession, data_dir: str, work: str) -> tuple[DataFrame, DataFrame]:
    """The strictly validated delivery, stored under ``work`` with a ledger of all lines removed.

    Returns the discharges (partitioned by year) and the lines removed with their ``reason``; the ledger
    counts them.
    """
    kept, rejected = cleaning.split_rejects(_rejects(spark, data_dir), f"{work}/lines")
    repaired = cleaning.repair_delivery(kept, keep_id="row_id", staging=f"{work}/parsed")
    stored = write_partitioned(cleaning.dedup_survivor(repaired, STRICT_KEY, ["row_id"]), f"{work}/discharges", "discharge_year")
    ledger = (
        cleaning.reject_counts(rejected).where("reason <> 'kept'")
        .unionByName(cleaning.removed_lines(kept, repaired, "charges_not_positive"))
        .unionByName(cleaning.removed_lines(repaired, stored, "repeat"))
    )
    ledger.write.parquet(f"{work}/ledger")
    parsed = spark.read.parquet(f"{work}/parsed").select("row_id")
    removed = (
        rejected.select("row_id", F.col("reject_reason").alias("reason"))
        .unionByName(kept.select("row_id").join(growing(parsed), "row_id", "left_anti").withColumn("reason", F.lit("charges_not_positive")))
        .unionByName(parsed.join(growing(stored), "row_id", "left_anti").withColumn("reason", F.lit("repeat")))
    )
    return stored.select("row_id", *CLEAN_COLUMNS), removed


def delivery_strict_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strictly validated delivery as a typed table with one line per discharge, written partitioned by discharge year.

    Beside it lie the rejected lines with their reasons, and a ledger of all lines removed: per
    reject reason, without charges above 0, and as repeats.  Returns the stored table.
    """
    return strict_load(spark, data_dir, new_work_dir(spark, "delivery_strict_load"))[0]


DELIVERY_STRICT_LOAD_SQL = f"""
SELECT * FROM ({_repaired_sql(f"(SELECT * FROM {DISTINCT_LINES} WHERE ({_REASON_SQL}) IS NULL)", "row_id, ")})
QUALIFY row_number() OVER (PARTITION BY {", ".join(STRICT_KEY)} ORDER BY row_id) = 1
"""


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retention of the delivery clean: lines in, rows out, removed, percent kept."""
    work = new_work_dir(spark, "cleaning_report")
    raw = delivery(spark, data_dir)
    return cleaning.retention_report(raw, cleaning.clean_delivery(raw, staging=f"{work}/parsed"))


CLEANING_REPORT_SQL = f"""
WITH o AS ({DELIVERY_CLEAN_LOAD_SQL}),
c AS (SELECT (SELECT count(*) FROM discharge_delivery) AS lines_in, (SELECT count(*) FROM o) AS rows_out)
SELECT lines_in::BIGINT AS lines_in, rows_out::BIGINT AS rows_out, (lines_in - rows_out)::BIGINT AS removed,
       round(rows_out * 100.0 / nullif(lines_in, 0), 2)::DOUBLE AS pct_kept FROM c
"""


def year_slice_dedup(spark: SparkSession, data_dir: str, year: int = 2022) -> DataFrame:
    """Exact repeats removed inside one discharge year of a stored copy of the fact table.

    The fact table is first stored partitioned by discharge year in a fresh
    work folder; only that year's slice is then replaced, and only when it lost
    rows; the rows before and after are written as a report.  Returns the stored table afterwards.
    """
    work = new_work_dir(spark, "year_slice_dedup")
    fact = table(spark, data_dir, "discharge_fact")
    stored_path = f"{work}/discharge_fact"
    write_partitioned(fact, stored_path, "discharge_year")
    report = replace_year_slice(spark, stored_path, year, FACT_CONTENT, ["fact_id"], f"{work}/staging")
    report.write.parquet(f"{work}/slice_report")
    return spark.read.parquet(stored_path).select(*FACT_COLUMNS)


YEAR_SLICE_DEDUP_SQL = f"""
SELECT * FROM discharge_fact WHERE discharge_year IS DISTINCT FROM 2022
UNION ALL
SELECT * FROM discharge_fact WHERE discharge_year = 2022
QUALIFY row_number() OVER (PARTITION BY {", ".join(FACT_CONTENT)} ORDER BY fact_id) = 1
"""
