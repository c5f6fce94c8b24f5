"""Cleaning operators: table in, table out.

Order of the full clean: null tokens and trimming -> typed parsing -> range
repair and row rejection -> imputation -> de-duplication.  Every step is a
column expression or one aggregation; de-duplication keeps the survivor with
``min(struct(order, row))`` per key, which aggregates partially on the map side,
so a key holding a third of all rows never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.functions.parse import parse_decimal_money, parse_truncated_int
from wardlens.functions.quantiles import column_medians
from wardlens.session import checkpoint_root, unsorted_partitions
from wardlens.functions.text import age_group_order as age_group_order_expr
from wardlens.functions.text import is_missing_text, normalize_age_group, normalize_gender
from wardlens.functions.text import null_tokens as null_tokens_expr
from wardlens.functions.text import utrim
from wardlens.sources.delivery import DELIVERY_FIELDS

MONEY_FIELDS = ["Total_Charges", "Total_Costs"]
INT_FIELDS = ["Length_of_Stay", "Birth_Weight", "Discharge_Year", "APR_DRG_Code", "APR_MDC_Code",
              "APR_Severity_of_Illness_Code"]
# Category fields filled with 'Unknown' when missing.
UNKNOWN_FIELDS = ["Gender", "Race", "Ethnicity", "Hospital_Service_Area", "Hospital_County", "Type_of_Admission",
                  "Patient_Disposition", "CCSR_Diagnosis_Code", "APR_Risk_of_Mortality"]
# Measures filled with the median of their column.
MEDIAN_FIELDS = ["Length_of_Stay", "Birth_Weight", "Total_Charges", "Total_Costs"]


def _replace(df: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
    return df.withColumns(dict(exprs))


def trim_strings(df: DataFrame, cols: Sequence[str] = DELIVERY_FIELDS) -> DataFrame:
    """Strip leading and trailing Unicode white space; inner spaces and case are kept."""
    return _replace(df, {c: utrim(c) for c in cols})


def null_tokens(df: DataFrame, cols: Sequence[str] = DELIVERY_FIELDS) -> DataFrame:
    """Blank and 'nan' (any case, once trimmed) become NULL; other values stay as delivered."""
    return _replace(df, {c: null_tokens_expr(c) for c in cols})


def clean_texts(df: DataFrame, cols: Sequence[str] = DELIVERY_FIELDS) -> DataFrame:
    """Trim, then turn blank and 'nan' into NULL.

    Trimming is its own projection so every later test reads the trimmed
    column instead of repeating the pattern (keeps generated code small).
    """
    trimmed = _replace(df, {c: utrim(c) for c in cols})
    return _replace(trimmed, {c: F.when((F.col(c) != "") & (F.lower(F.col(c)) != "nan"), F.col(c)) for c in cols})


def parse_money(df: DataFrame, cols: Sequence[str] = MONEY_FIELDS, strip: str = "$,¥") -> DataFrame:
    """Money text -> decimal(12,2); the ``strip`` characters are removed first; bad text -> NULL."""
    return _replace(df, {c: parse_decimal_money(c, strip) for c in cols})


def parse_ints(df: DataFrame, cols: Sequence[str] = INT_FIELDS) -> DataFrame:
    """Number text -> int, truncated toward zero; bad or out-of-range text -> NULL."""
    return _replace(df, {c: parse_truncated_int(c) for c in cols})


def normalize_enums(df: DataFrame, gender: str = "Gender", age_group: str = "Age_Group") -> DataFrame:
    """Gender to M/F and age groups to the 'x to y' spelling; other values trimmed."""
    return _replace(df, {gender: normalize_gender(gender), age_group: normalize_age_group(age_group)})


def add_age_group_order(df: DataFrame, age_group: str = "Age_Group", name: str = "age_group_order") -> DataFrame:
    """Append a sortable 1..5 order of the age group (NULL when not one of the five)."""
    return df.withColumn(name, age_group_order_expr(age_group))


def fix_negative(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Negative values become 0; NULL stays NULL."""
    return _replace(df, {c: F.when(F.col(c) < 0, F.lit(0).cast(df.schema[c].dataType)).otherwise(F.col(c)) for c in cols})


def impute_median(df: DataFrame, cols: Sequence[str], round_to_type: bool = True) -> DataFrame:
    """NULLs take the exact median of their column over all rows (0 when the column is all NULL).

    All medians come from one bracketed order-statistics job over the
    unpivoted columns, joined back as a one-row frame.  With ``round_to_type``
    the median is rounded half up to the column's type (integer or decimal
    scale); otherwise the columns become doubles.
    """
    meds = column_medians(df, cols).select(*[F.col(c).alias(f"_med_{c}") for c in cols])
    out = df.crossJoin(F.broadcast(meds))
    exprs = {}
    for c in cols:
        t = df.schema[c].dataType
        med = F.coalesce(F.col(f"_med_{c}"), F.lit(0.0))
        if round_to_type:
            scale = getattr(t, "scale", 0) if t.typeName() == "decimal" else 0
            # As a decimal first: the mean of two amounts can end in a half that a double falls short of.
            fill = F.round(med.cast("decimal(38,6)"), scale).cast(t) if t.typeName() in ("integer", "long", "decimal") else med.cast(t)
            exprs[c] = F.coalesce(F.col(c), fill)
        else:
            exprs[c] = F.coalesce(F.col(c).cast("double"), med)
    return out.withColumns(exprs).drop(*[f"_med_{c}" for c in cols])


def impute_unknown(df: DataFrame, cols: Sequence[str] = UNKNOWN_FIELDS, label: str = "Unknown") -> DataFrame:
    """Trimmed values; NULL, blank and 'nan' (any case) become ``label``."""
    return _replace(df, {c: F.when(is_missing_text(c), F.lit(label)).otherwise(utrim(c)) for c in cols})


def dedup_survivor(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep, per key (NULL equal to NULL), the row with the smallest ``order`` values.

    ``order`` must identify a row (e.g. a unique id); all columns are returned unchanged.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    best = F.min(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])).alias("_best")
    grouped = df.groupBy(*keys).agg(best)
    return grouped.select(*[F.col(k) for k in keys], *[F.col(f"_best.{c}").alias(c) for c in [*order, *rest]]).select(
        *df.columns
    )


def dedup_full_row(df: DataFrame, fields: Sequence[str] = DELIVERY_FIELDS, id_col: str = "row_id") -> DataFrame:
    """One row per group of rows equal in all ``fields`` (exact, NULL equal), with the smallest id."""
    return df.groupBy(*fields).agg(F.min(id_col).alias(id_col)).select(id_col, *fields)


def dedup_slice(df: DataFrame, in_slice: Column, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Survivor de-duplication inside the rows matching ``in_slice``; other rows pass through."""
    inside = dedup_survivor(df.where(in_slice), keys, order)
    return df.where(~in_slice | in_slice.isNull()).unionByName(inside)


# The fields that strict validation looks at.
STRICT_FIELDS = ["Gender", "Permanent_Facility_Id", "Zip_Code_3digits", "CCSR_Diagnosis_Code"]


# Strict validation rules, in the order they are tested: (reason, predicate on trimmed text).
def strict_rules() -> list[tuple[str, Column]]:
    g, fac, zip_, dx = (utrim(c) for c in STRICT_FIELDS)
    return [
        ("gender_unknown", F.upper(g) == "U"),
        ("facility_missing", fac.isNull() | (fac == "")),
        ("zip_missing", is_missing_text("Zip_Code_3digits")),
        ("diagnosis_missing", is_missing_text("CCSR_Diagnosis_Code")),
    ]


# Reject reasons in the order the rules are tested.
REJECT_REASONS = ["gender_unknown", "facility_missing", "zip_missing", "diagnosis_missing"]


def with_reject_reason(df: DataFrame, name: str = "reject_reason") -> DataFrame:
    """Append the first strict-validation rule that holds (NULL when the line is kept)."""
    expr = F.lit(None).cast("string")
    for reason, cond in reversed(strict_rules()):
        expr = F.when(F.coalesce(cond, F.lit(False)), F.lit(reason)).otherwise(expr)
    return df.withColumn(name, expr)


def reject_counts(df_with_reason: DataFrame, reason: str = "reject_reason") -> DataFrame:
    """Lines per reject reason plus 'kept', every reason present (0 allowed)."""
    labels = df_with_reason.sparkSession.createDataFrame([(r,) for r in [*REJECT_REASONS, "kept"]], "reason string")
    counts = df_with_reason.groupBy(F.coalesce(F.col(reason), F.lit("kept")).alias("reason")).agg(
        F.count(F.lit(1)).alias("lines")
    )
    return labels.join(F.broadcast(counts), "reason", "left").select("reason", F.coalesce("lines", F.lit(0)).alias("lines"))


def typed_delivery(delivery: DataFrame, fields: Sequence[str] = DELIVERY_FIELDS, keep: Sequence[str] = ()) -> DataFrame:
    """Delivered lines with trimmed texts, missing-value tokens as NULL, and money and integers parsed; no line drops out."""
    df = clean_texts(delivery.select(*fields, *keep), fields)
    money, ints = ([c for c in wanted if c in fields] for wanted in (MONEY_FIELDS, INT_FIELDS))
    df = _replace(df, {c: F.regexp_replace(c, "[$,]", "") for c in money})
    df = _replace(df, {c: F.when(F.col(c).rlike(r"^[+-]?[0-9]+(\.[0-9]+)?$"), F.col(c).try_cast("decimal(12,2)")) for c in money})
    df = _replace(df, {c: F.regexp_replace(c, ",", "") for c in ints})
    return _replace(df, {c: parse_truncated_int(c) for c in ints})


def repair_delivery(
    delivery: DataFrame,
    fields: Sequence[str] = DELIVERY_FIELDS,
    keep_id: str | None = None,
    staging: str | None = None,
) -> DataFrame:
    """Delivered lines with charges above 0, typed, repaired and without gaps; repeats stay.

    Trim and null tokens -> money and integers parsed -> negative stay to 0 ->
    lines without charges above 0 dropped -> stay, birth weight and costs
    imputed with their medians over the kept lines -> missing categories
    'Unknown'.  Fields are named in lower case.

    The parsed, kept lines are stored once before the medians are taken (three
    passes read them): as Parquet under ``staging`` when given, else as a
    checkpoint in the session's checkpoint folder.
    """
    df = fix_negative(typed_delivery(delivery, fields, [keep_id] if keep_id else []), ["Length_of_Stay"])
    df = df.where(F.col("Total_Charges") > 0)
    if staging:
        df.write.parquet(staging)
        df = df.sparkSession.read.schema(df.schema).parquet(staging)
    else:
        checkpoint_root(df.sparkSession)
        df = df.checkpoint()
    df = impute_median(df, ["Length_of_Stay", "Birth_Weight", "Total_Costs"])
    df = impute_unknown(df, UNKNOWN_FIELDS)
    return df.select(*[F.col(c).alias(c.lower()) for c in fields], *([keep_id] if keep_id else []))


def clean_delivery(
    delivery: DataFrame,
    fields: Sequence[str] = DELIVERY_FIELDS,
    keep_id: str | None = None,
    staging: str | None = None,
) -> DataFrame:
    """The full clean of delivered lines: ``repair_delivery``, then one row per distinct combination of all fields.

    With ``keep_id`` each row also carries the smallest such id of the lines that gave it.
    """
    df = repair_delivery(delivery, fields, keep_id, staging)
    if keep_id:
        return df.groupBy(*[c.lower() for c in fields]).agg(F.min(keep_id).alias(keep_id))
    return df.distinct()


def split_rejects(marked: DataFrame, path: str, reason: str = "reject_reason") -> tuple[DataFrame, DataFrame]:
    """Write kept and rejected lines apart in one pass (``outcome=kept`` / ``outcome=quarantine``
    under ``path``); the quarantine keeps its reason.  Returns both stored sets, read back with
    partition pruning."""
    outcome = F.when(F.col(reason).isNull(), F.lit("kept")).otherwise(F.lit("quarantine"))
    labelled = marked.withColumn("outcome", outcome)
    with unsorted_partitions(labelled.sparkSession):
        labelled.write.partitionBy("outcome").parquet(path)
    stored = marked.sparkSession.read.schema(labelled.schema).parquet(path)
    kept = stored.where(F.col("outcome") == "kept").drop("outcome", reason)
    rejected = stored.where(F.col("outcome") == "quarantine").drop("outcome")
    return kept, rejected


def retention_report(raw: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Lines in, rows out, removed and percent kept (rounded half up to 2)."""
    n_in = raw.agg(F.count(F.lit(1)).alias("lines_in"))
    n_out = cleaned.agg(F.count(F.lit(1)).alias("rows_out"))
    both = n_in.crossJoin(n_out)
    return both.select(
        "lines_in",
        "rows_out",
        (F.col("lines_in") - F.col("rows_out")).alias("removed"),
        F.round(F.try_divide(F.col("rows_out") * F.lit(100.0), F.col("lines_in")), 2).alias("pct_kept"),
    )


def removed_lines(before: DataFrame, after: DataFrame, reason: str) -> DataFrame:
    """One ledger row: how many lines a step removed, and why."""
    counts = before.agg(F.count(F.lit(1)).alias("b")).crossJoin(after.agg(F.count(F.lit(1)).alias("a")))
    return counts.select(F.lit(reason).alias("reason"), (F.col("b") - F.col("a")).alias("lines"))
