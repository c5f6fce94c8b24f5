"""Data-quality operators: missing values, domains, ranges, duplicate keys, required
fields, field profiles, referential integrity and the health scorecard.

Every rule family runs as one scan: all counts are ``count_if`` columns of a
single aggregation, then unpivoted into one row per rule or field.  Profiles
that need per-value work go through a long (field, value) form that is reduced
by partial aggregation before any shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlens.functions.text import utrim


def unpivot_counts(agg_row: DataFrame, rows: Sequence[tuple[str, Sequence[tuple[str, str]]]], label: str) -> DataFrame:
    """Turn a one-row aggregate into rows: ``rows`` lists (label value, [(out column, agg column)])."""
    structs = []
    for name, cols in rows:
        structs.append(F.struct(F.lit(name).alias(label), *[F.col(src).alias(dst) for dst, src in cols]))
    return agg_row.select(F.explode(F.array(*structs)).alias("_r")).select("_r.*")


def missing_value_counts(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Per field: NULLs, blanks (empty once trimmed), 'nan' tokens (any case), their total
    and its rate over all rows."""
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, f in enumerate(fields):
        t = utrim(f)
        aggs += [
            F.count_if(F.col(f).isNull()).alias(f"n{i}"),
            F.count_if(F.col(f).isNotNull() & (t == "")).alias(f"b{i}"),
            F.count_if(F.lower(t) == "nan").alias(f"t{i}"),
        ]
    row = df.agg(*aggs)
    long = unpivot_counts(
        row, [(f, [("null_count", f"n{i}"), ("blank_count", f"b{i}"), ("nan_count", f"t{i}"), ("_n", "_n")])
              for i, f in enumerate(fields)], "field"
    )
    missing = F.col("null_count") + F.col("blank_count") + F.col("nan_count")
    return long.select(
        "field", "null_count", "blank_count", "nan_count", missing.alias("missing"),
        F.try_divide(missing.cast("double"), F.col("_n").cast("double")).alias("missing_rate"),
    )


def null_report(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Per column: NULL count and NULL rate (NULL when the table is empty)."""
    cols = list(cols or df.columns)
    row = df.agg(F.count(F.lit(1)).alias("_n"), *[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(cols)])
    long = unpivot_counts(row, [(c, [("nulls", f"n{i}"), ("_n", "_n")]) for i, c in enumerate(cols)], "column")
    return long.select("column", "nulls", F.try_divide(F.col("nulls").cast("double"), F.col("_n").cast("double")).alias("null_rate"))


def rule_report(df: DataFrame, rules: Mapping[str, Column], count_name: str = "violations") -> DataFrame:
    """Per named rule (a predicate that holds for a failing row): failing rows and passed."""
    names = list(rules)
    row = df.agg(*[F.count_if(F.coalesce(rules[n], F.lit(False))).alias(f"r{i}") for i, n in enumerate(names)])
    long = unpivot_counts(row, [(n, [(count_name, f"r{i}")]) for i, n in enumerate(names)], "rule")
    return long.withColumn("passed", F.col(count_name) == 0)


def domain_rules(domains: Mapping[str, tuple[str, Sequence[str]]], trim: bool = True) -> dict[str, Column]:
    """Rules 'value not in the allowed list, or NULL' from rule -> (column, allowed values)."""
    out = {}
    for rule, (col, allowed) in domains.items():
        v = utrim(col) if trim else F.col(col)
        out[rule] = v.isNull() | ~v.isin(*allowed)
    return out


def duplicate_groups(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Groups of two or more rows sharing ``keys`` (NULL equal to NULL): how many groups and
    how many rows beyond the first in them."""
    sizes = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_size")).where(F.col("_size") > 1)
    return sizes.agg(
        F.count(F.lit(1)).alias("groups"), F.coalesce(F.sum(F.col("_size") - 1), F.lit(0)).cast("long").alias("surplus")
    )


def required_report(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Per required field: rows where it is NULL, or blank or 'nan' once trimmed."""
    row = df.agg(*[F.count_if(F.col(f).isNull() | (utrim(f) == "") | (F.lower(utrim(f)) == "nan")).alias(f"m{i}")
                   for i, f in enumerate(fields)])
    return unpivot_counts(row, [(f, [("missing", f"m{i}")]) for i, f in enumerate(fields)], "field")


def field_profile(df: DataFrame, fields: Sequence[str], n_samples: int = 5) -> DataFrame:
    """Per field: missing (NULL or blank once trimmed) count and rate, distinct non-missing
    trimmed values, and the ``n_samples`` smallest of them in code-point order.

    The long (field, value) form is reduced to distinct pairs by partial
    aggregation; the samples are a per-field top-k, which Spark limits on the map
    side before the shuffle.
    """
    total = df.agg(F.count(F.lit(1)).alias("_n"))
    pairs = df.select(F.explode(F.array(*[F.struct(F.lit(f).alias("field"), utrim(f).alias("value")) for f in fields])).alias("p"))
    pairs = pairs.select("p.field", "p.value")
    present = pairs.where(F.col("value").isNotNull() & (F.col("value") != ""))
    distinct = present.groupBy("field", "value").agg(F.count(F.lit(1)).alias("_c"))
    counts = distinct.groupBy("field").agg(
        F.count(F.lit(1)).alias("distinct_values"), F.sum("_c").alias("_present")
    )
    w = Window.partitionBy("field").orderBy("value")
    samples = (
        distinct.withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") <= n_samples)
        .groupBy("field")
        .agg(F.array_sort(F.collect_list("value")).alias("samples"))
    )
    names = df.sparkSession.createDataFrame([(f, i) for i, f in enumerate(fields)], "field string, _pos int")
    out = names.join(F.broadcast(counts), "field", "left").join(F.broadcast(samples), "field", "left").crossJoin(total)
    missing = F.col("_n") - F.coalesce(F.col("_present"), F.lit(0))
    return out.orderBy("_pos").select(
        "field",
        missing.cast("long").alias("missing"),
        F.try_divide(missing.cast("double"), F.col("_n").cast("double")).alias("missing_rate"),
        F.coalesce(F.col("distinct_values"), F.lit(0)).cast("long").alias("distinct_values"),
        F.coalesce(F.col("samples"), F.array().cast("array<string>")).alias("samples"),
    )


def foreign_key_report(fact: DataFrame, dims: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Per fact key column: NULL keys, rows whose key has no dimension row, and distinct such keys.

    ``dims`` maps the fact key column to (dimension table, its key column).  One
    scan of the fact: keys are unpivoted and reduced to distinct (column, value)
    counts by partial aggregation, so only distinct keys reach the join with the
    dimension keys.
    """
    cols = list(dims)
    long = fact.select(F.explode(F.array(*[F.struct(F.lit(c).alias("key_column"), F.col(c).cast("long").alias("v"))
                                         for c in cols])).alias("k")).select("k.*")
    counted = long.groupBy("key_column", "v").agg(F.count(F.lit(1)).alias("_rows"))
    known = None
    for c, (dim, key) in dims.items():
        part = dim.select(F.lit(c).alias("key_column"), F.col(key).cast("long").alias("v")).distinct()
        known = part if known is None else known.unionByName(part)
    known = known.withColumn("_known", F.lit(True))
    joined = counted.join(known, ["key_column", "v"], "left")
    orphan = F.col("v").isNotNull() & F.col("_known").isNull()
    agg = joined.groupBy("key_column").agg(
        F.coalesce(F.sum(F.when(F.col("v").isNull(), F.col("_rows"))), F.lit(0)).cast("long").alias("nulls"),
        F.coalesce(F.sum(F.when(orphan, F.col("_rows"))), F.lit(0)).cast("long").alias("orphans"),
        F.count_if(orphan).alias("orphan_keys"),
    )
    names = fact.sparkSession.createDataFrame([(c,) for c in cols], "key_column string")
    return names.join(agg, "key_column", "left").select(
        "key_column", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ["nulls", "orphans", "orphan_keys"]]
    )


def scorecard(rule_rows: DataFrame, count_name: str = "failing") -> DataFrame:
    """Rule rows plus a last row 'all' holding the number of failed rules."""
    total = rule_rows.agg(F.count_if(F.col(count_name) > 0).cast("long").alias(count_name)).select(
        F.lit("all").alias("rule"), count_name, (F.col(count_name) == 0).alias("passed")
    )
    return rule_rows.select("rule", count_name, "passed").unionByName(total)
