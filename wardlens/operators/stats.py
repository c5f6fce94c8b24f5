"""Statistical operators: descriptive summaries, frequencies, histograms, row-level
anomalies, correlation, linear trend, moving averages and exponential smoothing.

Moments and correlations are single aggregations; exact quantiles come from
the bracketed order statistics in ``wardlens.functions.quantiles``; series
operators work on rows already aggregated to periods.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardlens.functions.numbers import pct, round_half_up
from wardlens.functions.quantiles import bracket_sketch, exact_median, interpolated_percentiles, null_safe_join, percentile_ranks
from wardlens.session import new_work_dir, stored


def describe_measure(df: DataFrame, column: str) -> DataFrame:
    """n, mean, sample std, min, interpolated p25/p50/p75, max, population skewness and
    excess kurtosis of the non-NULL values (NULL moments when the variance is 0)."""
    x = F.col(column).cast("double")
    head = df.where(x.isNotNull()).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(x).alias("mean"),
        F.stddev_samp(x).alias("std"),
        F.min(x).alias("minimum"),
        F.max(x).alias("maximum"),
        F.var_pop(x).alias("_m2"),
        F.skewness(x).alias("_skew"),
        F.kurtosis(x).alias("_kurt"),
    )
    qs = interpolated_percentiles(df, [], column, {"p25": 0.25, "p50": 0.5, "p75": 0.75}).drop("n")
    out = head.join(qs, F.lit(True), "left")
    flat = F.col("_m2").isNull() | (F.col("_m2") == 0)
    return out.select(
        "n", "mean", "std", "minimum", "p25", "p50", "p75", "maximum",
        F.when(~flat, F.col("_skew")).alias("skewness"),
        F.when(~flat, F.col("_kurt")).alias("kurtosis"),
    )


def group_summary(df: DataFrame, by: Sequence[str], column: str) -> DataFrame:
    """Per group: n, mean, sample std, min, exact median and max of the non-NULL values."""
    by = list(by)
    x = F.col(column).cast("double")
    head = df.groupBy(*by).agg(
        F.count(x).alias("n"), F.avg(x).alias("mean"), F.stddev_samp(x).alias("std"),
        F.min(x).alias("minimum"), F.max(x).alias("maximum"),
    )
    med = exact_median(df, by, column).drop("n")
    renamed = med.select(*[F.col(k).alias(f"_r_{k}") for k in by], "median")
    cond = None
    for k in by:
        c = head[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = c if cond is None else cond & c
    joined = head.join(renamed, cond, "left") if by else head.join(renamed, F.lit(True), "left")
    return joined.select(*by, "n", "mean", "std", "minimum", "median", "maximum")


def summarise_measures(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per measure: n, mean, exact median, total, sample std, minimum and maximum of its non-NULL values as double.

    A measure without values has n = 0 and NULL elsewhere.
    """
    values = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("x")) for c in columns])).alias("m")).select("m.*")
    values = values.where("x is not null")
    totals = values.groupBy("measure").agg(F.sum("x").alias("total"))
    found = group_summary(values, ["measure"], "x").join(totals, "measure")
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "measure string")
    return names.join(found, "measure", "left").select(
        "measure", F.coalesce("n", F.lit(0)).cast("long").alias("n"), "mean", "median", "total", "std", "minimum", "maximum")


def frequency_table(df: DataFrame, column: str, n: int = 20, places: int = 2) -> DataFrame:
    """The ``n`` most frequent values (NULL is a value) with count and share of all rows."""
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias("count"))
    total = df.select(F.count(F.lit(1))).scalar()
    shared = counts.withColumn("share", pct(F.col("count"), total, places))
    return shared.orderBy(F.col("count").desc(), F.col(column).asc_nulls_first()).limit(n).select(column, "count", "share")


def histogram(df: DataFrame, column: str, bins: int = 10) -> DataFrame:
    """Equal-width bins over [min, max] of the non-NULL values; bin b covers
    [lo + (b-1)w, lo + bw), the last bin also takes the maximum; empty bins count 0."""
    x = F.col(column).cast("double")
    vals = df.select(x.alias("x")).where(F.col("x").isNotNull())
    rng = vals.agg(F.min("x").alias("lo"), F.max("x").alias("hi")).where(F.col("lo").isNotNull())
    rng = rng.withColumn("w", (F.col("hi") - F.col("lo")) / F.lit(bins))
    placed = vals.crossJoin(F.broadcast(rng))
    guess = F.when(F.col("w") == 0, F.lit(1)).otherwise(
        F.least(F.greatest(F.floor((F.col("x") - F.col("lo")) / F.col("w")).cast("int") + 1, F.lit(1)), F.lit(bins))
    )
    placed = placed.withColumn("b", guess)
    # Settle values that land on a boundary exactly as the [lower, upper) rule says.
    placed = placed.withColumn(
        "b",
        F.when((F.col("w") > 0) & (F.col("b") > 1) & (F.col("x") < F.col("lo") + (F.col("b") - 1) * F.col("w")), F.col("b") - 1)
        .when((F.col("w") > 0) & (F.col("b") < bins) & (F.col("x") >= F.col("lo") + F.col("b") * F.col("w")), F.col("b") + 1)
        .otherwise(F.col("b")),
    )
    counts = placed.groupBy("b").agg(F.count(F.lit(1)).alias("count"))
    grid = df.sparkSession.range(1, bins + 1).select(F.col("id").cast("int").alias("bin")).crossJoin(F.broadcast(rng))
    out = grid.join(counts, grid["bin"] == counts["b"], "left")
    return out.select(
        "bin",
        (F.col("lo") + (F.col("bin") - 1) * F.col("w")).alias("lower"),
        (F.col("lo") + F.col("bin") * F.col("w")).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).alias("count"),
    ).orderBy("bin")


def anomaly_rows_zscore(df: DataFrame, column: str, id_col: str, threshold: float = 3.0) -> DataFrame:
    """Rows whose value is more than ``threshold`` sample standard deviations from the mean."""
    x = F.col(column).cast("double")
    stats = df.agg(F.avg(x).alias("_mean"), F.stddev_samp(x).alias("_std"))
    z = (x - F.col("_mean")) / F.col("_std")
    return (
        df.crossJoin(F.broadcast(stats))
        .where(x.isNotNull() & (F.col("_std") > 0) & (F.abs(z) > F.lit(threshold)))
        .select(id_col, column, z.alias("z_score"))
    )


def anomaly_rows_iqr(df: DataFrame, column: str, id_col: str, k: float = 1.5) -> DataFrame:
    """Rows outside [q1 - k*iqr, q3 + k*iqr] with interpolated exact quartiles; side low/high."""
    x = F.col(column).cast("double")
    q = interpolated_percentiles(df, [], column, {"_q1": 0.25, "_q3": 0.75}).drop("n")
    iqr = F.col("_q3") - F.col("_q1")
    side = F.when(x < F.col("_q1") - F.lit(k) * iqr, F.lit("low")).when(x > F.col("_q3") + F.lit(k) * iqr, F.lit("high"))
    return df.crossJoin(F.broadcast(q)).withColumn("side", side).where(F.col("side").isNotNull()).select(id_col, column, "side")


def anomaly_report(df: DataFrame, column: str, threshold: float = 3.0, k: float = 1.5) -> DataFrame:
    """Per method: values tested, anomalies found and the rate in percent (3 places).

    Reads the rows four times: for mean, deviation and a sketch of the quartiles, twice for the exact
    quartiles, and to count both kinds of anomalies.
    """
    x = F.col(column).cast("double")
    quartiles = {"_q1": 0.25, "_q3": 0.75}
    head = stored(df.agg(*bracket_sketch(x, percentile_ranks(quartiles)), F.avg(x).alias("_mean"), F.stddev_samp(x).alias("_std")), "anomaly_report")
    q = interpolated_percentiles(df, [], column, quartiles, sketch=head).drop("n")
    limits = head.join(F.broadcast(q), F.lit(True), "left")
    reach = F.lit(k) * (F.col("_q3") - F.col("_q1"))
    found = {
        "zscore": (F.col("_std") > 0) & (F.abs((x - F.col("_mean")) / F.col("_std")) > threshold),
        "iqr": (x < F.col("_q1") - reach) | (x > F.col("_q3") + reach),
    }
    counts = df.select(column).crossJoin(F.broadcast(limits)).agg(F.count(column).alias("n"), *[F.count_if(c).alias(m) for m, c in found.items()])
    each = counts.select("n", F.explode(F.array(*[F.struct(F.lit(m).alias("method"), F.col(m).alias("anomalies")) for m in found])).alias("_m"))
    return each.select(
        "_m.method", "n", "_m.anomalies", round_half_up(F.try_divide(F.col("_m.anomalies") * F.lit(100.0), F.col("n")), 3).alias("rate_pct"))


def _pair_stats(x: Column, y: Column, tag: str) -> list[Column]:
    both = x.isNotNull() & y.isNotNull()
    xb, yb = F.when(both, x), F.when(both, y)
    return [
        F.count_if(both).alias(f"n_{tag}"),
        F.corr(xb, yb).alias(f"r_{tag}"),
        F.var_pop(xb).alias(f"vx_{tag}"),
        F.var_pop(yb).alias(f"vy_{tag}"),
    ]


def pearson_pairs(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Pearson r per (x, y) over rows where both are non-NULL, with that row count; NULL when
    fewer than 2 rows or either side is constant.  One aggregation for all pairs."""
    cols = {c for p in pairs for c in p}
    d = df.select(*[F.col(c).cast("double").alias(c) for c in cols])
    aggs = []
    for i, (a, b) in enumerate(pairs):
        aggs += _pair_stats(F.col(a), F.col(b), str(i))
    row = d.agg(*aggs)
    structs = []
    for i, (a, b) in enumerate(pairs):
        ok = (F.col(f"n_{i}") >= 2) & (F.col(f"vx_{i}") > 0) & (F.col(f"vy_{i}") > 0)
        structs.append(F.struct(F.lit(a).alias("x"), F.lit(b).alias("y"), F.col(f"n_{i}").alias("n"),
                                F.when(ok, F.col(f"r_{i}")).alias("r")))
    return row.select(F.explode(F.array(*structs)).alias("p")).select("p.*")


def ordered_pairs(cols: Sequence[str]) -> list[tuple[str, str]]:
    return [(cols[i], cols[j]) for i in range(len(cols)) for j in range(i + 1, len(cols))]


def spearman_pairs(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Spearman rho per (x, y): Pearson correlation of average ranks (ties share the mean
    rank) over rows where both are non-NULL; NULL when fewer than 2 rows or a side is constant.

    Equal values are counted before they are ranked, so ties cost nothing.  Distinct values are
    range-partitioned and ranked per partition, from where the partitions before it end.
    """
    spark = df.sparkSession
    both = [F.when(F.col(a).isNotNull() & F.col(b).isNotNull(),
                   F.struct(F.lit(i).alias("pair"), F.col(a).cast("double").alias("a"), F.col(b).cast("double").alias("b")))
            for i, (a, b) in enumerate(pairs)]
    counts = df.select(F.explode(F.array_compact(F.array(*both))).alias("p")).select("p.*").groupBy("pair", "a", "b").agg(F.count(F.lit(1)).alias("c"))
    sides = F.explode(F.array(*[F.struct(F.lit(s).alias("side"), F.col(s).alias("value")) for s in "ab"]))
    values = counts.select("pair", "c", sides.alias("s")).groupBy("pair", "s.side", "s.value").agg(F.sum("c").alias("c"))
    path = new_work_dir(spark, "ranks")
    values.repartitionByRange("pair", "side", "value").withColumn("part", F.spark_partition_id()).write.parquet(path)
    values = spark.read.parquet(path)

    def before(order: str, *by: str) -> Column:
        return F.coalesce(F.sum("c").over(Window.partitionBy(*by).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    parts = values.groupBy("pair", "side", "part").agg(F.sum("c").alias("c")).withColumn("start", before("part", "pair", "side")).drop("c")
    ranks = values.withColumn("before", before("value", "pair", "side", "part")).join(parts, ["pair", "side", "part"]).select(
        "pair", "side", "value", (F.col("start") + F.col("before") + (F.col("c") + 1) / 2).alias("rank"))
    sizes = values.where("side = 'a'").groupBy("pair").agg(F.sum("c").alias("n"))
    ranked = counts.join(sizes, "pair")
    for s in "ab":  # ranks are taken from their mean, (n + 1) / 2
        own = ranks.where(F.col("side") == s).select("pair", F.col("value").alias(s), F.col("rank").alias(f"r{s}"))
        ranked = ranked.join(own, ["pair", s]).withColumn(f"r{s}", F.col(f"r{s}") - (F.col("n") + 1) / 2)
    sums = ranked.groupBy("pair", "n").agg(*[F.sum(F.col("c") * F.col(f"r{s}") * F.col(f"r{t}")).alias(s + t) for s, t in ("aa", "bb", "ab")])
    rho = F.when((F.col("n") >= 2) & (F.col("aa") > 0) & (F.col("bb") > 0), F.col("ab") / F.sqrt("aa") / F.sqrt("bb"))
    names = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pairs)], "pair int, x string, y string")
    return names.join(sums, "pair", "left").select("x", "y", F.coalesce("n", F.lit(0)).cast("long").alias("n"), rho.alias("rho"))


def correlation_top(df: DataFrame, target: str, candidates: Sequence[str], n: int = 3) -> DataFrame:
    """The ``n`` candidates with the largest |Pearson r| against ``target`` (NULL last, ties by name)."""
    r = pearson_pairs(df, [(target, c) for c in candidates]).select(F.col("y").alias("column"), "r")
    w = Window.orderBy(F.abs("r").desc_nulls_last(), F.col("column").asc())
    return r.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n).select("rank", "column", "r")


def correlation_pairs_top(df: DataFrame, columns: Sequence[str], n: int = 5) -> DataFrame:
    """The ``n`` pairs of columns with the largest |Pearson r|; pairs without one are left out, ties go by name."""
    r = pearson_pairs(df, ordered_pairs(columns)).where("r is not null")
    w = Window.orderBy(F.abs("r").desc(), "x", "y")
    return r.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n).select("rank", "x", "y", "r")


def linear_trend(points: DataFrame, x: str, y: str) -> DataFrame:
    """Least-squares line through (x, y) points with r2 and the prediction for max(x) + 1."""
    xd, yd = F.col(x).cast("double"), F.col(y).cast("double")
    fit = points.agg(
        F.regr_slope(yd, xd).alias("slope"),
        F.regr_intercept(yd, xd).alias("intercept"),
        F.regr_r2(yd, xd).alias("_r2"),
        F.var_pop(yd).alias("_vy"),
        (F.max(x) + 1).cast("int").alias("next_year"),
    )
    return fit.select(
        "slope", "intercept", F.when(F.col("_vy") > 0, F.col("_r2")).alias("r2"), "next_year",
        (F.col("intercept") + F.col("slope") * F.col("next_year")).alias("predicted"),
    )


def moving_average(series: DataFrame, order: str, value: str, window: int = 3, by: Sequence[str] = (), name: str = "moving_avg") -> DataFrame:
    """Mean of the value over this period and up to ``window - 1`` earlier periods present."""
    w = Window.partitionBy(*by).orderBy(order).rowsBetween(-(window - 1), 0)
    return series.withColumn(name, F.avg(F.col(value).cast("double")).over(w))


# What a run of smoothing steps does to the value before it: its share, what is added, and the first value seen.
MAP = ["_share", "_added", "_first"]


def exp_smoothing(series: DataFrame, order: str, value: str, alpha: float = 0.3, by: Sequence[str] = (), name: str = "smoothed") -> DataFrame:
    """s_1 = v_1; s_t = alpha * v_t + (1 - alpha) * s_(t-1); a NULL value carries s_(t-1).

    Each step is a linear map of the value before it.  The series are cut into ranges, one per task, in which
    the maps are combined row by row; the few ranges of a series are then joined up, and every row's map is applied
    to what its range starts from.  A long series takes linear time and several tasks.  ``order`` isn't NULL.
    """
    by = list(by)
    ranged = series.withColumn("_v", F.col(value).cast("double")).repartitionByRange(*by, order).sortWithinPartitions(*by, order)
    ranged = ranged.withColumn("_range", F.spark_partition_id())

    def combined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, share, added, first = None, 1.0, 0.0, None
        for batch in batches:
            out = []
            for *key, v in zip(*[batch[c].to_pylist() for c in (*by, "_v")]):
                if key != own:
                    own, share, added, first = key, 1.0, 0.0, None
                if v is not None:
                    share, added, first = share * (1 - alpha), alpha * v + (1 - alpha) * added, v if first is None else first
                out.append((share, added, first))
            maps = [pa.array(column, pa.float64()) for column in zip(*out)] if out else [pa.array([], pa.float64())] * 3
            yield pa.RecordBatch.from_arrays([*batch.columns, *maps], [*batch.schema.names, *MAP])

    rows = stored(ranged.mapInArrow(combined, T.StructType([*ranged.schema, *[T.StructField(c, T.DoubleType()) for c in MAP]])), "exp_smoothing")
    ends = rows.groupBy(*by, "_range").agg(F.max_by(F.struct(*MAP), order).alias("_end"))
    before = Window.partitionBy(*by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)

    def state(start: Column, end: Column) -> Column:
        # A series starts from its first value, which it then keeps.
        return end["_share"] * F.coalesce(start, end["_first"]) + end["_added"]

    starts = ends.withColumn("_start", F.aggregate(
        F.collect_list("_end").over(before), F.lit(None).cast("double"), state)).drop("_end")
    joined = null_safe_join(rows, starts, [*by, "_range"])
    smoothed = state(F.col("_start"), F.struct(*MAP))
    return joined.select(*series.columns, smoothed.alias(name))
