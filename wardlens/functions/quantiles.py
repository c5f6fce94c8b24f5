"""Exact order statistics per group without gathering a group into one task.

``median``/``percentile`` aggregates keep every distinct value of a group in
one buffer, which does not survive a group holding a third of the rows.  Here
each wanted rank is bracketed instead:

1. one aggregation per group: ``n`` and ``percentile_approx`` values a little
   below and above the wanted probability (a mergeable sketch, bounded memory);
2. one aggregation counting, per group, the values below each bracket and up
   to its top -- this proves the wanted rank lies inside, and a bracket that
   misses (possible for tiny groups) is widened to the whole range;
3. the distinct values inside a bracket are counted, a bracket spanning about
   ``6 n / accuracy`` rows besides copies of its end values, and the counts are
   summed over ``PARTS`` equal parts of it; only the values of the part that
   holds the rank are ranked with a window.

The statistics of the first two steps are one row per group and stored, so Spark
knows their size and broadcasts them: no step shuffles the rows by group.  The
result is exact.  Group keys may be NULL (NULL is a group of its own).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from wardlens.session import stored

_INF = float("inf")

# Sketch accuracy: each bracket holds about 6 n / ACCURACY values of a group.
ACCURACY = 100_000
# Equal parts of a bracket, of which one is ranked.
PARTS = 1024


@dataclass(frozen=True)
class Rank:
    """A wanted 0-based rank: ``prob`` approximates rank / n, ``rank(n)`` gives it exactly."""

    name: str
    prob: float
    rank: Callable[[Column], Column]


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    if not keys:
        return left.crossJoin(F.broadcast(right))  # right has exactly one row
    renamed = right.select(*[F.col(k).alias(f"_k_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"_k_{k}"])
        cond = c if cond is None else cond & c
    return left.join(renamed, cond, "inner").drop(*[f"_k_{k}" for k in keys])


def bracket_probs(ranks: Sequence[Rank], accuracy: int = ACCURACY) -> list[float]:
    """Sketch probabilities just below and above each wanted rank."""
    margin = 3.0 / accuracy
    probs = []
    for r in ranks:
        probs += [max(0.0, r.prob - margin), min(1.0, r.prob + margin)]
    return probs


def bracket_sketch(value: Column, ranks: Sequence[Rank], accuracy: int = ACCURACY) -> list[Column]:
    """The two aggregate columns (``n``, ``_pa``) of the first pass; callers that aggregate
    the same groups anyway can add them to their own aggregation and pass the result
    to ``order_statistics`` as ``sketch``."""
    x = value.cast("double")
    x = F.when(~F.isnan(x), x)
    return [F.count(x).alias("n"), F.percentile_approx(x, bracket_probs(ranks, accuracy), accuracy).alias("_pa")]


def order_statistics(
    df: DataFrame,
    keys: Sequence[str],
    value: Column | str,
    ranks: Sequence[Rank],
    accuracy: int = ACCURACY,
    sketch: DataFrame | None = None,
) -> DataFrame:
    """Values at the wanted ranks of ``value`` (NULLs ignored), one row per group.

    Returns ``keys``, ``n`` and one double column per wanted rank.  Groups
    without any non-NULL value are absent.  ``sketch`` may supply the first
    pass (``keys``, ``n``, ``_pa`` as built by ``bracket_sketch``).
    """
    keys = list(keys)
    val = F.col(value) if isinstance(value, str) else value
    x = df.select(*keys, val.cast("double").alias("_x")).where(F.col("_x").isNotNull() & ~F.isnan("_x"))
    if sketch is None:
        sketch = x.groupBy(*keys).agg(*bracket_sketch(F.col("_x"), ranks, accuracy))
    stats = sketch.select(*keys, "n", "_pa").where(F.col("n") > 0)
    cols = [*keys, "n"]
    for i, r in enumerate(ranks):
        stats = stats.withColumn(f"_k_{r.name}", r.rank(F.col("n")).cast("long"))
        stats = stats.withColumn(f"_lo_{r.name}", F.col("_pa")[2 * i]).withColumn(f"_hi_{r.name}", F.col("_pa")[2 * i + 1])
        cols += [f"_k_{r.name}", f"_lo_{r.name}", f"_hi_{r.name}"]
    stats = stored(stats.select(*cols), "order_statistics")

    # Pass 2: prove each bracket holds its rank; widen the ones that do not.
    joined = null_safe_join(x, stats, keys)
    counts = []
    for r in ranks:
        counts += [
            F.count_if(F.col("_x") < F.col(f"_lo_{r.name}")).alias(f"_below_{r.name}"),
            F.count_if(F.col("_x") <= F.col(f"_hi_{r.name}")).alias(f"_upto_{r.name}"),
        ]
    checked = joined.groupBy(*cols).agg(*counts)
    bounds = [*keys, "n"]
    for r in ranks:
        k, below, upto = F.col(f"_k_{r.name}"), F.col(f"_below_{r.name}"), F.col(f"_upto_{r.name}")
        lo_ok = below <= k
        checked = (
            checked.withColumn(f"_lo_{r.name}", F.when(lo_ok, F.col(f"_lo_{r.name}")).otherwise(F.lit(-_INF)))
            .withColumn(f"_hi_{r.name}", F.when(k < upto, F.col(f"_hi_{r.name}")).otherwise(F.lit(_INF)))
            .withColumn(f"_base_{r.name}", F.when(lo_ok, below).otherwise(F.lit(0)).cast("long"))
        )
        bounds += [f"_k_{r.name}", f"_lo_{r.name}", f"_hi_{r.name}", f"_base_{r.name}"]
    checked = stored(checked.select(*bounds), "order_statistics")

    # Pass 3: find the part of each bracket that holds the rank, then rank its values alone.
    values = bracketed_values(x, checked, keys, ranks)
    parts = values.groupBy(*keys, "_rank", "_k", "_base", "_part").agg(F.sum("_count").alias("_rows"))
    parts = parts.withColumn("_end", F.col("_base") + F.sum("_rows").over(_running([*keys, "_rank"], "_part")))
    holding = parts.where((F.col("_end") > F.col("_k")) & (F.col("_end") - F.col("_rows") <= F.col("_k")))
    holding = holding.select(*keys, "_rank", "_part", (F.col("_end") - F.col("_rows")).alias("_start"))
    close = null_safe_join(values, holding, [*keys, "_rank", "_part"])
    hit = (
        close.withColumn("_upto", F.col("_start") + F.sum("_count").over(_running([*keys, "_rank"], "_x")))
        .where((F.col("_upto") > F.col("_k")) & (F.col("_upto") - F.col("_count") <= F.col("_k")))
        .groupBy(*keys)
        .agg(*[F.max(F.when(F.col("_rank") == r.name, F.col("_x"))).alias(r.name) for r in ranks])
    )
    return null_safe_join(checked.select(*keys, "n"), hit, keys)


def _running(by: Sequence[str], order: str) -> WindowSpec:
    return Window.partitionBy(*by).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)


def bracketed_values(x: DataFrame, brackets: DataFrame, keys: Sequence[str], ranks: Sequence[Rank]) -> DataFrame:
    """The distinct values inside each rank's bracket with their counts, from one pass over ``x``.

    Counts are combined before the shuffle, so a value shared by most rows of a group is one row here.
    """
    def part(low: Column, high: Column) -> Column:
        # A bracket without ends, or of one value, is one part.
        share = F.try_divide(F.col("_x") - low, high - low)
        return F.when((low > -_INF) & (high < _INF), F.floor(share * PARTS).cast("int"))

    inside = [
        F.when(F.col("_x").between(F.col(f"_lo_{r.name}"), F.col(f"_hi_{r.name}")),
               F.struct(F.lit(r.name).alias("_rank"), F.col(f"_k_{r.name}").alias("_k"), F.col(f"_base_{r.name}").alias("_base"),
                        F.coalesce(part(F.col(f"_lo_{r.name}"), F.col(f"_hi_{r.name}")), F.lit(0)).alias("_part")))
        for r in ranks
    ]
    found = null_safe_join(x, brackets, keys).select(*keys, "_x", F.explode(F.array_compact(F.array(*inside))).alias("_in"))
    return found.select(*keys, "_x", "_in.*").groupBy(*keys, "_rank", "_k", "_base", "_part", "_x").agg(F.count(F.lit(1)).alias("_count"))


MEDIAN_RANKS = [
    Rank("_m_lo", 0.5, lambda n: F.floor((n - 1) / 2)),
    Rank("_m_hi", 0.5, lambda n: F.ceil((n - 1) / 2)),
]


def exact_median(
    df: DataFrame, keys: Sequence[str], value: Column | str, name: str = "median", sketch: DataFrame | None = None
) -> DataFrame:
    """Exact median per group (mean of the two middle values for an even count)."""
    out = order_statistics(df, keys, value, MEDIAN_RANKS, sketch=sketch)
    return out.select(*keys, "n", ((F.col("_m_lo") + F.col("_m_hi")) / 2).alias(name))


def column_medians(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Exact medians of several columns at once, as one row (``<col>`` = median or NULL).

    The columns are unpivoted into (column, value) pairs so one bracketed
    order-statistics job serves all of them.
    """
    pairs = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("_col"), F.col(c).cast("double").alias("_v"))
                                          for c in cols])).alias("_p")).select("_p.*")
    med = exact_median(pairs, ["_col"], "_v")
    one_row = med.groupBy().agg(*[F.max(F.when(F.col("_col") == c, F.col("median"))).alias(c) for c in cols])
    return one_row


def percentile_ranks(probs: dict[str, float]) -> list[Rank]:
    """The two ranks around each probability's position."""
    ranks = []
    for name, p in probs.items():
        ranks.append(Rank(f"_{name}_lo", p, lambda n, p=p: F.floor(F.lit(p) * (n - 1))))
        ranks.append(Rank(f"_{name}_hi", p, lambda n, p=p: F.ceil(F.lit(p) * (n - 1))))
    return ranks


def interpolated_percentiles(
    df: DataFrame, keys: Sequence[str], value: Column | str, probs: dict[str, float], sketch: DataFrame | None = None
) -> DataFrame:
    """Percentiles by linear interpolation between order statistics at position p*(n-1).

    ``sketch`` may supply the first pass, as for ``order_statistics`` with ``percentile_ranks(probs)``.
    """
    out = order_statistics(df, keys, value, percentile_ranks(probs), sketch=sketch)
    cols = [*keys, "n"]
    for name, p in probs.items():
        pos = F.lit(p) * (F.col("n") - 1)
        frac = pos - F.floor(pos)
        lo, hi = F.col(f"_{name}_lo"), F.col(f"_{name}_hi")
        cols.append((lo + frac * (hi - lo)).alias(name))
    return out.select(*cols)


def index_quartiles(df: DataFrame, keys: Sequence[str], value: Column | str) -> DataFrame:
    """Quartiles picked by index from the ascending values: q1 = v[n // 4], q3 = v[3n // 4];
    the minimum and maximum when n < 4."""
    ranks = [
        Rank("q1", 0.25, lambda n: F.when(n < 4, F.lit(0)).otherwise(F.floor(n / 4))),
        Rank("q3", 0.75, lambda n: F.when(n < 4, n - 1).otherwise(F.floor(n * 3 / 4))),
    ]
    return order_statistics(df, keys, value, ranks)
