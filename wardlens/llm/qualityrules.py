"""Quality rules: fixed limits on repetition and length, then robust multivariate outliers.

Each document is a vector of transformed text statistics.  For each language and source the minimum
covariance determinant gives a centre and a covariance that junk can't pull away.  Both are drawn towards
those of the language, and these towards all documents, the more so the fewer documents there are.
Documents too far from the centre by Mahalanobis distance are rejected.  Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.llm.common import let, stored

_SPACE = r"[\x20\x09-\x0D]+"
_SYMBOLS = r"[#*$%&|<>]+"
_REPEAT_WINDOW = 8

# Transformed statistics with their least standard deviation.  Lengths vary in any set of texts, so theirs only keeps the
# covariance regular.  Most texts have no symbols and no repeats at all, which gives no spread to estimate: theirs says how
# much of them a text may have where the others have none.
VECTOR = {"log_words": 0.01, "word_length": 0.01, "symbols": 0.05, "duplicate_lines": 0.12, "repeated_words": 0.15}
# Medians of chi-square variables with one to five degrees of freedom, and what five exceed once in 10,000.
MEDIAN_DISTANCES, FARTHEST = (0.455, 1.386, 2.366, 3.357, 4.351), 25.74
SUBSET, CONCENTRATION_STEPS = 0.75, 3
# A group of so many texts counts as much as the level above it.  Above all texts stand these standard deviations, wide enough for any text.
EVEN_SIZE = 50
WIDEST = {"log_words": 2.0, "word_length": 3.0, "symbols": 0.5, "duplicate_lines": 0.5, "repeated_words": 0.7}


def _repeated_words(words: Column) -> Column:
    """Words within windows of eight that occur twice or more, the first occurrence included."""
    def covered(hashes: Column) -> Column:
        ordered = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = let(ordered, lambda o: F.filter(o, lambda x, k: (F.get(o, k - 1)["h"] == x["h"]) | (F.get(o, k + 1)["h"] == x["h"])
                                                | F.lit(False)))
        starts = F.array_sort(F.transform(twice, lambda x: x["i"]))
        return let(starts, lambda s: F.aggregate(
            F.transform(s, lambda i, k: F.least(F.lit(_REPEAT_WINDOW), F.coalesce(F.get(s, k + 1) - i, F.lit(_REPEAT_WINDOW)))),
            F.lit(0), lambda total, x: total + x))

    def windows(hashed: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(hashed) - _REPEAT_WINDOW + 1), lambda i: F.xxhash64(F.slice(hashed, i, _REPEAT_WINDOW)))

    several = let(let(F.transform(words, lambda w: F.xxhash64(w)), windows),
                  lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0))
    return F.when(F.size(words) > _REPEAT_WINDOW, several).otherwise(0)


def text_statistics(text: Column) -> Column:
    """Struct of the text statistics (all long); a null text has the statistics of an empty one."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return let(F.array_remove(F.split(text, _SPACE), ""), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.char_length(F.array_join(words, "")).cast("long").alias("word_chars"),
        (F.octet_length(text) - F.octet_length(F.regexp_replace(text, _SYMBOLS, ""))).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        _repeated_words(words).cast("long").alias("n_repeat_words")))


def _vector() -> list[Column]:
    words = F.greatest(F.col("n_words"), F.lit(1))
    return [F.log(words), F.col("word_chars") / words, F.sqrt(F.col("n_symbols") / F.greatest(F.col("word_chars"), F.lit(1))),
            F.sqrt(F.col("n_dup_lines") / words), F.sqrt(F.col("n_repeat_words") / words)]


def _at(i: int, j: int) -> int:
    """Place of row i, column j in a lower triangle stored row by row."""
    return i * (i + 1) // 2 + j


def _substitute(right: list[Column], factor: Column) -> list[Column]:
    """Solution of ``L z = right`` by forward substitution, with the lower triangle L in ``factor``."""
    solved: list[Column] = []
    for i, value in enumerate(right):
        solved.append((value - sum((factor[_at(i, j)] * solved[j] for j in range(i)), F.lit(0.0))) / factor[_at(i, i)])
    return solved


def _distance(x: list[str]) -> Column:
    """Squared Mahalanobis distance from ``_mean``, given the Cholesky factor ``_l`` of the covariance."""
    return sum((z ** 2 for z in _substitute([F.col(c) - F.col("_mean")[i] for i, c in enumerate(x)], F.col("_l"))), F.lit(0.0))


def _cholesky(covariance: Column, n: int) -> Column:
    """Lower Cholesky factor of a covariance matrix; both are lower triangles stored row by row."""
    def with_row(i: int):
        def put(above: Column) -> Column:
            row = F.array(*_substitute([covariance[_at(i, j)] for j in range(i)], above))
            return let(row, lambda r: F.concat(above, r, F.array(F.sqrt(F.greatest(
                covariance[_at(i, i)] - sum((r[j] ** 2 for j in range(i)), F.lit(0.0)), F.lit(1e-12))))))
        return put

    factor = F.array(F.sqrt(covariance[0]))
    for i in range(1, n):
        factor = let(factor, with_row(i))
    return factor


def _regular(covariance: Column, spread: dict[str, float]) -> Column:
    """Cholesky factor of a covariance matrix after the variances below the least ones are raised to them."""
    least, n = list(spread.values()), len(spread)
    return let(F.array(*[F.greatest(covariance[_at(i, i)], F.lit(least[i] ** 2)) if i == j else covariance[_at(i, j)]
                         for i in range(n) for j in range(i + 1)]), lambda c: _cholesky(c, n))


def minimum_covariance_determinant(rows: DataFrame, group: str, spread: dict[str, float]) -> DataFrame:
    """``(group, _n, _mean, _covariance)``: rows, robust centre and covariance (a lower triangle) of each group.

    ``rows`` is a stored table with a double column for every name in ``spread``, whose values are the
    least standard deviations: smaller ones are raised to them while estimating.  From two starts, the medians with absolute
    deviations and the plain moments, concentration steps re-estimate on the three quarters of rows nearest to the centre;
    the start that ends with the smaller determinant wins.  All steps are grouped sums and quantile sketches, and what they
    give is stored, so that Spark knows its size and doesn't shuffle the rows by group to join it.
    """
    x = list(spread)
    n = len(x)
    moments = [F.array(*[F.avg(c) for c in x]).alias("_mean"),
               F.array(*[F.coalesce(F.covar_pop(a, b), F.lit(0.0)) for i, a in enumerate(x) for b in x[:i + 1]]).alias("_covariance")]

    def fitted(moved: DataFrame) -> DataFrame:
        """The stored models of a round, with factor and determinant."""
        factor = stored(moved.select(group, "_start", "_mean", "_covariance", _regular(F.col("_covariance"), spread).alias("_l")), "quality_rules")
        return factor.withColumn("_log_det", sum((F.log(F.col("_l")[_at(i, i)]) for i in range(n)), F.lit(0.0)))

    middle = stored(rows.groupBy(group).agg(F.count(F.lit(1)).alias("_n"), F.array(*[F.percentile_approx(c, 0.5) for c in x]).alias("_mean")), "quality_rules")
    deviations = [F.percentile_approx(F.abs(F.col(c) - F.col("_mean")[i]), 0.5) for i, c in enumerate(x)]
    robust = rows.join(middle, group).groupBy(group).agg(F.first("_mean").alias("_mean"), F.array(*[
        (1.4826 * deviations[i]) ** 2 if i == j else F.lit(0.0)
        for i in range(n) for j in range(i + 1)]).alias("_covariance"))
    model = fitted(robust.withColumn("_start", F.lit(0)).unionByName(rows.groupBy(group).agg(*moments).withColumn("_start", F.lit(1))))
    for _ in range(CONCENTRATION_STEPS):
        far = rows.join(model.drop("_covariance"), group).select(group, "_start", *x, _distance(x).alias("_far"))
        near = stored(far.groupBy(group, "_start").agg(F.percentile_approx("_far", SUBSET).alias("_cut")), "quality_rules")
        model = fitted(far.join(near, [group, "_start"]).where("_far <= _cut").groupBy(group, "_start").agg(*moments))
    best = stored(model.groupBy(group).agg(F.min_by(F.struct("_mean", "_covariance", "_l"), F.struct("_log_det", "_start")).alias("_best")).select(group, "_best.*"),
                  "quality_rules")
    # The nearest rows misstate the spread; the median distance of all rows tells by how much.  Statistics without a spread of their own add nothing to it.
    spreading = sum((F.when(F.col("_covariance")[_at(i, i)] > spread[c] ** 2, 1).otherwise(0) for i, c in enumerate(x)), F.lit(0))
    expected = F.get(F.array(*map(F.lit, MEDIAN_DISTANCES)), spreading - 1)
    middle_distance = rows.join(best.select(group, "_mean", "_l"), group).groupBy(group).agg(F.percentile_approx(_distance(x), 0.5).alias("_middle"))
    scaled = best.join(middle_distance, group).withColumn("_scale", F.coalesce(F.col("_middle") / expected, F.lit(1.0)))
    return stored(scaled.join(middle.select(group, "_n"), group).select(
        group, "_n", "_mean", F.transform("_covariance", lambda v: v * F.col("_scale")).alias("_covariance")), "quality_rules")


def _drawn(own: str, above: str, n: int) -> Column:
    """Centre and covariance of a group and the level above it as one mixture, weighted by the group's size."""
    mine, theirs = F.col(own), F.col(above)
    share = (mine["_n"] / EVEN_SIZE) ** 2
    weight = share / (1 + share)

    def mixed(w: Column) -> Column:
        apart = [mine["_mean"][i] - theirs["_mean"][i] for i in range(n)]
        return F.struct(
            F.array(*[theirs["_mean"][i] + w * apart[i] for i in range(n)]).alias("_mean"),
            F.array(*[w * mine["_covariance"][_at(i, j)] + (1 - w) * theirs["_covariance"][_at(i, j)] + w * (1 - w) * apart[i] * apart[j]
                      for i in range(n) for j in range(i + 1)]).alias("_covariance"))
    return let(weight, mixed)


def quality_verdicts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", groups: tuple[str, ...] = ("lang", "source")) -> DataFrame:
    """One row per document: id, text statistics, ``base_failed``, ``distance`` and ``kept``.

    ``base_failed``: fewer than 20 words, or over 30 % of them in repeated windows; ``distance`` is null then.
    All others are measured against their language and source.  Small groups follow their language and all
    documents more than themselves, without a limit where that begins; a handful of documents in all
    is held against very wide deviations.  Null groups are groups of their own.
    """
    n = len(VECTOR)
    keys = [F.col(c).alias(f"_group{i}") for i, c in enumerate(groups)]
    names = [f"_group{i}" for i in range(len(groups))]
    measured = docs.select(F.col(id_column).alias("_id"), *keys, text_statistics(F.col(text_column)).alias("_s")).select("_id", *names, "_s.*")
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    # From all documents down to the finest group.
    levels = [F.to_json(F.array(*[F.coalesce(F.col(g).cast("string"), F.lit("\x00")) for g in names[:depth]])) if depth else F.lit("[]")
              for depth in range(len(groups) + 1)]
    pools = [f"_level{i}" for i in range(len(levels))]
    rows = stored(measured.select("*", failed.alias("base_failed"), *[v.cast("double").alias(c) for c, v in zip(VECTOR, _vector())],
                                  *[level.alias(pool) for pool, level in zip(pools, levels)]), "quality_rules")
    passed = rows.where("not base_failed")
    # Copies count once: many of one text would leave no spread for the others.
    sample = stored(passed.select(*pools, *VECTOR).distinct().select(F.explode(F.array(*pools)).alias("_pool"), *VECTOR).distinct(), "quality_rules")
    found = minimum_covariance_determinant(sample, "_pool", VECTOR)
    wide = F.array(*[F.lit(list(WIDEST.values())[i] ** 2 if i == j else 0.0) for i in range(n) for j in range(i + 1)])
    model = passed.select(*pools).distinct()
    for depth, pool in enumerate(pools):
        model = model.join(found.select(F.col("_pool").alias(pool), F.struct("_n", "_mean", "_covariance").alias("_own")), pool)
        above = F.col("_above") if depth else F.struct(F.col("_own._mean").alias("_mean"), wide.alias("_covariance"))
        model = model.withColumn("_above", above).withColumn("_above", _drawn("_own", "_above", n)).drop("_own")
    model = stored(model.select(pools[-1], F.col("_above._mean").alias("_mean"), _regular(F.col("_above._covariance"), VECTOR).alias("_l")), "quality_rules")
    judged = rows.join(model, pools[-1], "left").withColumn("distance", F.when(~F.col("base_failed"), _distance(list(VECTOR))))
    return judged.select(
        F.col("_id").alias(id_column), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= FARTHEST)).alias("kept"), "distance")
