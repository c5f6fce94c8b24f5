"""Document quality by hierarchical empirical Bayes over sites.

A document classifier gives evidence from the text.  For each site, and each part of a site below it,
the share of bad documents is estimated over all documents and shrunk towards the level above, the
more so the fewer documents there are and the less sites differ.  A document's verdict combines its own evidence with the prior
of its part of the site.

The classifier adds up log-likelihood ratios of text features (words, word beginnings, and the shape
of words where it prevails).  One half of the labelled documents tells which features count, the other
half how much their sum is worth.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.llm.common import broadcast_if_small, stored

# Labelled documents used for training at most: those with the smallest hashed ids.
MAX_LABELLED = 20_000
# Features count only in so many labelled documents, from this log-likelihood ratio on, and if the shares differ by so many standard errors.
LEAST_DOCUMENTS, LEAST_RATIO, LEAST_SIGMAS = 5, 3.0, 5.0
# The level above counts as so many documents in the prior of a site or a part of one, at least and where sites don't differ.
LEAST_STRENGTH, FULL_STRENGTH = 10.0, 1e9

_EDGES = ".,;:!?\"'()[]{}*#$%&|<>-_/\\"
_BEGINNINGS = (4, 5, 6)
_LETTER, _UPPER = re.compile(r"[^\W\d_]+"), re.compile(r"[A-ZÀ-ÖØ-Þ]{2,}")


def _shape(word: str) -> str:
    """Letters as x (X for capitals), other characters as they are, repeats once."""
    return re.sub(r"(.)\1+", r"\1", _LETTER.sub("x", _UPPER.sub("\x01", word)).replace("\x01", "X"))[:4]


def text_features(text: str | None) -> list[set[str]]:
    """Features of a whole text by kind: words, word beginnings by length, and what makes up a good part of it."""
    words = (text or "").split()
    counts = Counter(words)
    plain = {w.lower().strip(_EDGES) for w in counts}
    traits: set[str] = set()
    if words:
        shapes: Counter = Counter()
        for word, n in counts.items():
            core = word.rstrip(".,")
            if not core.isalpha() or core.isupper():
                shapes[_shape(word)] += n
        traits = {f"{shape} {share}" for shape, n in shapes.items() for share in (5, 20) if 100 * n >= share * len(words)}
        repeated = 100 * (1 - len(counts) / len(words))
        traits |= {f"repeated {share}" for share in (50, 70, 80, 90) if repeated >= share and len(words) >= 20}
        if 10 * sum(map(eq, words, words[1:])) >= len(words):
            traits.add("same word again")
    return [plain, *[{w[:n] for w in plain if len(w) > n} for n in _BEGINNINGS], traits]


def features_score(features: list[set[str]], ratios: list[dict[str, float]]) -> float:
    """Sum of the three strongest ratios among a text's features; further ones mostly repeat them."""
    return float(sum(sorted((known[f] for own, known in zip(features, ratios) for f in own & known.keys()), reverse=True)[:3]))


def _learn_ratios(labelled: DataFrame) -> list[dict[str, float]]:
    """Log-likelihood ratios, by kind, of the features that tell ``_bad`` documents from others.

    Features are counted by a grouped sum.  Those that tell reach the driver; each occurs in ``LEAST_DOCUMENTS`` of the
    bounded sample at least, which bounds them too.
    """
    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: list[Counter] = [Counter(), Counter()]
            for text, bad in zip(*(batch[c].to_pylist() for c in ("_text", "_bad"))):
                seen[bad].update((kind, f) for kind, own in enumerate(text_features(text)) for f in own)
            keys = list(seen[0].keys() | seen[1].keys())
            yield pa.RecordBatch.from_arrays(
                [pa.array([k[0] for k in keys], pa.int32()), pa.array([k[1] for k in keys], pa.string()),
                 *[pa.array([x[k] for k in keys], pa.int64()) for x in seen]], ["kind", "feature", "good", "bad"])

    sizes = {row["_bad"]: float(row["count"]) for row in labelled.groupBy("_bad").count().collect()}
    if len(sizes) < 2:
        return []
    counts = labelled.mapInArrow(features, "kind int, feature string, good long, bad long").groupBy("kind", "feature").agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"))
    in_good, in_bad = F.col("good") / sizes[False], F.col("bad") / sizes[True]
    share = (F.col("good") + F.col("bad")) / (sizes[False] + sizes[True])
    error = F.sqrt(F.greatest(share * (1 - share), F.lit(1e-12)) * (1 / sizes[False] + 1 / sizes[True]))
    ratio = F.log((F.col("bad") + 0.5) / (sizes[True] + 1)) - F.log((F.col("good") + 0.5) / (sizes[False] + 1))
    telling = counts.select("kind", "feature", (F.col("good") + F.col("bad")).alias("n"), ratio.alias("ratio"), ((in_bad - in_good) / error).alias("sigmas")).where(
        (F.col("n") >= LEAST_DOCUMENTS) & (F.col("ratio") >= LEAST_RATIO) & (F.col("sigmas") >= LEAST_SIGMAS))
    ratios: list[dict[str, float]] = [{} for _ in range(len(_BEGINNINGS) + 2)]
    for row in telling.collect():
        ratios[row.kind][row.feature] = row.ratio
    return ratios


def _calibrate(scores: np.ndarray, bad: np.ndarray) -> tuple[float, float]:
    """Intercept and slope of the log-odds of ``bad`` given a score (logistic regression by Newton steps)."""
    x = np.column_stack([np.ones(len(scores)), scores])
    weights = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        # A weak pull to zero keeps the slope finite where scores divide the classes perfectly.
        gradient = x.T @ (bad - p) - 0.1 * weights
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2), gradient)
        weights += np.clip(step, -2, 2)
    return float(weights[0]), max(float(weights[1]), 0.0)


def train(labelled: DataFrame) -> tuple[float, float, list[dict[str, float]]]:
    """Intercept and slope of a document's log-likelihood ratio, and the feature ratios it sums.

    ``labelled(_id, _text, _bad)`` is a stored sample of at most ``MAX_LABELLED`` documents.
    """
    half = F.pmod(F.xxhash64("_id", F.lit("half")), F.lit(2))
    ratios = _learn_ratios(labelled.where(half == 0).select("_text", "_bad"))

    @F.pandas_udf("double")
    def scores(texts):
        return texts.map(lambda text: features_score(text_features(text), ratios), na_action=None).astype(float)

    rest = labelled.where(half == 1).select(scores("_text").alias("score"), "_bad").toPandas()
    bad = rest["_bad"].to_numpy(dtype=float)
    if not any(ratios) or not 0 < bad.sum() < len(bad):
        return 0.0, 0.0, []
    intercept, slope = _calibrate(rest["score"].to_numpy(), bad)
    return intercept - math.log(bad.sum() / (len(bad) - bad.sum())), slope, ratios


def _evidence(models: list[tuple[float, float, list[dict[str, float]]]]):
    """Log-likelihood ratios of texts under each model; a text without words speaks for neither side."""
    def run(texts):
        import pandas as pd

        features = map(text_features, texts)
        return pd.Series([[base + slope * features_score(own, ratios) if any(own) else 0.0 for base, slope, ratios in models] for own in features])
    return run


def _strength(flag: int) -> Column:
    """Documents that the level above counts as: variance of documents within sites over that between sites.

    An aggregate over sites with documents ``_n``, sum ``_s`` and sum of squares ``_q`` of their evidence, and
    ``_n_above`` and ``_s_above`` of the level above.
    """
    n, s, q = F.col("_n"), F.col(f"_s{flag}"), F.col(f"_q{flag}")
    total, groups = F.sum(n), F.sum(n / F.col("_n_above"))
    within = F.try_divide(F.sum(q - s * s / n), total - F.count(F.lit(1)))
    apart = F.sum(n * (s / n - F.col(f"_s{flag}_above") / F.col("_n_above")) ** 2)
    between = F.try_divide(apart - (F.count(F.lit(1)) - groups) * within, total - F.sum(n * n / F.col("_n_above")))
    return F.when(between > 0, F.least(F.greatest(within / between, F.lit(LEAST_STRENGTH)), F.lit(FULL_STRENGTH))).otherwise(F.lit(FULL_STRENGTH))


def site_quality(docs: DataFrame, labels: DataFrame, bad: Sequence[str], id_column: str = "doc_id", text_column: str = "text",
                 site: Sequence[str] = ("source", "lang")) -> DataFrame:
    """Per document: id, site columns, ``probability_bad``, ``kept`` (below one half) and ``text_hash``.

    ``labels`` has the id and a boolean column for every name in ``bad``; a document is bad if any holds.
    ``site`` names the host column and then those below it.  Null labels are left out, repeated labels
    and rows count as they occur, null sites are sites of their own, and null and empty texts have no
    features, so that their site alone speaks.  Without labelled documents all are kept.
    """
    chosen = labels.dropna(subset=[id_column, *bad]).select(F.col(id_column).alias("_labelled"), *[F.col(c).alias(f"_bad_{c}") for c in bad]).orderBy(
        F.xxhash64("_labelled"), "_labelled").limit(MAX_LABELLED)
    chosen = stored(chosen, "site_quality")
    sample = stored(
        docs.select(F.col(id_column).alias("_id"), F.col(text_column).alias("_text"))
        .join(broadcast_if_small(chosen, 64), F.col("_id") == F.col("_labelled")), "site_quality")
    models = [train(sample.select("_id", "_text", F.col(f"_bad_{c}").alias("_bad"))) for c in bad]
    shares = sample.agg(*[F.avg(F.col(f"_bad_{c}").cast("double")) for c in bad]).first()
    priors = [math.log(max(p or 0.0, 1e-6) / (1 - min(p or 0.0, 0.999))) for p in shares]
    score = F.pandas_udf(_evidence(models), "array<double>")

    def chance(log_odds):
        return 1 / (1 + F.exp(-log_odds))

    names = [f"_site{i}" for i in range(len(site))]
    sites = {n: F.coalesce(F.col(c).cast("string"), F.lit("\x00")) for c, n in zip(site, names)}
    rows = stored(docs.select(id_column, *site, F.xxhash64(text_column).alias("text_hash"), *[c.alias(n) for n, c in sites.items()],
                              score(F.col(text_column)).alias("_evidence")), "site_quality")
    own = [chance(F.col("_evidence")[i] + prior) for i, prior in enumerate(priors)]
    rated = rows.withColumn("_own", F.array(*own))
    flags = range(len(bad))
    sums = [F.sum("_n").alias("_n"), *[F.sum(f"_{x}{i}").alias(f"_{x}{i}") for i in flags for x in "sq"]]
    counted = stored(rated.withColumn("_n", F.lit(1)).withColumns({f"_s{i}": F.col("_own")[i] for i in flags} | {f"_q{i}": F.col("_own")[i] ** 2 for i in flags})
                     .groupBy(*names).agg(*sums), "site_quality")
    level = counted.agg(*sums).withColumns({f"_p{i}": F.col(f"_s{i}") / F.col("_n") for i in flags})
    for depth in range(1, len(names) + 1):
        above = level.select(*names[:depth - 1], F.col("_n").alias("_n_above"), *[F.col(f"_{x}{i}").alias(f"_{x}{i}_above") for i in flags for x in "sp"])
        at = counted.groupBy(*names[:depth]).agg(*sums)
        at = stored(at.join(above, names[:depth - 1]) if depth > 1 else at.crossJoin(F.broadcast(above)), "site_quality")
        strengths = at.agg(*[_strength(i).alias(f"_m{i}") for i in flags])
        level = at.crossJoin(F.broadcast(strengths)).select(*names[:depth], "_n", *[f"_{x}{i}" for i in flags for x in "sq"], *[
            ((F.col(f"_s{i}") + F.col(f"_m{i}") * F.col(f"_p{i}_above")) / (F.col("_n") + F.col(f"_m{i}"))).alias(f"_p{i}") for i in flags])
    level = level.select(*names, *[f"_p{i}" for i in flags])
    level = stored(level, "site_quality")
    good = F.lit(1.0)
    for i in range(len(bad)):
        p = F.greatest(F.least(F.col(f"_p{i}"), F.lit(0.999)), F.lit(1e-6))
        good = good * (1 - chance(F.col("_evidence")[i] + F.log(p / (1 - p))))
    joined = rows.join(broadcast_if_small(level, 128), names)
    return joined.withColumn("probability_bad", 1 - good).select(
        id_column, *site, "probability_bad", (F.col("probability_bad") < 0.5).alias("kept"), "text_hash")


def keep_good_documents(docs: DataFrame, labels: DataFrame, bad: Sequence[str], id_column: str = "doc_id", text_column: str = "text",
                        site: Sequence[str] = ("source", "lang")) -> DataFrame:
    """``docs`` without those that ``site_quality`` rejects, columns as they are."""
    verdicts = stored(site_quality(docs, labels, bad, id_column, text_column, site), "site_quality")
    rejected = verdicts.where("not kept").select(F.col(id_column).alias("_bad_id"), *[F.col(c).alias(f"_bad_{c}") for c in site], "text_hash").distinct()
    same = F.col(id_column).eqNullSafe(F.col("_bad_id")) & (F.xxhash64(docs[text_column]) == F.col("text_hash"))
    for c in site:
        same = same & docs[c].eqNullSafe(F.col(f"_bad_{c}"))
    return docs.join(broadcast_if_small(rejected, 128), same, "left_anti")
