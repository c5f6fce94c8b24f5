"""Language of texts by rank-order profiles of letter sequences.

A profile lists the most frequent sequences of one to three letters, word ends included, in order of
frequency.  A text is given the language whose profile is least out of place: for each sequence of the
text's own profile, the difference of its ranks in both is summed, and a missing one counts as the most.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PROFILE_SIZE = 400
# Characters handled at once, which bounds a task's memory for texts of any length.
BLOCK = 1 << 20
WORD_END = 32


@cache
def _letters() -> np.ndarray:
    """For every code point: its lower-case letter, or ``WORD_END`` where it is no letter."""
    return np.array([ord(c.lower()[0]) if (c := chr(i)).isalpha() else WORD_END for i in range(0x110000)], dtype=np.int64)


def sequences(text: str) -> np.ndarray:
    """Every sequence of one to three letters in ``text`` as a number of 21 bits a letter.

    A word end may be the first or last sign of a sequence, but not one on its own.
    """
    codes = _letters()[np.frombuffer(f" {text} ".encode("utf-32-le", "surrogatepass"), dtype="<u4")]
    end = codes == WORD_END
    repeated = np.zeros(len(codes), dtype=bool)
    repeated[1:] = end[1:] & end[:-1]
    codes, end = codes[~repeated], end[~repeated]
    pairs = codes[:-1] << 21 | codes[1:]
    triples = (pairs[:-1] << 21 | codes[2:])[~end[1:-1]]
    return np.concatenate([codes[~end], pairs, triples])


def _counted(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums of ``counts`` for each distinct key."""
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], np.add.reduceat(counts, first)


def count_sequences(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct sequences of a text and how often each occurs; long texts are counted in blocks."""
    if len(text) <= BLOCK:
        return np.unique(sequences(text), return_counts=True)
    parts, start = [], 0
    while start < len(text):
        end = start + BLOCK
        # Cut where a word ends, or inside a word that fills half a block.
        cut = next((i for i in range(min(end, len(text)), max(end - BLOCK // 2, 0), -1) if i == len(text) or not text[i].isalpha()), end)
        parts.append(np.unique(sequences(text[start:cut]), return_counts=True))
        start = cut
    return _counted(*map(np.concatenate, zip(*parts)))


def _language_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sequences and their counts of each language, a block of texts at a time."""
    def rows(lang, texts):
        keys, counts = count_sequences("\n".join(texts))
        return pa.RecordBatch.from_arrays([pa.array([lang] * len(keys), pa.string()), pa.array(keys), pa.array(counts, pa.int64())], ["lang", "seq", "n"])

    waiting: dict[str, list[str]] = {}
    size: dict[str, int] = {}
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
            waiting.setdefault(lang, []).append(text.as_py())
            size[lang] = size.get(lang, 0) + len(waiting[lang][-1])
            if size[lang] > BLOCK:
                yield rows(lang, waiting.pop(lang))
                del size[lang]
    for lang, texts in waiting.items():
        yield rows(lang, texts)


def language_profiles(docs: DataFrame, text_column: str = "text", lang_column: str = "lang", size: int = PROFILE_SIZE) -> DataFrame:
    """The ``size`` most frequent sequences of each language: ``lang``, ``seq`` and ``place`` (from 0).

    Every text counts whole; rows without a text or a language don't count.  Equally frequent sequences
    are ordered by their letters.
    """
    known = docs.select(F.col(lang_column).cast("string").alias("lang"), F.col(text_column).alias("text")).dropna()
    counts = known.mapInArrow(_language_counts, "lang string, seq long, n long").groupBy("lang", "seq").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "seq")
    return counts.withColumn("place", F.row_number().over(order) - 1).where(F.col("place") < size).select("lang", "seq", "place")


class Profiles:
    """Profiles of some languages as one table: a row per sequence, a column per language."""

    def __init__(self, rows: list[tuple[str, int, int]], size: int = PROFILE_SIZE):
        self.size = size
        self.languages = sorted({lang for lang, _, _ in rows})
        self.known = np.unique(np.array([seq for _, seq, _ in rows], dtype=np.int64))
        # The last row stands for sequences that no profile has.
        self.places = np.full((len(self.known) + 1, len(self.languages)), size, dtype=np.int64)
        for lang, seq, place in rows:
            self.places[np.searchsorted(self.known, seq), self.languages.index(lang)] = place

    def nearest(self, text: str | None) -> tuple[str | None, float]:
        """The language least out of place, and 1 minus its share of the largest possible distance."""
        keys, counts = count_sequences(text or "")
        if not len(keys) or not self.languages:
            return None, 0.0
        top = keys[np.lexsort((keys, -counts))[:self.size]]
        at = np.minimum(np.searchsorted(self.known, top), len(self.known) - 1)
        at[self.known[at] != top] = len(self.known)
        own = np.arange(len(top))[:, None]
        places = self.places[at]
        apart = np.where(places < self.size, np.abs(places - own), self.size).sum(axis=0)
        best = int(apart.argmin())
        return self.languages[best], 1.0 - float(apart[best]) / (self.size * len(top))


def identify_languages(docs: DataFrame, profiles: DataFrame, text_column: str = "text", unknown: str = "und", size: int = PROFILE_SIZE) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1, the higher the closer), from the whole text alone.

    ``unknown`` with score 0 stands for null texts, texts without a letter and empty ``profiles``.  Of
    equally close languages the first by name counts.  Columns of the same names are replaced.  ``profiles``
    has at most ``size`` rows a language and goes to every worker.
    """
    rows = [tuple(row) for row in profiles.select("lang", "seq", "place").collect()]
    shared = docs.sparkSession.sparkContext.broadcast(Profiles(rows, size))

    @F.pandas_udf("lang string, score double")
    def nearest(texts):
        import pandas as pd

        found = [shared.value.nearest(text) for text in texts]
        return pd.DataFrame({"lang": [lang or unknown for lang, _ in found], "score": [score for _, score in found]})

    found = docs.drop("lang_pred", "score").withColumn("_found", nearest(F.col(text_column)))
    return found.withColumn("lang_pred", F.col("_found.lang")).withColumn("score", F.col("_found.score")).drop("_found")
