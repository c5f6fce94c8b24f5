"""Phrases whose words come together more often than their parts suggest.

Candidates grow by one word at a time from phrases that are frequent themselves, since no phrase is more
frequent than a part of it.  All candidates are put into double-array tries that every task gets; numpy
moves the states of all text positions through a trie at once, word by word, and counts the accepting
states.  Spark sums the counts of all tasks.  Whatever goes to every task is cut into parts of bounded
size first, each counted by a pass of its own.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlens.llm.common import broadcast_if_small, numbered, stored

# Words in a dictionary, and phrases in a trie, that a task gets at once.
PART_ROWS = 500_000
# Text positions handled at once.
BLOCK = 1 << 20
# Distinct words that a task counts before it passes them on.
TASK_WORDS = 400_000

# Signs that end a piece become one byte that no text has; the tab is a space between words.
BREAK = b"\xff"
SIGNS = bytes.maketrans(b".,;:!?\n\v\f\r\t", BREAK * 10 + b" ")


def words_and_breaks(text: bytes | None) -> list[bytes]:
    """Lower-cased (A-Z) words of a text with ``BREAK`` between its pieces."""
    return (text or b"").lower().translate(SIGNS).replace(BREAK, b" \xff ").split()


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows(counts: dict[str, Counter]) -> Iterator[pa.RecordBatch]:
        for lang, seen in counts.items():
            seen.pop(BREAK, None)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(seen), pa.string()), pa.array(seen.keys(), pa.binary()).cast(pa.string()), pa.array(seen.values(), pa.int64())],
                ["lang", "word", "n"])

    counts: dict[str, Counter] = {}
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
            counts.setdefault(lang, Counter()).update(words_and_breaks(text.as_py()))
            if sum(map(len, counts.values())) > TASK_WORDS:
                yield from rows(counts)
                counts = {}
    yield from rows(counts)


def parts_of(table: DataFrame) -> list[DataFrame]:
    """``table`` in as few parts as keep each near ``PART_ROWS`` rows."""
    n = -(-table.count() // PART_ROWS) or 1
    return [table.where(F.pmod(F.xxhash64(*table.columns), F.lit(n)) == part) if n > 1 else table for part in range(n)]


def encode_words(texts: DataFrame, words: DataFrame) -> DataFrame:
    """Each text as the codes of its words (binary of 32-bit numbers), 0 for breaks and words not in ``words``."""
    parts = parts_of(words)
    coded = texts.withColumn("codes", F.lit(None).cast("binary"))
    for turn, part in enumerate(parts, 1):
        table: dict[str, dict[bytes, int]] = {}
        for row in part.collect():
            table.setdefault(row.lang, {})[row.word.encode()] = row.code
        shared, last = texts.sparkSession.sparkContext.broadcast(table), turn == len(parts)

        def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                out = []
                for lang, text, before in zip(batch["lang"].to_pylist(), batch["text"], batch["codes"]):
                    known = shared.value.get(lang, {})
                    found = np.array([known.get(word, 0) for word in words_and_breaks(text.as_py())] + [0], dtype=np.int32)
                    out.append((found if before.as_py() is None else found + np.frombuffer(before.as_py(), dtype=np.int32)).tobytes())
                codes = pa.array(out, pa.binary())
                yield pa.RecordBatch.from_arrays([codes], ["codes"]) if last else batch.set_column(2, "codes", codes)

        coded = stored(coded.mapInArrow(encode, "codes binary" if last else "lang string, text binary, codes binary"), "phrases")
    return coded


class Trie:
    """Double-array trie over phrases of word codes (rows of ``phrases``, filled up with 0).

    A word is two steps, the quotient and the rest of its code, so that no state has many followers.
    ``check[base[state] + step]`` is ``state`` where that step exists, and its place is the next state.
    """

    def __init__(self, phrases: np.ndarray):
        self.phrases = phrases
        self.width = int(np.sqrt(phrases.max(initial=0))) + 1
        parent = np.zeros(len(phrases), dtype=np.int64)
        nodes, edges = 1, []
        for word in phrases.T:
            for step in (word // self.width, word % self.width):
                here = np.flatnonzero(word)
                keys, node = np.unique(parent[here] * self.width + step[here], return_inverse=True)
                edges.append((keys // self.width, keys % self.width, nodes + np.arange(len(keys))))
                parent[here] = nodes + node
                nodes += len(keys)
        above, step, below = map(np.concatenate, zip(*edges))
        base = self._place(above, step, nodes)
        place = np.zeros(nodes, dtype=np.int64)
        place[below] = base[above] + step
        size = int(max(base.max(), place.max())) + self.width + 1
        self.check = np.full(size, -1, dtype=np.int32)
        self.check[place[below]] = place[above]
        self.base = np.zeros(size, dtype=np.int32)
        self.base[place] = base
        self.accepting = place[parent]

    def _place(self, above: np.ndarray, step: np.ndarray, nodes: int) -> np.ndarray:
        """A base for every node such that no two steps share a place and none takes the root's, 0."""
        order = np.lexsort((step, above))
        above, step = above[order], step[order]
        parents, start, fan = np.unique(above, return_index=True, return_counts=True)
        base = np.zeros(nodes, dtype=np.int64)
        taken = np.zeros(2 * len(above) + 4 * self.width, dtype=bool)
        taken[0] = True
        tries, low = np.arange(64)[:, None], 1
        for at in np.argsort(-fan, kind="stable")[:int((fan > 1).sum())]:
            steps = step[start[at]:start[at] + fan[at]]
            while True:
                if low + 64 + self.width >= len(taken):
                    taken = np.concatenate([taken, np.zeros(len(taken), dtype=bool)])
                free = ~taken[low + tries + steps].any(axis=1)
                if free.any():
                    break
                low += 64
            base[parents[at]] = low + free.argmax()
            taken[base[parents[at]] + steps] = True
        single = np.flatnonzero(fan == 1)
        free = np.flatnonzero(~np.concatenate([taken, np.zeros(len(single), dtype=bool)]))[:len(single)]
        base[parents[single]] = free - step[start[single]]
        return base

    def states(self, codes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For phrases of one word, of two and so on: the positions where the trie has one, and its states."""
        codes = np.concatenate([codes, np.zeros(self.phrases.shape[1], dtype=codes.dtype)])
        codes[codes >= self.width ** 2] = 0
        at = np.flatnonzero(codes)
        state = np.zeros(len(at), dtype=np.int32)
        for depth in range(self.phrases.shape[1]):
            for step in (np.floor_divide, np.remainder):
                following = self.base[state] + step(codes[at + depth], self.width)
                known = self.check[following] == state
                at, state = at[known], following[known]
            yield at, state


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """The word codes of many texts at once, cut at breaks into arrays of about ``BLOCK``."""
    for batch in batches:
        codes = np.frombuffer(b"".join(batch["codes"].to_pylist()), dtype=np.int32)
        ends = np.flatnonzero(codes == 0) + 1
        yield from np.split(codes, np.unique(ends[np.searchsorted(ends, np.arange(BLOCK, len(codes), BLOCK))]))


def _phrase_rows(phrases: np.ndarray, counts: np.ndarray, max_words: int) -> pa.RecordBatch:
    filled = np.zeros((len(phrases), max_words + max_words % 2), dtype=np.int64)
    filled[:, :phrases.shape[1]] = phrases
    keys = filled[:, ::2] << 32 | filled[:, 1::2]
    return pa.RecordBatch.from_arrays([*map(pa.array, keys.T), pa.array(counts, pa.int64())], [*key_columns(max_words), "n"])


def key_columns(max_words: int) -> list[str]:
    """Columns that hold two words each, as fewer bytes are shuffled that way."""
    return [f"key{i}" for i in range((max_words + 1) // 2)]


def word_columns(max_words: int) -> list[str]:
    return [f"word{i}" for i in range(max_words)]


def _pairs(max_words: int):
    """How often each two words stand side by side."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for codes in _blocks(batches):
            at = np.flatnonzero((codes[:-1] > 0) & (codes[1:] > 0))
            keys, counts = np.unique(codes[at].astype(np.int64) << 32 | codes[at + 1], return_counts=True)
            yield _phrase_rows(np.stack([keys >> 32, keys & 0xFFFFFFFF], axis=1), counts, max_words)
    return rows


def _longer(shared, whole: bool, max_words: int):
    """How often each phrase of the trie is followed by each word; with a ``whole`` trie, only where it has the end of that phrase too."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = shared.value
        length = trie.phrases.shape[1]
        number = np.zeros(len(trie.check), dtype=np.int64)
        number[trie.accepting] = np.arange(len(trie.phrases))
        for codes in _blocks(batches):
            *_, (at, state) = trie.states(codes)
            follows = np.zeros(len(codes) + 1, dtype=bool)
            follows[at] = True
            good = follows[at + 1] if whole else codes[at + length] > 0
            keys, counts = np.unique(number[state[good]] << 32 | codes[at[good] + length], return_counts=True)
            yield _phrase_rows(np.column_stack([trie.phrases[keys >> 32], keys & 0xFFFFFFFF]), counts, max_words)
    return rows


def _accepted(shared, max_words: int):
    """How often each phrase of the trie occurs in a task's texts."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = shared.value
        totals = np.zeros(len(trie.check), dtype=np.int64)
        for codes in _blocks(batches):
            for _, state in trie.states(codes):
                totals += np.bincount(state, minlength=len(totals))
        counts = totals[trie.accepting]
        yield _phrase_rows(trie.phrases[counts > 0], counts[counts > 0], max_words)
    return rows


def frequent_phrases(coded: DataFrame, min_count: int, max_words: int) -> DataFrame:
    """Phrases of 2 to ``max_words`` words that occur ``min_count`` times in texts from ``encode_words``.

    Returns their codes in ``word0``, ``word1`` ..., 0 after the last, and their number ``n``.
    """
    spark, columns, keys = coded.sparkSession, word_columns(max_words), key_columns(max_words)
    schema = ", ".join(f"{c} long" for c in keys) + ", n long"

    def summed(counts: DataFrame) -> DataFrame:
        frequent = counts.groupBy(*keys).agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)
        halves = [half for key in keys for half in (F.shiftright(key, 32), F.col(key).bitwiseAND(0xFFFFFFFF))]
        return stored(frequent.select(*[half.cast("int").alias(c) for half, c in zip(halves, columns)], "n"), "phrases")

    def counted(phrases: DataFrame, length: int, task) -> DataFrame:
        """Sums over all texts and all tries that ``phrases`` need."""
        parts = parts_of(phrases.select(*columns[:length]))
        tries = (Trie(np.column_stack([c.to_numpy() for c in part.toArrow().columns])) for part in parts)
        return summed(reduce(DataFrame.unionAll, [coded.mapInArrow(task(spark.sparkContext.broadcast(t), len(parts) == 1), schema) for t in tries]))

    candidates = [summed(coded.mapInArrow(_pairs(max_words), schema))]
    for length in range(2, max_words):
        candidates.append(counted(candidates[-1], length, lambda trie, whole: _longer(trie, whole, max_words)))
    return counted(reduce(DataFrame.unionAll, candidates), max_words, lambda trie, _: _accepted(trie, max_words))


def top_phrases(docs: DataFrame, text_column: str = "text", lang_column: str = "lang", min_count: int = 30, max_words: int = 4,
                top: int = 2000, contained_percent: int = 80, unknown: str = "und") -> DataFrame:
    """The ``top`` phrases of each language whose words attract each other most.

    Words are lower-cased (A-Z) and parted by spaces and tabs; phrases of 2 to ``max_words`` words don't reach
    over any of ``.,;:!?`` or a line end.  A phrase seen ``a`` times, cut into parts seen ``l`` and ``r`` times, scores
    ``2000000 * a / (l + r)``, rounded down, at its worst cut, the first of equal ones.  Phrases inside a longer one
    that occurs at least ``contained_percent`` % as often are left out.  Returns ``lang``, ``rank`` (from 1), ``phrase``,
    ``a``, ``l``, ``r``, ``n`` (words of the language) and ``score``.  Ties are ordered by ``a``, then by phrase.

    Null and empty texts have no words, a null language is ``unknown``, repeated rows each count, other columns
    don't matter.  Texts are read whole, however long.  There are no rows where no phrase is seen ``min_count`` times.
    """
    texts = docs.select(F.coalesce(F.col(lang_column).cast("string"), F.lit(unknown)).alias("lang"), F.col(text_column).cast("binary").alias("text"))
    words = stored(texts.mapInArrow(_word_counts, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n")), "phrases")
    sizes = words.groupBy("lang").agg(F.sum("n").alias("n"))
    frequent = numbered(words.where(F.col("n") >= min_count).withColumn("_all", F.lit(0)), ["_all"], "code").drop("_all")
    frequent = stored(frequent.withColumn("code", (F.col("code") + 1).cast("int")), "phrases")
    found = frequent_phrases(encode_words(texts, frequent.select("lang", "word", "code")), min_count, max_words)

    spelled = found
    for i, column in enumerate(word_columns(max_words)):
        names = frequent.select(F.col("code").alias(column), F.col("word").alias(f"_{column}"), *([F.col("lang")] if i == 0 else []))
        spelled = spelled.join(broadcast_if_small(names, F.octet_length(f"_{column}") + 32), column, "left")
    parts = F.array_compact(F.array(*[f"_{c}" for c in word_columns(max_words)]))
    phrases = stored(spelled.select("lang", parts.alias("words"), F.array_join(parts, " ").alias("phrase"), F.col("n").alias("a")), "phrases")

    known = stored(phrases.select("lang", "phrase", "a").unionAll(frequent.select("lang", "word", "n")), "phrases")
    side = broadcast_if_small(known, F.octet_length("phrase") + 32)
    cut = F.explode(F.sequence(F.lit(1), F.size("words") - 1))
    cuts = phrases.select("*", cut.alias("k")).select(
        "lang", "phrase", "a", "k", F.array_join(F.slice("words", F.lit(1), F.col("k")), " ").alias("_left"),
        F.array_join(F.slice("words", F.col("k") + 1, F.size("words")), " ").alias("_right"))
    exact = "cast(cast(a as decimal(20,0)) * 2000000 div (cast(l as decimal(20,0)) + r) as long)"
    scored = (
        cuts.join(side.select("lang", F.col("phrase").alias("_left"), F.col("a").alias("l")), ["lang", "_left"])
        .join(side.select("lang", F.col("phrase").alias("_right"), F.col("a").alias("r")), ["lang", "_right"])
        .withColumn("score", F.expr(exact)).groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("_cut"))
    )
    inner = F.explode(F.flatten(F.transform(F.sequence(F.lit(2), F.size("words") - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.size("words") - size + 1), lambda start: F.array_join(F.slice("words", start, size), " ")))))
    longer = (
        phrases.where(F.size("words") > 2).select("lang", inner.alias("phrase"), F.col("a").alias("_longer"))
        .groupBy("lang", "phrase").agg(F.max("_longer").alias("_longer"))
    )
    contained = F.col("_longer").cast("decimal(20,0)") * 100 >= F.col("a").cast("decimal(20,0)") * contained_percent
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (
        scored.join(longer, ["lang", "phrase"], "left").where(~F.coalesce(contained, F.lit(False)))
        .select("lang", "phrase", "a", "_cut.l", "_cut.r", "_cut.score").withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
        .join(F.broadcast(sizes), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
    )
