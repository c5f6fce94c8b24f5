"""Removal of text that many documents share, by short runs of lines.

Texts are cut into lines, and lines into sentences.  From every line on, and up to every line, the
shortest run of lines with a few words is looked up.  A run depends on nothing outside it, so each line
of a repeated passage lies in a run that is inside the passage wherever that stands.  Runs that occur
more than once are compared byte by byte; the document with the smallest id keeps them and all others
lose them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.llm.common import broadcast_if_small, in_slices, stored

# Shorter passages are left alone, however often they occur.
LEAST_WORDS = 20
# Words of a run at least.  Every line of a passage of twice as many words is in a run inside it.
RUN_WORDS = 6


def split_lines(text: str | None) -> list[str]:
    """Lines and sentences with what divides them, empty lines included, so that joining them gives the text again."""
    text = text or ""
    if "\x00" in text:
        return re.split(r"(?<=\n)(?!\n)|(?<=\. )(?!\n)", text)
    return text.replace("\n", "\n\x00").replace(". ", ". \x00").replace("\x00\n", "\n").split("\x00")


def runs(lines: list[str]) -> dict[tuple[int, int], str]:
    """Text of the shortest runs of ``RUN_WORDS`` words that begin or end with each line, by first line and the one after the last.

    White space at the end doesn't count, as it belongs to what follows.
    """
    words = [len(line.split()) for line in lines]
    found = {}
    total = end = 0
    for start, own in enumerate(words):
        while total < RUN_WORDS and end < len(words):
            total += words[end]
            end += 1
        if total < RUN_WORDS:
            break
        found[start, end] = lines[start].rstrip() if end == start + 1 else "".join(lines[start:end]).rstrip()
        total -= own
    total = start = 0
    for end, own in enumerate(words, 1):
        total += own
        while total - words[start] >= RUN_WORDS:
            total -= words[start]
            start += 1
        if total >= RUN_WORDS and (start, end) not in found:
            found[start, end] = "".join(lines[start:end]).rstrip()
    return found


def _digest(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode("utf-8", "surrogatepass")) - (1 << 63)


def _run_rows(with_text: bool):
    """Rows of the distinct runs of each text, with their own text if asked for."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, "_text"):
            source, hashes, texts = [], [], []
            for row, text in enumerate(batch["_text"].to_pylist()):
                found = set(runs(split_lines(text)).values())
                source += [row] * len(found)
                hashes += map(_digest, found)
                if with_text:
                    texts += found
            columns = {"_id": batch["_id"].take(pa.array(source, pa.int64())), "_hash": pa.array(hashes, pa.int64())}
            yield pa.RecordBatch.from_pydict(columns | ({"_run": pa.array(texts, pa.string())} if with_text else {}))
    return rows


def cut(text: str, lost: set[int], least_words: int) -> str:
    """``text`` without the runs whose hashes are in ``lost``, where they make up passages of ``least_words`` words."""
    lines = split_lines(text)
    gone = [False] * len(lines)
    for (start, end), run in runs(lines).items():
        if _digest(run) in lost:
            gone[start:end] = [True] * (end - start)
    left = []
    for lose, run in groupby(zip(gone, lines), key=lambda x: x[0]):
        passage = "".join(line for _, line in run)
        if not lose or len(passage.split()) < least_words:
            left.append(passage)
    return "".join(left)


def remove_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", least_words: int = LEAST_WORDS) -> DataFrame:
    """``docs`` without the passages of their texts that a document with a smaller id has too.

    Adds ``removed_words`` (long).  Rows that share the smallest id all keep the passage; rows with a
    null id lose it to any other.  A text that is wholly repeated becomes empty, and null texts stay
    null.  Repeated passages of fewer than ``least_words`` words are left alone.
    """
    docs = docs.drop("removed_words")
    source = docs.select(F.col(id_column).alias("_id"), F.col(text_column).alias("_text"))
    key = f"_id {source.schema['_id'].dataType.simpleString()}, _hash long"
    seen = stored(source.mapInArrow(_run_rows(False), key), "repeated_lines")
    repeated = stored(seen.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first")).where("_n > 1").drop("_n"), "repeated_lines")
    # Equal hashes of different texts are told apart here: such runs stay.
    texts = source.mapInArrow(_run_rows(True), f"{key}, _run string").join(broadcast_if_small(repeated.select("_hash"), 64), "_hash")
    same = texts.groupBy("_hash", "_run").agg(F.lit(1)).groupBy("_hash").agg(F.count(F.lit(1)).alias("_texts")).where("_texts = 1")
    known = stored(repeated.join(same.select("_hash"), "_hash"), "repeated_lines")
    lost = stored(
        seen.join(broadcast_if_small(known, 64), "_hash").where(~F.col("_id").eqNullSafe(F.col("_first")))
        .groupBy(F.col("_id").alias("_lost_id")).agg(F.collect_set("_hash").alias("_lost")), "repeated_lines")

    size = F.size("_lost") * 8 + 64
    marked = docs.join(broadcast_if_small(lost, size), F.col(id_column).eqNullSafe(F.col("_lost_id")), "left")

    @F.pandas_udf("text string, removed_words long")
    def kept(column, lost_runs):
        import pandas as pd

        out = []
        for text, gone in zip(column, lost_runs):
            if text is None or gone is None:
                out.append((text, 0))
                continue
            new = cut(text, set(gone), least_words)
            out.append((new, len(text.split()) - len(new.split()) if len(new) < len(text) else 0))
        return pd.DataFrame(out, columns=["text", "removed_words"])

    # Not deterministic for Spark, or a filter on the new text would cut all texts a second time.
    result = marked.withColumn("_kept", kept.asNondeterministic()(F.col(text_column), F.col("_lost")))
    return result.select(*[F.col("_kept.text").alias(c) if c == text_column else docs[c] for c in docs.columns], "_kept.removed_words")
