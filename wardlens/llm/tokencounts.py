"""Token counts of documents by a map-side two-tier lookup.

Pre-tokens that are frequent in the corpus have their lengths in a compact table that every task
gets; the others are encoded once and kept in a cache of the worker.  No pre-token is shuffled: the
table comes from summaries of bounded size that each task makes of its own rows.
"""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Pre-tokens in the table, those a task reports, and those a worker remembers at most.
TABLE_SIZE, TASK_SUMMARY, CACHE_SIZE = 65_536, 16_384, 500_000


def pre_tokens(text: str) -> list[str] | None:
    """The text cut before spaces and line feeds, or None where only the whole text can be encoded.

    Each part but the first and those that begin with a line feed follows one space.
    """
    if "  " in text or " \n" in text or "\x00" in text or "▁" in text or text[:1] in (" ", "\n") or text[-1:] == " ":
        return None
    return text.replace("\n", " \n").split(" ")


def _processor(model: bytes):
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_proto=model)


def can_be_cut(processor) -> bool:
    """Whether no piece of the vocabulary reaches over a space or a line feed."""
    pieces = (processor.id_to_piece(i) for i in range(processor.get_piece_size()))
    return not any("▁" in p.lstrip("▁") or "\n" in p for p in pieces)


def _length(processor, part: str) -> int:
    # The encoder puts a space before what it is given; before a line feed it is a token of its own.
    return len(processor.encode(part)) - (part[:1] == "\n")


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen: Counter = Counter()
    for batch in batches:
        for text in batch["_text"].to_pylist():
            seen.update(pre_tokens(text or "") or ())
        if len(seen) > CACHE_SIZE:
            seen = Counter(dict(seen.most_common(CACHE_SIZE // 4)))
    top = seen.most_common(TASK_SUMMARY)
    yield pa.RecordBatch.from_arrays([pa.array([x[0] for x in top], pa.string()), pa.array([x[1] for x in top], pa.int64())], ["part", "n"])


class _Lengths(dict):
    """Lengths of pre-tokens: the shared table first, then what this worker has encoded."""

    def __init__(self, processor, table: dict[str, int]):
        super().__init__(table)
        self.processor, self.table = processor, table

    def __missing__(self, part: str) -> int:
        if len(self) > len(self.table) + CACHE_SIZE:
            self.clear()
            self.update(self.table)
        self[part] = n = _length(self.processor, part)
        return n


_worker: dict[str, _Lengths] = {}


def count_tokens(docs: DataFrame, model_path: str, text_column: str = "text", name: str = "n_tokens") -> DataFrame:
    """``docs`` with the number of tokens of every whole text in column ``name`` (long).

    Counts equal those of sentencepiece for the model at ``model_path`` without begin and end
    tokens.  Null and empty texts have 0.  The model file is read here once and sent to the workers.
    An existing column ``name`` is replaced.
    """
    spark = docs.sparkSession
    with open(model_path, "rb") as file:
        model = file.read()
    processor = _processor(model)
    table: dict[str, int] = {}
    whole = not can_be_cut(processor)
    if not whole:
        top = (
            docs.select(F.col(text_column).alias("_text")).mapInArrow(_summaries, "part string, n long")
            .groupBy("part").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "part").limit(TABLE_SIZE)
        )
        table = {row.part: _length(processor, row.part) for row in top.select("part").collect()}
    shared, run = spark.sparkContext.broadcast((model, table)), uuid.uuid4().hex

    @F.pandas_udf("long")
    def tokens(texts):
        import pandas as pd

        if run not in _worker:
            _worker.clear()
            own_model, own_table = shared.value
            _worker[run] = _Lengths(_processor(own_model), own_table)
        lengths = _worker[run]
        get = lengths.__getitem__
        out = []
        for text in texts:
            parts = None if whole or not text else pre_tokens(text)
            out.append(0 if not text else sum(map(get, parts)) if parts else len(lengths.processor.encode(text)))
        return pd.Series(out, dtype="int64")

    return docs.withColumn(name, tokens(F.col(text_column)))
