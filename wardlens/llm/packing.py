"""Best-fit packing of tokenised documents into fixed-length training sequences.

The plan is made from the histogram of piece lengths, not from the pieces: best fit, longest first,
over counts.  Its size follows the number of different lengths.  Each piece then takes the planned
place of its rank among the pieces of its length.
"""

from __future__ import annotations

import json
import os
import re
import uuid
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.llm.common import in_slices, numbered, stored

# Words whose ids a worker remembers at most.
CACHE_SIZE = 600_000


class _Ids:
    """Token ids of texts, as little-endian 32-bit words.

    Texts in plain Latin script are cut by the tokenizer's own pattern and their words are encoded
    once; all others go to the tokenizer as they are.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        # A task has one core; the tokenizer's own threads would wait for work at its cost.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        settings = json.loads(tokenizer_json)
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        splits = [x["pattern"]["Regex"] for x in settings["pre_tokenizer"]["pretokenizers"] if x["type"] == "Split"]
        # The classes of letters and digits, as far as plain texts have them.
        self.words = re.compile(splits[0].replace(r"\p{L}", "a-zß-öø-ÿ").replace(r"\p{N}", "0-9"))
        self.odd = re.compile(r"[^\t\n\r\x20-\x7EÀ-ÿ]|<\|")
        vocabulary = settings["model"]["vocab"]
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith(settings["model"]["end_of_word_suffix"])]] = True
        self.known: dict[str, bytes] = {}

    def _learn(self, words: list[str]) -> None:
        """Encode ``words`` together; their ids are parted where a token ends a word."""
        ids = np.array(self.tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, dtype="<u4")
        ends = ((np.flatnonzero(self.ends_word[ids]) + 1) * 4).tolist()
        raw = ids.tobytes()
        self.known.update(zip(words, (raw[start:end] for start, end in zip([0, *ends], ends)), strict=True))

    def of(self, texts: list[str]) -> Iterator[bytes]:
        cut = [None if self.odd.search(text) else self.words.findall(text.lower()) for text in texts]
        if len(self.known) > CACHE_SIZE:
            self.known.clear()
        new = set().union(*filter(None, cut)) - self.known.keys()
        if new:
            self._learn(list(new))
        for text, words in zip(texts, cut):
            if words is None:
                yield np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()
            else:
                yield b"".join(map(self.known.__getitem__, words))


_worker: dict[str, _Ids] = {}


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int,
                 id_column: str = "doc_id", text_column: str = "text", keep_ids: bool = False) -> DataFrame:
    """Every document's token ids with ``end_id`` at the end, in pieces of at most ``capacity`` tokens.

    Returns id, ``piece`` (from 0), ``start``, ``length``, ``ids_crc32`` (of the ids as unsigned
    little-endian 32-bit words) and, with ``keep_ids``, those ``ids``.  Only documents longer than
    ``capacity`` are cut.  Null and empty texts are the end token alone.  The tokenizer must drop
    white space and lower-case its input; its file is read here once and sent to the workers.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        content = file.read()
    shared, run = docs.sparkSession.sparkContext.broadcast(content), uuid.uuid4().hex
    end, width = np.array([end_id], dtype="<u4").tobytes(), 4 * capacity

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if run not in _worker:
            _worker.clear()
            _worker[run] = _Ids(shared.value)
        for batch in in_slices(batches, "_text"):
            rows: list[tuple] = []
            for row, ids in enumerate(_worker[run].of([text or "" for text in batch["_text"].to_pylist()])):
                ids += end
                rows += [(row, at // width, at // 4, len(part := ids[at:at + width]) // 4, zlib.crc32(part), part if keep_ids else None)
                         for at in range(0, len(ids), width)]
            source, *columns = zip(*rows) if rows else [()] * 6
            yield pa.RecordBatch.from_arrays(
                [batch["_id"].take(pa.array(source, pa.int64())), pa.array(columns[0], pa.int32()), *[pa.array(c, pa.int64()) for c in columns[1:4]],
                 *([pa.array(columns[4], pa.binary())] if keep_ids else [])],
                ["_id", "piece", "start", "length", "ids_crc32", *(["ids"] if keep_ids else [])])

    rows = docs.select(F.col(id_column).alias("_id"), F.col(text_column).alias("_text"))
    kind = rows.schema["_id"].dataType.simpleString()
    schema = f"_id {kind}, piece int, start long, length long, ids_crc32 long" + (", ids binary" if keep_ids else "")
    return rows.mapInArrow(pieces, schema).withColumnRenamed("_id", id_column)


def plan_slots(histogram: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best fit, longest first, over a histogram of lengths.

    Each row ``(length, first_rank, count, per_sequence, first_sequence, offset)`` places ``count``
    pieces of that length, from that rank on: ``per_sequence`` in each sequence, beginning at ``offset``.
    """
    open_at: dict[int, list[tuple[int, int]]] = {}  # free tokens -> runs (first sequence, number) of alike sequences
    free_sizes: list[int] = []
    plan, sequences = [], 0

    def put(free: int, first: int, n: int) -> None:
        if free and n:
            if free not in open_at:
                open_at[free] = []
                insort(free_sizes, free)
            open_at[free].append((first, n))

    for length in sorted(histogram, reverse=True):
        left, rank = histogram[length], 0
        while left:
            at = bisect_left(free_sizes, length)
            if at < len(free_sizes):
                free = free_sizes[at]
                first, n = open_at[free].pop()
                if not open_at[free]:
                    del open_at[free], free_sizes[at]
            else:
                free, first, n = capacity, sequences, -(-left // (capacity // length))
                sequences += n
            each = min(free // length, left)
            used = min(n, left // each)
            plan.append((length, rank, used * each, each, first, capacity - free))
            put(free - each * length, first, used)
            put(free, first + used, n - used)
            rank, left = rank + used * each, left - used * each
    return plan


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` (a stored table with a ``length`` column) with ``sequence_id`` and ``offset``.

    Lengths are from 1 to ``capacity``.  Places in a sequence are gapless from 0 and no sequence holds
    more than ``capacity`` tokens.  Only the histogram, at most ``capacity`` rows, reaches the driver.
    """
    histogram = {row.length: row.n for row in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    plan = pieces.sparkSession.createDataFrame(
        plan_slots(histogram, capacity), "length long, _first long, _count long, _each long, _sequence long, _offset long")
    ranked = numbered(pieces, ["length"], "_rank")
    turn = F.col("_rank") - F.col("_first")
    return (
        ranked.join(F.broadcast(plan), "length").where((turn >= 0) & (turn < F.col("_count")))
        .select(*pieces.columns, (F.col("_sequence") + F.floor(turn / F.col("_each"))).alias("sequence_id"),
                (F.col("_offset") + turn % F.col("_each") * F.col("length")).alias("offset"))
    )


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = 1, **columns) -> DataFrame:
    """The pieces of all documents with their places in training sequences (see ``token_pieces``, ``pack``)."""
    return pack(stored(token_pieces(docs, tokenizer_path, capacity, end_id, **columns), "packing"), capacity)


def sequences(packed: DataFrame) -> DataFrame:
    """The token ids of each sequence, from pieces packed with ``keep_ids``; at most a sequence's tokens meet in a group."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.aggregate("parts", F.lit(b""), lambda a, p: F.concat(a, p["ids"])).alias("ids"))
