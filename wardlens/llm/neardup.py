"""Near-duplicate documents: MinHash signatures, banding, verified links and connected components.

A document is the set of its distinct word shingles.  Documents with equal sets form one class and
go on as one.  Each class has a signature of many universal-hash minima, cut into bands; classes
that share a band are candidates.  Candidates are tested first on their signatures, then on their
full sets, and only links that hold there count.

A band that very many classes share is never expanded into all its pairs.  First every class is
tested against a few hubs of its bands, which joins nearly all true copies into components.  Then
only the pairs that still lie in different components are tested, which can't lose a link: pairs
within one component have nothing to add.  A class takes part only if a sketch of its signature comes
near that of a class in another component, and large bands are compared block by block inside the
tasks, so that pairs never become rows unless they are links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.llm.common import broadcast_if_small, stored
from wardlens.llm.components import connected_components
from wardlens.llm.wordhash import mix, word_hashes

# 32 bands of 4 minima miss a pair of similarity 0.75 with probability 0.000005.
BANDS, BAND_ROWS = 32, 4
# A signature of 128 minima is below the wanted similarity by more than this with probability 0.00001.
SIGNATURE_SLACK = 0.17
# Two sketches of 128 bits differ in half of the share of unequal minima, plus this many with probability 0.00001.
SKETCH_SLACK = 18

_RANDOM = np.random.default_rng(19970601)
_FACTORS = _RANDOM.integers(1, 2**32, (BANDS * BAND_ROWS, 1), dtype=np.uint32) | np.uint32(1)
_OFFSETS = _RANDOM.integers(0, 2**32, (BANDS * BAND_ROWS, 1), dtype=np.uint32)
_PLACES = _RANDOM.integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)
_HUB_ORDERS = 4
# Most classes of a band that are compared in one piece.
_BLOCK = 256


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct ``words``-word shingles; a shorter text is one shingle."""
    h = word_hashes(text or "")
    if not len(h):
        return h
    n = min(words, len(h))
    total = np.full(len(h) - n + 1, n, dtype=np.uint64)
    for i in range(n):
        total += h[i:len(h) - n + 1 + i] * _PLACES[i]
    return np.unique(mix(total))


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each universal hash function over the shingles (uint32)."""
    x = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(_FACTORS), 2**32 - 1, dtype=np.uint32)
    for at in range(0, len(x), 1024):
        np.minimum(least, (_FACTORS * x[at:at + 1024] + _OFFSETS).min(axis=1), out=least)
    return least


def _features(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, high, low, bands, signatures, sketches = [], [], [], [], [], []
            for text in batch["_text"]:
                s = shingle_set(text.as_py(), words)
                counts.append(len(s))
                high.append(int(s.sum(dtype=np.uint64).view(np.int64)))
                low.append(int(mix(s ^ _PLACES[0]).sum(dtype=np.uint64).view(np.int64)))
                if len(s):
                    minima = signature(s)
                    rows = minima.reshape(BANDS, BAND_ROWS).astype(np.uint64)
                    keys = mix((rows * _PLACES[:BAND_ROWS]).sum(axis=1, dtype=np.uint64) + _PLACES[8:8 + BANDS])
                    bands.append(keys.view(np.int64))
                    signatures.append(minima.astype(np.uint16).tobytes())
                    bits = mix(minima.astype(np.uint64)) >> np.uint64(63)
                    sketches.append(np.packbits(bits.astype(np.uint8)).view(np.int64))
                else:
                    bands.append(None)
                    signatures.append(None)
                    sketches.append(None)
            yield pa.RecordBatch.from_arrays(
                [batch["_id"], batch["_text_hash"], pa.array(counts, pa.int64()), pa.array(high, pa.int64()), pa.array(low, pa.int64()),
                 pa.array(bands, pa.list_(pa.int64())), pa.array(signatures, pa.binary()),
                 pa.array(sketches, pa.list_(pa.int64()))],
                ["_id", "_text_hash", "n_shingles", "_high", "_low", "_bands", "_signature", "_sketch"])
    return run


def _similar_signatures(least: float):
    @F.pandas_udf("boolean")
    def run(a, b):
        import pandas as pd

        if not len(a):
            return pd.Series([], dtype=bool)
        x, y = (np.frombuffer(b"".join(s), dtype=np.uint16).reshape(len(s), -1) for s in (a, b))
        return pd.Series((x == y).mean(axis=1) >= least)
    return run


def _similar_texts(words: int, share: tuple[int, int]):
    part, whole = share

    @F.pandas_udf("boolean")
    def run(a, b):
        import pandas as pd

        out, last, own = [], None, None
        for x, y in zip(a, b):
            if x is not last:
                last, own = x, shingle_set(x, words)
            other = shingle_set(y, words)
            common = len(np.intersect1d(own, other, assume_unique=True))
            out.append(whole * common >= part * (len(own) + len(other) - common))
        return pd.Series(out, dtype=bool)
    return run


def _block_links(words: int, share: tuple[int, int]):
    """Links between the strays and the members of each block pair; rows come sorted by block pair, strays first."""
    part, whole = share

    def links(strays: list, members: list) -> Iterator[tuple[int, int]]:
        if not strays or not members:
            return
        sizes = np.array([len(m[2]) for m in members])
        joined = np.concatenate([m[2] for m in members])
        starts = np.concatenate(([0], np.cumsum(sizes)[:-1]))
        nodes, parts = (np.array([m[i] for m in members]) for i in (0, 1))
        for node, own_part, own in strays:
            at = np.minimum(np.searchsorted(own, joined), len(own) - 1)
            common = np.add.reduceat((own[at] == joined).astype(np.int64), starts)
            near = (whole * common >= part * (len(own) + sizes - common)) & (parts != own_part)
            for other in nodes[near]:
                yield min(node, int(other)), max(node, int(other))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, strays, members = None, [], []
        for batch in batches:
            found = []
            columns = [batch[c].to_pylist() for c in ("_band", "_key", "_i", "_j", "_member", "node", "_part", "_text")]
            for *block, member, node, own_part, text in zip(*columns):
                if block != now:
                    found += links(strays, members)
                    now, strays, members = block, [], []
                (members if member else strays).append((node, own_part, shingle_set(text, words)))
            yield _pairs(found)
        yield _pairs(list(links(strays, members)))
    return run


def _pairs(found: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([p[i] for p in found], pa.int64()) for i in range(2)], ["a", "b"])


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    words: int = 5, share: tuple[int, int] = (75, 100)) -> DataFrame:
    """One row per row of ``docs``: id, ``n_shingles``, ``component_id``, ``kept``, ``component`` and ``text_hash``.

    Documents are linked if their sets of distinct ``words``-word shingles have
    ``share[1] * intersection >= share[0] * union``; ``component_id`` is the smallest id reachable
    over links and ``kept`` marks the rows that carry it.  Words are divided by ASCII white space and
    A-Z count as a-z.  A text with fewer words is one shingle.  Null, empty and blank texts have no
    shingles, are linked with nothing, are their own component and have a null ``component``, which
    otherwise numbers the components.  Repeated rows are returned as often as they occur.  Null ids
    are allowed and are never chosen as ``component_id`` while another id is reachable.
    """
    least = share[0] / share[1] - SIGNATURE_SLACK
    docs = docs.select(F.col(id_column).alias("_id"), F.col(text_column).alias("_text"), F.xxhash64(text_column).alias("_text_hash"))
    features = stored(docs.mapInArrow(_features(words), f"_id {docs.schema['_id'].dataType.simpleString()}, _text_hash long, "
                                      "n_shingles long, _high long, _low long, _bands array<long>, _signature binary, _sketch array<long>"), "near_duplicates")
    same = ["_high", "_low", "n_shingles"]
    classes = stored(
        features.where("n_shingles > 0").groupBy(*same)
        .agg(F.min(F.struct(F.col("_id").isNull().alias("no_id"), "_id", "_text_hash")).alias("_row"),
             *[F.any_value(c).alias(c) for c in ("_bands", "_signature", "_sketch")])
        .select(*same, "_row._id", "_row._text_hash", "_bands", "_signature", "_sketch", F.monotonically_increasing_id().alias("node")),
        "near_duplicates")

    entries = classes.select("node", F.posexplode("_bands").alias("_band", "_key"))
    # Several orders of the nodes, so that the bands of a large group have several hubs.
    masks = F.element_at(F.array(*[F.lit(int(x)) for x in _PLACES[40:40 + _HUB_ORDERS] >> np.uint64(2)]), F.col("_band") % _HUB_ORDERS + 1)
    shared = (
        entries.groupBy("_band", "_key").agg(F.count(F.lit(1)).alias("_n"), F.min(F.col("node").bitwiseXOR(masks)).alias("_hub"))
        .where("_n > 1").select("_band", "_key", F.col("_hub").bitwiseXOR(masks).alias("_hub"))
    )
    entries = stored(entries.join(shared, ["_band", "_key"]), "near_duplicates")
    signatures = classes.select("node", "_signature", "n_shingles")
    wanted = classes.join(entries.select("node").distinct(), "node").select("node", "_id", "_text_hash")
    texts = stored(
        docs.join(wanted, docs["_id"].eqNullSafe(wanted["_id"]) & (docs["_text_hash"] == wanted["_text_hash"]))
        .select("node", "_text").dropDuplicates(["node"]), "near_duplicates")

    def promising(pairs: DataFrame) -> DataFrame:
        """Pairs that their sizes and signatures allow."""
        a, b = (signatures.select(*[F.col(c).alias(f"{c}_{x}") for c in signatures.columns]) for x in "ab")
        sized = pairs.join(a, pairs["a"] == a["node_a"]).join(b, pairs["b"] == b["node_b"]).where(
            F.least("n_shingles_a", "n_shingles_b") * share[1] >= F.greatest("n_shingles_a", "n_shingles_b") * share[0])
        return sized.where(_similar_signatures(least)("_signature_a", "_signature_b")).select("a", "b")

    to_hubs = entries.where("node <> _hub").select(F.least("node", "_hub").alias("a"), F.greatest("node", "_hub").alias("b")).distinct()
    a, b = (texts.select(F.col("node").alias(x), F.col("_text").alias(f"_text_{x}")) for x in "ab")
    links = stored(promising(to_hubs).join(b, "b").join(a, "a").where(_similar_texts(words, share)("_text_a", "_text_b"))
                   .select("a", "b"), "near_duplicates")
    first = connected_components(links)

    # Sets of similar size lie in the same size class or in neighbouring ones.
    size_class = F.floor(F.log(F.col("n_shingles")) / F.log(F.lit(share[1] / share[0])) + F.lit(1e-9))
    parts = classes.select("node", "n_shingles", "_sketch", size_class.alias("_size")).join(first, "node", "left").withColumn(
        "_part", F.coalesce("component", "node")).drop("component")
    placed = stored(entries.drop("_hub").join(parts, "node"), "near_duplicates")
    sizes = placed.groupBy("_band", "_key", "_part").agg(F.count(F.lit(1)).alias("_n"))
    mixed = (
        sizes.groupBy("_band", "_key").agg(F.count(F.lit(1)).alias("_parts"), F.max_by("_part", "_n").alias("_main"))
        .where("_parts > 1").select("_band", "_key", "_main")
    )
    mixed_entries = placed.join(mixed, ["_band", "_key"])
    strays = mixed_entries.where("_part <> _main").select(
        "_band", "_key", F.explode(F.sequence(F.col("_size") - 1, F.col("_size") + 1)).alias("_size"),
        *[F.col(c).alias(f"_stray{c}") for c in ("node", "_part", "n_shingles", "_sketch")]).alias("s")
    unequal = sum((F.bit_count(F.col("_sketch")[i].bitwiseXOR(F.col("_stray_sketch")[i])) for i in range(2)), F.lit(0))
    meets = (
        (F.col("e._band") == F.col("s._band")) & (F.col("e._key") == F.col("s._key")) & (F.col("e._size") == F.col("s._size"))
        & F.expr("_part <> _stray_part")
        & (F.least("n_shingles", "_strayn_shingles") * share[1] >= F.greatest("n_shingles", "_strayn_shingles") * share[0])
        & (unequal <= BANDS * BAND_ROWS * (1 - share[0] / share[1]) / 2 + SKETCH_SLACK))
    bucket = ["_band", "_key"]
    members = stored(mixed_entries.alias("e").join(strays, meets, "left_semi").select(*bucket, "node", "_part"), "near_duplicates")
    near_strays = stored(
        strays.join(mixed_entries.alias("e"), meets, "left_semi")
        .select(*bucket, F.col("_straynode").alias("node"), F.col("_stray_part").alias("_part")).distinct(), "near_duplicates")
    blocks = [x.groupBy(*bucket).agg(F.ceil(F.count(F.lit(1)) / _BLOCK).alias(n)) for x, n in ((near_strays, "_rows"), (members, "_columns"))]
    grid = blocks[0].join(blocks[1], bucket)

    def dealt(side: DataFrame, own: str, own_blocks: str, other: str, other_blocks: str, member: bool) -> DataFrame:
        """Each class in its own block, once for every block of the other side."""
        return side.join(grid, bucket).select(
            *bucket, F.pmod(F.xxhash64("node"), F.col(own_blocks)).alias(own),
            F.explode(F.sequence(F.lit(0).cast("long"), F.col(other_blocks) - 1)).alias(other), F.lit(member).alias("_member"), "node", "_part")

    place = [*bucket, "_i", "_j"]
    compared = (
        dealt(near_strays, "_i", "_rows", "_j", "_columns", False)
        .unionByName(dealt(members, "_j", "_columns", "_i", "_rows", True))
        .join(texts, "node").repartition(*place).sortWithinPartitions(*place, "_member")
    )
    more = compared.select(*place, "_member", "node", "_part", "_text").mapInArrow(_block_links(words, share), "a long, b long")
    component = connected_components(links.union(more))

    named = classes.join(component, "node", "left").select(*same, "_id", F.coalesce("component", "node").alias("component"))
    smallest = named.groupBy("component").agg(F.min("_id").alias("component_id"))
    membership = named.select(*same, "component").join(smallest, "component")
    return (
        features.select("_id", "_text_hash", *same).join(membership, same, "left")
        .select(F.col("_id").alias(id_column), "n_shingles",
                F.when(F.col("n_shingles") == 0, F.col("_id")).otherwise(F.col("component_id")).alias("component_id"), "component", "_text_hash")
        .select(id_column, "n_shingles", "component_id", F.col(id_column).eqNullSafe(F.col("component_id")).alias("kept"), "component",
                F.col("_text_hash").alias("text_hash"))
    )


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options) -> DataFrame:
    """``docs`` with one row of each group of near duplicates, the one with the smallest id.

    Rows without words stay.  Of repeated rows with that id one stays.  Columns stay as they are.
    """
    groups = near_duplicates(docs, id_column, text_column, **options).where("kept")
    chosen = groups.where("component is not null").groupBy("component").agg(F.min_by(F.struct(id_column, "text_hash"), "text_hash").alias("row"))
    keep = stored(
        chosen.select(F.col(f"row.{id_column}").alias("_keep"), F.col("row.text_hash").alias("_keep_hash"))
        .union(groups.where("component is null").select(id_column, "text_hash").distinct()), "near_duplicates")
    kept = docs.join(broadcast_if_small(keep, 64), docs[id_column].eqNullSafe(F.col("_keep")) & (F.xxhash64(docs[text_column]) == F.col("_keep_hash")), "left_semi")
    return kept.dropDuplicates([id_column, text_column])
