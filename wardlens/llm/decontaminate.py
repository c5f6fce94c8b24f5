"""Benchmark decontamination with a distributed positional inverted index.

The index holds a posting (document, position) for every corpus word that the benchmark also uses.
A benchmark passage is looked up from its rarest words: the postings of the two rarest words of a
window, shifted by their offsets, are intersected, and what is left is compared word by word.  Only
DataFrame functions are used.

Words are runs of letters and digits, where every character beyond ASCII counts as a letter and A-Z
count as a-z.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.llm.common import broadcast_if_small, let, stored

_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, _BETWEEN_WORDS), "")


def _lowered(word: Column) -> Column:
    """``word`` with A-Z in lower case and other letters as they are."""
    return F.when(F.octet_length(word) == F.char_length(word), F.lower(word)).otherwise(F.translate(word, _UPPER, _LOWER))


def positional_index(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Postings ``(_id, _text_hash, term, pos)`` of the given terms (hashes, column ``term``) in ``docs(_id, _text)``."""
    tokens = docs.select("_id", F.xxhash64("_text").alias("_text_hash"), F.posexplode(_words(F.col("_text"))).alias("pos", "_word"))
    return tokens.select("_id", "_text_hash", F.xxhash64(_lowered(F.col("_word"))).alias("term"), "pos").join(terms, "term")


def _anchors(items: DataFrame, counts: DataFrame, window: int) -> DataFrame:
    """For every window of every item its two rarest words: ``(item, term, at, other, other_at)``.

    Windows with a word that the corpus lacks are left out.
    """
    words = items.select("item", F.posexplode("words").alias("at", "_word")).select("item", "at", F.xxhash64("_word").alias("term"))
    rated = words.join(counts, "term", "left").groupBy("item").agg(F.array_sort(F.collect_list(F.struct("at", "term", "n"))).alias("_all"))
    size = F.least(F.lit(window), F.size("_all"))
    windows = rated.select("item", F.explode(F.transform(
        F.sequence(F.lit(1), F.size("_all") - size + 1), lambda i: F.slice("_all", i, size))).alias("_window"))
    by_count = F.array_sort(F.transform("_window", lambda w: F.struct(w["n"].alias("n"), w["at"].alias("at"), w["term"].alias("term"))))
    rarest = windows.where(~F.exists("_window", lambda w: w["n"].isNull())).select("item", by_count.alias("_rare"))
    first, second = F.col("_rare")[0], F.coalesce(F.get("_rare", F.lit(1)), F.col("_rare")[0])
    return rarest.select("item", first["term"].alias("term"), first["at"].alias("at"),
                         second["term"].alias("other"), second["at"].alias("other_at")).distinct()


def benchmark_matches(docs: DataFrame, items: DataFrame, window: int = 10, slop: int = 0, id_column: str = "doc_id",
                      text_column: str = "text", item_column: str = "item_id", item_text: str = "text") -> DataFrame:
    """``docs`` with each document's word count and the benchmark passages found in it.

    Adds ``n_words`` and ``matches``, an array of ``(item, kind,
    start, length)``.  A ``phrase`` is an exact occurrence of ``window`` consecutive words of an item, or of
    all words of a shorter item.  With ``slop`` above 0 there are ``proximity`` matches too: stretches of
    ``window + slop`` words that hold all words of a window in any order.  Null and empty texts have no
    words and no matches, and so have items without words.  Repeated rows are each returned; a repeated
    item counts once for each of its rows.
    """
    columns = [c for c in docs.columns if c not in ("n_words", "matches")]
    rows = docs.withColumns({"_id": F.col(id_column), "_text": F.col(text_column)})
    docs = rows.select("_id", "_text")
    items = stored(
        items.select(F.col(item_column).alias("_item_id"), F.transform(_words(F.col(item_text)), _lowered).alias("words"))
        .where(F.size("words") > 0).select(F.monotonically_increasing_id().alias("item"), "_item_id", "words"), "decontamination")
    terms = stored(items.select(F.explode("words").alias("_word")).select(F.xxhash64("_word").alias("term")).distinct(), "decontamination")
    index = stored(positional_index(docs, broadcast_if_small(terms, 64)), "decontamination")
    counts = index.groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    anchors = stored(_anchors(items, counts, window), "decontamination")

    document = ["_id", "_text_hash"]
    start = F.col("pos") - F.col("at")
    seen = (
        index.join(broadcast_if_small(anchors, 128), "term")
        .select(*document, "item", start.alias("start"), "other", (start + F.col("other_at")).alias("_other_pos"))
    )
    others = index.join(broadcast_if_small(anchors.select(F.col("other").alias("term")).distinct(), 64), "term").select(
        F.col("_id").alias("_other_id"), F.col("_text_hash").alias("_other_hash"), F.col("term").alias("_other_term"), "pos").distinct()
    apart = F.col("pos") == F.col("_other_pos")
    if slop:
        apart = F.abs(F.col("pos") - F.col("_other_pos")) <= window + slop
    met = seen.join(others, F.col("_id").eqNullSafe(F.col("_other_id")) & (F.col("_text_hash") == F.col("_other_hash"))
                    & (F.col("other") == F.col("_other_term")) & apart).select(*document, "item", "start").distinct()
    candidates = stored(
        met.join(items, "item").groupBy(*document).agg(F.collect_list(F.struct("_item_id", "words", "start")).alias("_candidates")),
        "decontamination").select(F.col("_id").alias("_found_id"), F.col("_text_hash").alias("_found_hash"), "_candidates")

    def windows_of(c: Column, fits) -> Column:
        """Offsets in the item of its windows that fit the document."""
        size = F.least(F.lit(window), F.size(c["words"]))
        return F.filter(F.sequence(F.lit(0), F.size(c["words"]) - size), lambda i: fits(i, size))

    def phrases(words: Column, c: Column) -> Column:
        def same(i: Column, size: Column) -> Column:
            at = c["start"] + i
            return (at >= 0) & (F.slice(words, F.greatest(at, F.lit(0)) + 1, size) == F.slice(c["words"], i + 1, size))
        size = F.least(F.lit(window), F.size(c["words"]))
        return F.transform(windows_of(c, same), lambda i: F.struct(
            c["_item_id"].alias("item"), F.lit("phrase").alias("kind"), (c["start"] + i).alias("start"), size.alias("length")))

    def nearby(words: Column, c: Column) -> Column:
        size = F.least(F.lit(window), F.size(c["words"]))
        stretch = size + slop

        def first_stretch(i: Column) -> Column:
            begins = F.sequence(F.greatest(c["start"] + i - stretch, F.lit(0)), F.greatest(c["start"] + i + stretch, F.lit(0)))
            return F.get(F.filter(begins, lambda b: F.size(F.array_except(F.slice(c["words"], i + 1, size), F.slice(words, b + 1, stretch))) == 0), F.lit(0))
        found = F.transform(F.sequence(F.lit(0), F.size(c["words"]) - size), lambda i: F.struct(
            c["_item_id"].alias("item"), F.lit("proximity").alias("kind"), first_stretch(i).alias("start"), stretch.alias("length")))
        return F.filter(found, lambda m: m["start"].isNotNull())

    def matches(words: Column) -> Column:
        found = F.flatten(F.transform("_candidates", lambda c: phrases(words, c)))
        if slop:
            found = F.concat(found, F.flatten(F.transform("_candidates", lambda c: nearby(words, c))))
        return F.array_distinct(found)

    hashed = rows.withColumn("_text_hash", F.xxhash64("_text"))
    joined = hashed.join(broadcast_if_small(candidates, 4096), F.col("_id").eqNullSafe(F.col("_found_id"))
                         & (F.col("_text_hash") == F.col("_found_hash")), "left")
    kind = items.schema["_item_id"].dataType.simpleString()
    none = F.expr(f"cast(array() as array<struct<item:{kind},kind:string,start:int,length:int>>)")
    return joined.select(
        *columns, F.coalesce(F.size(_words(F.col("_text"))), F.lit(0)).cast("long").alias("n_words"),
        F.when(F.col("_candidates").isNull(), none).otherwise(let(F.transform(_words(F.col("_text")), _lowered), matches)).alias("matches"))


def hit_words(matches: Column) -> Column:
    """How many words of the document lie in any of its matches."""
    return F.size(F.array_distinct(F.flatten(F.transform(matches, lambda m: F.sequence(m["start"], m["start"] + m["length"] - 1))))).cast("long")
