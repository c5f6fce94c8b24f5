"""Ready-made corpus jobs over stored tables: each is ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.llm.centroids import cluster_vectors
from wardlens.llm.common import stored
from wardlens.llm.decontaminate import benchmark_matches, hit_words
from wardlens.llm.htmltext import extract_text
from wardlens.llm.language import identify_languages, language_profiles
from wardlens.llm.licences import scan_licences
from wardlens.llm.linededup import remove_repeated_lines
from wardlens.llm.neardup import near_duplicates
from wardlens.llm.packing import pack_documents
from wardlens.llm.phrases import top_phrases
from wardlens.llm.qualityrules import quality_verdicts
from wardlens.llm.sharding import rendezvous_shard, shard_records
from wardlens.llm.siteprior import site_quality
from wardlens.llm.tokencounts import count_tokens
from wardlens.sources.tables import read_table

SHARDS = 40
CONTEXT_TOKENS = 4096


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def bad_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled documents with the flags ``junk`` and ``toxic``."""
    return read_table(spark, data_dir, "labels").select("doc_id", (F.col("quality") == 0).alias("junk"), (F.col("toxic") == 1).alias("toxic"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document and whether it is the one to keep."""
    return near_duplicates(read_table(spark, data_dir, "documents"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context length."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    counted = count_tokens(docs, tokenizer_file("piece_bpe_32k.model"))
    size = F.octet_length(F.coalesce("text", F.lit(""))).cast("long")
    return counted.select("doc_id", size.alias("n_bytes"), "n_tokens", (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that documents before it have too."""
    return remove_repeated_lines(read_table(spark, data_dir, "documents")).select("doc_id", "text", "removed_words")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and place of every document, and its shard if there were one more."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return shard_records(docs, "doc_id", [1.0] * SHARDS, slot="slot").select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", rendezvous_shard(F.col("doc_id"), [1.0] * (SHARDS + 1)).alias("grown_shard"))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices found in every document."""
    return scan_licences(read_table(spark, data_dir, "documents").select("doc_id", "text")).drop("text")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document's tokens in training sequences of the context length."""
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"), CONTEXT_TOKENS)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in every document: words hit and the items concerned."""
    found = benchmark_matches(read_table(spark, data_dir, "documents").select("doc_id", "text"), read_table(spark, data_dir, "benchmark"))
    items = F.array_sort(F.array_distinct(F.transform("matches", lambda m: m["item"].cast("string"))))
    hits = found.select("doc_id", "n_words", hit_words(F.col("matches")).alias("n_hit"), items.alias("items"))
    return hits.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                       F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document and the verdict of the quality rules."""
    return quality_verdicts(read_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    pages = extract_text(read_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def document_site_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance that a document is junk or toxic, from its text and its site, and whether it is kept."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source", "lang")
    return site_quality(docs, bad_labels(spark, data_dir), ["junk", "toxic"]).drop("text_hash")


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster of every embedding, with the spread of its cluster and of all."""
    assigned = stored(cluster_vectors(read_table(spark, data_dir, "embeddings")), "embedding_clusters")
    spread = assigned.groupBy("cluster", "centroid").agg(F.sum("distance").alias("cluster_inertia"))
    total = spread.agg(F.sum("cluster_inertia").alias("inertia"))
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ",").cast("binary"), 256)
    clusters = spread.crossJoin(F.broadcast(total)).select("cluster", "cluster_inertia", "inertia", digest.alias("centroid_sha256"))
    return assigned.select("vec_id", "cluster", "distance").join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def language_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return top_phrases(read_table(spark, data_dir, "documents").select("text", "lang"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document by its text, learned from two thirds of the documents."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    third = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 3
    profiles = language_profiles(docs.where(third != 1))
    return identify_languages(docs.select("doc_id", "text"), profiles).select("doc_id", (third == 1).alias("held_out"), "lang_pred", "score")
