"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and works on what the stage before it kept; ``run`` stores
every stage's result and hands it to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.llm.common import stored
from wardlens.llm.decontaminate import benchmark_matches
from wardlens.llm.jobs import CONTEXT_TOKENS, bad_labels, tokenizer_file
from wardlens.llm.linededup import remove_repeated_lines
from wardlens.llm.neardup import drop_near_duplicates
from wardlens.llm.packing import pack_documents
from wardlens.llm.siteprior import keep_good_documents
from wardlens.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier doesn't take for junk or toxic."""
    return keep_good_documents(docs, bad_labels(spark, data_dir), ["junk", "toxic"])


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages that earlier ones have; those with nothing left go."""
    left = remove_repeated_lines(docs)
    length = F.char_length("text").cast("long")
    return left.where("removed_words = 0 or trim(text) <> ''").withColumn("n_chars", length).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return benchmark_matches(docs, read_table(spark, data_dir, "benchmark")).where(F.size("matches") == 0).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' tokens, placed in training sequences."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"), CONTEXT_TOKENS)


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", cut_repeated_lines),
    ("near-duplicate removal", keep_one_of_each_group),
    ("benchmark decontamination", keep_uncontaminated),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the whole documents table."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"corpus_pipeline/{name.replace(' ', '_')}")
    return docs
