"""From raw documents to packed training sequences, as stages that each write a table.

Each stage takes (spark, docs, folder): the documents that the stage before kept, and the folder
of tables for what else it needs. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm import decontamination, language_id, line_dedup, near_duplicates, packing
from tripmart.llm.storage import stored
from tripmart.operators.joins import sized_broadcast

#: Ids of removed documents that may be broadcast (16 MB); more are joined by a shuffle.
BROADCAST_IDS = 2_000_000


def _without(docs: DataFrame, removed: DataFrame) -> DataFrame:
    """``docs`` without the documents of ``removed``."""
    removed = stored(removed.select("doc_id").distinct(), "removed")
    return docs.join(sized_broadcast(removed, BROADCAST_IDS), "doc_id", "left_anti").select(*docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove documents whose language cannot be told: those without a letter."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    found = language_id.identify(docs, language_id.train(docs, vocabulary))
    return _without(docs, found.where(F.col("lang_pred") == language_id.UNDETERMINED))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove lines that a document of smaller id also holds; ``n_chars`` follows the text."""
    cleaned = line_dedup.dedup_lines(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return _without(docs, near_duplicates.near_duplicates(docs).where("not kept"))


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove documents that hold a benchmark item."""
    return _without(docs, decontamination.leaked_items(docs, spark.read.parquet(f"{folder}/benchmark.parquet")))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents' token ids into sequences of 2048, one row per piece with its ids."""
    pieces = packing.token_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    # Stored first, so that a core does not need one worker for tokens and another for packing at once.
    return packing.pack(stored(pieces, "token-pieces"))


STAGES = [
    ("language", keep_known_languages),
    ("lines", drop_repeated_lines),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``folder``; returns the packed pieces."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"corpus-{name}")
    return docs
