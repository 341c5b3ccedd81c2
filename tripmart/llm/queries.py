"""Jobs over a folder of tables: each takes (spark, folder) and returns its result rows."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm import chat_format, decontamination, graph_search, html_text, language_id, line_dedup, near_duplicates, packing
from tripmart.llm import periodic_runs, quality_rules, token_alignment, warc
from tripmart.llm.storage import stored
from tripmart.sources.storage import new_run_root


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    """A file of the folder of public tokenizers that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents grouped by word-pair sets that agree to 80 percent or more."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"), width=2)


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per document the lines it has, those dropped as repeats, and a digest of the text that stays."""
    docs = line_dedup.dedup_lines(_table(spark, folder, "documents").select("doc_id", "text"))
    kept = F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)
    return docs.select("doc_id", "n_lines", "n_dropped", kept.alias("kept_sha256"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token pieces packed into sequences of 2048, with a checksum of each piece's ids."""
    pieces = packing.token_pieces(_table(spark, folder, "documents"), _tokenizer("word_bpe_49k.json"))
    # Stored first, so that a core does not need one worker for tokens and another for packing at once.
    return packing.pack(stored(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "token-pieces"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, from a model that never sees a third of the documents."""
    docs = _table(spark, folder, "documents")
    model = language_id.train(docs.where(~language_id.held_out()), _tokenizer("byte_bpe_multi_50k.tiktoken"))
    return language_id.identify(docs, model).withColumn("held_out", language_id.held_out())


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, whole or nearly so."""
    return decontamination.leaked_items(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Documents judged by quality rules, with cutoffs per language learnt from the labels."""
    return quality_rules.judge(_table(spark, folder, "documents"), _table(spark, folder, "labels"), F.col("lang"))


def repaired_chats(spark: SparkSession, folder: str) -> DataFrame:
    """All conversations with repaired roles, rendered turn by turn."""
    return chat_format.format_chats(_table(spark, folder, "conversations"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written as web archives and read back, without their payloads."""
    archives = warc.write_archives(_table(spark, folder, "pages"), new_run_root(spark, "archives"))
    return warc.read_archives(archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every page."""
    pages = _table(spark, folder, "pages")
    return html_text.main_text(pages, html_text.train(pages)).withColumn("n_chars", F.length("text").cast("long"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer line up in every document."""
    docs = _table(spark, folder, "documents")
    tokenizers = token_alignment.Tokenizers(docs, _tokenizer("byte_bpe_50k.json"), _tokenizer("piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    groups = token_alignment.token_groups(docs, tokenizers).withColumn("groups_sha256", digest).drop("groups")
    return token_alignment.link_counts(stored(groups, "token-groups"), tokenizers)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth vector."""
    vectors = _table(spark, folder, "embeddings")
    return graph_search.nearest(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def repeated_stretches(docs: DataFrame) -> DataFrame:
    """Per document its runs of repeated words, the one with the most periods, and the text without the repeats."""
    found = periodic_runs.collapse_runs(docs.select("doc_id", "text"))
    # Greatest number of periods first, then smallest start and period. Equal fractions divide to equal doubles.
    ranked = F.transform(
        "runs", lambda r: F.struct((-(r["length"] / r["period"])).alias("periods"), r["start"].alias("start"), r["period"].alias("period"), r["length"].alias("length"))
    )
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", *[r[c].cast("string") for c in ("start", "length", "period")]), F.lit("\n")))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        F.array_min(ranked).alias("top"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2(F.coalesce("text", F.lit("")), 256).alias("collapsed_sha256"),
    ).select(
        "doc_id",
        "n_runs",
        "top.start",
        "top.length",
        "top.period",
        F.expr("top.length * 1000 div top.period").alias("exponent_milli"),
        "runs_sha256",
        "collapsed_sha256",
    )
