"""Each operator applied to its whole table in a folder of tables, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import (byte_bpe, exact_dedup, filter_audit, html_extraction, jaccard_join, lm_scoring, packing, quality_rules, repeated_passages,
                            simhash, url_filter, warc)
from ledgerlens.llm.storage import join_measured, stored
from ledgerlens.session import run_folder

HOST_RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def exact_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with the copy that stays for it, by a new digest index."""
    index = exact_dedup.open_index(spark, run_folder(spark, "digest-index"))
    found = exact_dedup.deduplicate(_table(spark, tables, "documents"), index)
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def main_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every page."""
    return html_extraction.extract_main_text(_table(spark, tables, "pages"))


def similar_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with its group of similar texts."""
    return jaccard_join.similar_documents(_table(spark, tables, "documents")).select("doc_id", "n_shingles", "component_id")


def repeated_passages_removed(spark: SparkSession, tables: str) -> DataFrame:
    """What every document loses and keeps when repeated passages go."""
    return repeated_passages.removal_report(_table(spark, tables, "documents")).drop("spans")


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Every page as its archive record shows it after writing and reading back."""
    found = warc.archive_round_trip(_table(spark, tables, "pages"))
    return found.select(F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def byte_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Digests of every document's byte-level tokens and of the text decoded from them."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    return byte_bpe.encode(_table(spark, tables, "documents"), ranks, with_ids=False).drop("ids")


def language_model_scores(spark: SparkSession, tables: str) -> DataFrame:
    """How much each document reads like those labelled good and not toxic, against all documents."""
    labels = _table(spark, tables, "labels").groupBy("doc_id").agg((F.max("quality") == 1).alias("good"), (F.max("toxic") == 1).alias("toxic"))
    docs = _table(spark, tables, "documents").select("doc_id", "text")
    wanted = stored(labels.where(F.col("good") & ~F.col("toxic")).select("doc_id", F.lit(True).alias("target")), "target-documents")
    marked = join_measured(docs, wanted, "doc_id", "left", 16)
    return lm_scoring.cross_entropy_difference(marked, "target")


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """The verdict on every page's URL.

    The last number in a page's path is the document that the page shows; its
    quality and toxicity labels are the page's label.
    """
    _, path = url_filter.host_and_path(F.col("url"))
    pages = _table(spark, tables, "pages").select("page_id", "url").withColumn("doc_id", F.regexp_extract(path, r"(\d{1,18})\D*$", 1))
    labels = _table(spark, tables, "labels").groupBy("doc_id").agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    labels = labels.select(F.col("doc_id").cast("string"), ((F.col("quality") == 1) & (F.col("toxic") == 0)).alias("good"))
    return url_filter.judge_urls(pages.join(labels, "doc_id", "left"), HOST_RULES)


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Every piece of every document with its place in a training sequence."""
    return packing.pack_documents(_table(spark, tables, "documents"), tokenizer_file("word_bpe_49k.json"))


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    return quality_rules.quality_verdicts(_table(spark, tables, "documents"))


def filter_interactions(spark: SparkSession, tables: str) -> DataFrame:
    """What five text filters remove from each source in every order, with the good and toxic documents among it."""
    failures = filter_audit.document_failures(_table(spark, tables, "documents"))
    labels = _table(spark, tables, "labels").groupBy("doc_id").agg((F.max("quality") == 1).alias("good"), (F.max("toxic") == 1).alias("toxic"))
    labelled = join_measured(failures, stored(labels, "labels"), "doc_id", "left", 16)
    report = filter_audit.audit_filters(labelled, "ABCDE", "source", {"good_lost": F.col("good"), "toxic_lost": F.col("toxic")})
    return report.withColumnRenamed("source", "part")


def near_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with its fingerprint and its group of near copies."""
    return simhash.near_copies(_table(spark, tables, "documents"))
