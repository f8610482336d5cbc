"""Corpus jobs: each reads its tables from a folder and applies one operator of this package to all rows."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetry_frames.llm import collocations, decontamination, exact_dedup, filter_audit, language_id, near_dedup, packing, parity_join, pseudonyms, substring_dedup, token_output, url_filter

URL_RULES: list[url_filter.Rule] = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents with equal texts, and the row of each group that stays."""
    docs = _table(spark, tables_dir, "documents").select(
        "doc_id", "text", F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256"))
    found = exact_dedup.exact_duplicates(docs, carry=("text_sha256",))
    return found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked: by the longest fitting rule, else by the learned model."""
    pages = _table(spark, tables_dir, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict", "block_score")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every document's pieces in training sequences of 1024 tokens, packed online."""
    return packing.pack_documents(_table(spark, tables_dir, "documents"), _tokenizer_file())


def token_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training sequences of 1024 token ids in binary form, with segment ends and position resets."""
    return token_output.packed_sequences(_table(spark, tables_dir, "documents"), _tokenizer_file())


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of documents whose sets of 2-word shingles are at least 80 % alike, and the document kept of each."""
    return near_dedup.near_duplicates(_table(spark, tables_dir, "documents"), size=2)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document. A quarter of the documents is held out of training, to measure accuracy."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", "lang", held_out.alias("held_out"))
    net = language_id.train_on(docs.where(~F.col("held_out")))
    return language_id.identify(docs, net, carry=("held_out",))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The benchmark items that every document contains, whole or with a few words changed."""
    items = decontamination.prepare(_table(spark, tables_dir, "benchmark"))
    return decontamination.contaminated(_table(spark, tables_dir, "documents"), items)


def pseudonymized_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents with personal numbers, dates and addresses replaced by linkable pseudonyms.

    The key comes from the setting ``spark.telemetry_frames.pseudonymKey``; without one, pseudonyms are not secret.
    """
    key = spark.conf.get("spark.telemetry_frames.pseudonymKey", "unset")
    return pseudonyms.pseudonymize(_table(spark, tables_dir, "documents").select("doc_id", "text"), key)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the passages of 13 words or more that an earlier document has."""
    return substring_dedup.drop_repeated_passages(_table(spark, tables_dir, "documents"), with_text=False)


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five quality filters remove in every order, per language, and each one's fair share."""
    return filter_audit.audit_text_filters(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of each language that stand together most firmly."""
    return collocations.collocations(_table(spark, tables_dir, "documents"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of documents whose sets of 4-word shingles are at least 85 % alike."""
    return parity_join.similar_documents(_table(spark, tables_dir, "documents"), size=4, percent=85)
