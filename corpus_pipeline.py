"""Preparing a training corpus: from raw documents to packed sequences, one stored table per stage.

Every stage takes the documents that the one before it kept and returns the same columns, but for the
last, which says where each document's tokens lie in the training sequences.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetry_frames.llm import decontamination, exact_dedup, language_id, near_dedup, packing
from telemetry_frames.storage import output_dir


def _whole_rows(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` beside the whole row, which passes through whatever its columns are called."""
    return docs.select("doc_id", "text", F.struct(*docs.columns).alias("row"))


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that can be told; those without text or letters go.

    Where no document has a language to learn from, all others stay.
    """
    net = language_id.train_on(docs)
    if net is None:
        return docs.where(F.col("text").rlike(language_id.LETTER))
    found = language_id.identify(_whole_rows(docs), net, carry=("row",))
    return found.where(F.col("lang_pred") != language_id.UNKNOWN).select("row.*")


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of equal texts."""
    return exact_dedup.drop_exact_duplicates(docs)


def distinct_contents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    items = decontamination.prepare(spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    found = decontamination.contaminated(_whole_rows(docs), items, carry=("row",))
    return found.where(~F.col("contaminated")).select("row.*")


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place of every remaining document's tokens in training sequences."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language", known_language),
    ("exact_duplicates", distinct_texts),
    ("near_duplicates", distinct_contents),
    ("benchmarks", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``; each stage's table is kept under the session's checkpoint folder."""
    folder = output_dir(spark, sf_dir, f"corpus-{uuid.uuid4().hex}")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
