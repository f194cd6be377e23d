"""A training corpus from raw documents, in five stages.

Each stage takes ``(spark, docs, source_dir)`` and returns the documents that
go on; the last returns their token ids.  ``run`` stores what a stage returns
as Parquet before the next one reads it, so a lost executor repeats one stage
at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerhouse.llm.bpe import encode_documents
from layerhouse.llm.exact_dedup import drop_exact_duplicates
from layerhouse.llm.near_dedup import near_duplicates
from layerhouse.llm.quality_classifier import fit_quality, score_quality
from layerhouse.llm.source_mix import mixed_documents
from layerhouse.llm.text import read_table, stored


def _packed(docs: DataFrame) -> DataFrame:
    """All columns in one, whose names then can't clash with those that a stage adds, and those it reads."""
    return docs.select(F.struct("*").alias("document"), "doc_id", "text", "lang", "source")


def keep_good(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = fit_quality(docs, read_table(spark, source_dir, "labels"))
    return score_quality(_packed(docs), model).where("kept").select("document.*")


def drop_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group with the same text."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near duplicates.  Documents without an id
    aren't compared, and stay."""
    copies = near_duplicates(docs.where("doc_id IS NOT NULL")).where("NOT kept").select(F.col("doc_id").alias("_copy"))
    return docs.join(copies, docs["doc_id"] == copies["_copy"], "left_anti")


def mix(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents as often as their source's weight asks for, shuffled."""
    return mixed_documents(_packed(docs)).select("document.*")


def encode(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids of every document."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return encode_documents(docs, file).select("doc_id", "ids")


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("source mix", mix),
    ("token ids", encode),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Applies all stages to the documents table in ``source_dir``."""
    docs = read_table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
