"""Exact duplicates by content hash.

Texts are equal when they are identical after all white space is deleted.
Documents group by the 128-bit MD5 of that normalised text.  Of each group the
row with the longest original text stays, then the smallest id.

Hashes alone could join different texts, so the same aggregation compares the
bytes: it keeps the smallest and the largest normalised text of each hash, and
these are equal exactly when all texts of the group are.  Groups that fail the
comparison are divided by their full text.  All of it combines before the
shuffle, so a group of copies costs one row per map task, however large it is.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from layerhouse.llm.text import read_table, without_white_space
from layerhouse.session import freeze


def content_md5(text: Column) -> Column:
    return F.unhex(F.md5(text))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     content_hash: Callable[[Column], Column] = content_md5) -> DataFrame:
    """One row per row of ``docs``: its id, ``keep_id`` (the id of the row
    that stays), ``group_size``, ``kept`` and ``text_sha256`` (lowercase hex
    of the normalised text in UTF-8).

    NULL and blank texts count as empty, so they form one group.  Ties in
    length go to the smallest id.  An id that repeats gives one result row for
    each of its rows.  An empty table gives an empty result."""
    norm = without_white_space(F.col(text_col))
    rows = (docs.select(F.col(id_col).alias("_id"), norm.alias("_norm"),
                        F.coalesce(F.char_length(text_col), F.lit(0)).alias("_length"))
            .withColumn("_hash", content_hash(F.col("_norm"))))
    best = F.min(F.struct((-F.col("_length")).alias("shorter"), F.col("_id").alias("id")))
    groups = freeze(
        rows.groupBy("_hash")
        .agg(best["id"].alias("keep_id"), F.count(F.lit(1)).alias("group_size"),
             (F.min("_norm") != F.max("_norm")).alias("_clash")))
    digest = F.sha2(F.col("_norm"), 256).alias("text_sha256")
    out = [F.col("_id").alias(id_col), "keep_id", "group_size",
           F.col("_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"]
    same = (rows.select("_id", "_hash", digest)
            .join(groups.where(~F.col("_clash")), "_hash").select(*out))
    clashes = groups.where("_clash").select("_hash")
    if clashes.isEmpty():
        return same
    mixed = rows.join(clashes, "_hash", "left_semi")
    by_text = (mixed.groupBy("_hash", "_norm")
               .agg(best["id"].alias("keep_id"), F.count(F.lit(1)).alias("group_size")))
    return same.unionByName(mixed.join(by_text, ["_hash", "_norm"])
                            .select("*", digest).select(*out))


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns.  Rows that
    repeat both id and text count once."""
    stay = (exact_duplicates(docs, id_col, text_col).where("kept")
            .select(F.col(id_col).alias("id"), F.col("text_sha256").alias("digest")).distinct())
    # The columns of ``docs`` travel in one, so their names can't clash with others.
    rows = docs.select(F.struct("*").alias("doc"), F.col(id_col).alias("own_id"),
                       F.sha2(without_white_space(F.col(text_col)), 256).alias("own_digest"))
    return (rows.join(stay, F.col("own_id").eqNullSafe(F.col("id")) & (F.col("own_digest") == F.col("digest")), "left_semi")
            .dropDuplicates(["own_id", "own_digest"]).select("doc.*"))


def exact_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which documents repeat another one exactly, and which copy stays."""
    return exact_duplicates(read_table(spark, source_dir, "documents"))
