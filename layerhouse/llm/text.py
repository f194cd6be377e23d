"""Text conventions shared by the corpus operators.

White space is the six ASCII characters space, tab, line feed, vertical tab,
form feed and carriage return; a word is a run of anything else.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from layerhouse.session import scratch_path

WHITE_SPACE = " \t\n\x0b\x0c\r"
WHITE_SPACE_CLASS = r"[\x20\x09-\x0D]"

# Columns of the documents table; corpus stages pass them on.
DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def read_table(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{table}.parquet")


def without_white_space(text: Column) -> Column:
    """``text`` without any white space; NULL counts as empty."""
    out = F.coalesce(text, F.lit(""))
    for c in WHITE_SPACE:
        out = F.replace(out, F.lit(c), F.lit(""))
    return out


def words(text: Column) -> Column:
    """The words of ``text`` in order, as array<string>; NULL has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), f"{WHITE_SPACE_CLASS}+"), "")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to a new folder in the session's shared
    checkpoint folder, and read back.  This cuts the lineage, survives lost
    executors, and lets Spark choose joins by the size of the files."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
