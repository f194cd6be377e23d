"""Reading delivered extracts with their declared schemas.

Extracts bind to the declared schema by column position, never by header
name, and keep every value exactly as delivered: no trimming, no case
change, empty fields as NULL, repeated rows and NULL keys kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from layerhouse.sources import schemas


def bind_by_position(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Rename and cast ``df``'s columns, in order, to ``schema``.

    A column count that differs from the schema is an error: a file with a
    field too many or too few would otherwise shift every later column.
    """
    if len(df.columns) != len(schema.fields):
        raise ValueError(f"extract has {len(df.columns)} columns, schema declares "
                         f"{len(schema.fields)}: {df.columns}")
    return df.select(*[F.col(f"`{src}`").cast(f.dataType).alias(f.name)
                       for src, f in zip(df.columns, schema.fields)])


def read_csv_extract(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read comma-separated extract files: header skipped, quotes read as
    ordinary characters, padding kept, empty fields NULL, and a malformed
    row an error rather than a silently skipped line."""
    return (spark.read.schema(schema)
            .options(header=True, sep=",", quote="", escape="", mode="FAILFAST",
                     ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
                     dateFormat="yyyy-MM-dd")
            .csv(path))


def read_parquet_extract(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet extract and bind its columns to ``schema`` by position."""
    return bind_by_position(spark.read.parquet(path), schema)


def read_extract(spark: SparkSession, path: str, schema: T.StructType,
                 fmt: str = "parquet") -> DataFrame:
    if fmt == "csv":
        return read_csv_extract(spark, path, schema)
    if fmt == "parquet":
        return read_parquet_extract(spark, path, schema)
    raise ValueError(f"unsupported extract format {fmt!r}")


def extract_path(source_dir: str, name: str, fmt: str = "parquet") -> str:
    return f"{source_dir.rstrip('/')}/{name}.{fmt}"


def read_source(spark: SparkSession, source_dir: str, name: str,
                fmt: str = "parquet") -> DataFrame:
    """One of the six extracts from ``source_dir`` in its bronze schema.

    Delivered CSV files have no ``extract_ts`` column; their rows get the time
    at which the file was written."""
    schema, path = schemas.BRONZE[name], extract_path(source_dir, name, fmt)
    if fmt == "csv" and schema.names[-1] == "extract_ts":
        delivered = F.col("_metadata.file_modification_time").cast(schema["extract_ts"].dataType)
        return (read_csv_extract(spark, path, T.StructType(schema.fields[:-1]))
                .select("*", delivered.alias("extract_ts")))
    return read_extract(spark, path, schema, fmt)


def read_sources(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> dict[str, DataFrame]:
    return {name: read_source(spark, source_dir, name, fmt) for name in schemas.EXTRACTS}
