"""The star schema as views that users query by name, and a catalog of their columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerhouse.plans.loads import load_bronze, load_gold, load_silver, new_run
from layerhouse.session import scratch_path
from layerhouse.sources import schemas
from layerhouse.sources.store import Warehouse


def publish_gold(wh: Warehouse, database: str | None = None) -> list[str]:
    """Create or replace the three gold views, dimensions first, in ``database``
    or the session's current one; returns their names.  Publish again after a
    load: a view shows the version that was current when it was made."""
    names = [f"{database}.{name}" if database else name for name in schemas.GOLD_OBJECTS]
    for table, name in zip(schemas.GOLD_OBJECTS, names):
        wh.publish_catalog_view("gold", table, name)
    return names


def column_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per column of the tables: its position, type, and how many rows,
    NULLs and different values it has.

    All columns are counted together: their values, as text, are grouped once,
    and combine before the shuffle.  That is one job for any number of columns."""
    columns, cells = [], []
    for name, df in tables.items():
        columns += [(name, c, i, kind) for i, (c, kind) in enumerate(df.dtypes, 1)]
        cells.append(df.select(F.lit(name).alias("_name"), F.posexplode(F.array(
            *[F.col(c).cast("string") for c in df.columns])).alias("_at", "value")))
    values = (reduce(DataFrame.unionByName, cells).groupBy("_name", "_at", "value").agg(F.count(F.lit(1)).alias("n")))
    counts = values.groupBy("_name", "_at").agg(
        F.sum("n").alias("row_count"), F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("null_count"),
        F.count("value").alias("distinct_count"))
    listed = values.sparkSession.createDataFrame(
        columns, "object_name string, column_name string, position int, data_type string")
    own = (F.col("object_name") == F.col("_name")) & (F.col("position") == F.col("_at") + 1)
    return listed.join(counts, own, "left").select(
        *listed.columns, *[F.coalesce(c, F.lit(0)).alias(c) for c in ("row_count", "null_count", "distinct_count")])


def column_catalog(spark: SparkSession, names: Sequence[str]) -> DataFrame:
    """``column_counts`` of tables and views of the session's catalog."""
    return column_counts({name: spark.table(name) for name in names})


def publish_gold_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """The star schema built and published as ``dim_customers``, ``dim_products``
    and ``fact_sales``; the catalog of their columns, read through these names."""
    wh, run_id = Warehouse(spark, scratch_path(spark, "warehouse")), new_run()
    load_bronze(wh, source_dir, run_id)
    load_silver(wh, run_id)
    load_gold(wh, run_id)
    return column_catalog(spark, publish_gold(wh))


def load_csv_extracts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze loaded from comma-separated extracts (``<table>.csv``, a file or a
    folder) into a new warehouse, and what arrived in each column of the files.

    The delivery time, which such files lack, isn't listed."""
    wh = Warehouse(spark, scratch_path(spark, "warehouse"))
    load_bronze(wh, source_dir, new_run(), fmt="csv")
    counts = column_counts({name: wh.read("bronze", name).drop("extract_ts") for name in schemas.EXTRACTS})
    return counts.select(F.col("object_name").alias("table_name"), "column_name", "position", "row_count",
                         (F.col("row_count") - F.col("null_count")).alias("filled_count"), "distinct_count")
