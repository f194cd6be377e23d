"""Declared bronze and silver tables, and what their declared types could not hold.

Source systems and databases that exchange these tables declare short texts and
32-bit integers.  The warehouse stores longer texts and ids as they are, so
nothing is lost; the report shows which columns would not fit such a database.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from layerhouse.plans import silver as S
from layerhouse.plans.loads import bronze_from, new_run, refresh_all, run_load_time
from layerhouse.session import scratch_path
from layerhouse.sources import schemas
from layerhouse.sources.extracts import read_source
from layerhouse.sources.store import Warehouse

TEXT_UNITS = 50
DECLARED = {"string": f"varchar({TEXT_UNITS})", "int": "int", "bigint": "int", "date": "date",
            "timestamp_ntz": "timestamp"}

# Bronze tables hold what the source systems send, without the time of delivery.
DEFINITIONS: dict[str, dict[str, T.StructType]] = {
    "bronze": {t: T.StructType([f for f in s if f.name != "extract_ts"]) for t, s in schemas.BRONZE.items()},
    "silver": schemas.SILVER,
}


def misfit(column: Column, kind: str) -> Column:
    """Whether the declared type can't hold the value.  Text is measured in
    UTF-16 units, trailing spaces included; NULL always fits."""
    if kind == "string":
        return F.octet_length(F.encode(column, "UTF-16BE")) > 2 * TEXT_UNITS
    if kind == "bigint":
        return ~column.between(-2**31, 2**31 - 1)
    return F.lit(False)


def misfit_report(df: DataFrame, layer: str, table: str) -> DataFrame:
    """One row per column of ``df`` with its declared type and misfits, from one scan."""
    counts = df.agg(*[F.count_if(misfit(F.col(c), kind)).alias(c) for c, kind in df.dtypes])
    return counts.select(F.explode(F.array(*[
        F.struct(F.lit(layer).alias("layer"), F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                 F.lit(i).alias("position"), F.lit(DECLARED[kind]).alias("declared_type"), F.col(c).alias("misfit_count"))
        for i, (c, kind) in enumerate(df.dtypes, 1)])).alias("r")).select("r.*")


def load_defined_tables(wh: Warehouse, source_dir: str, run_id: str) -> None:
    """Create all bronze and silver tables and fill them.  A load whose columns
    differ from its table is an error, and leaves the table as it was."""
    for layer, tables in DEFINITIONS.items():
        wh.define_layer(layer, tables, run_id)
    extracts = {t: read_source(wh.spark, source_dir, t).select(*s.fieldNames()) for t, s in DEFINITIONS["bronze"].items()}
    refresh_all(wh, "bronze", extracts, run_id, {}, defined=True)
    refresh_all(wh, "silver", S.build_silver(bronze_from(wh), run_load_time(run_id)), run_id, {}, defined=True)


def define_layer_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze and silver tables defined and loaded; per column the values that
    its declared type could not hold."""
    wh = Warehouse(spark, scratch_path(spark, "warehouse"))
    load_defined_tables(wh, source_dir, new_run())
    return reduce(DataFrame.unionByName, [misfit_report(wh.read(layer, t), layer, t)
                                          for layer, tables in DEFINITIONS.items() for t in tables])
