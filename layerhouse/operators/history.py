"""Version history: validity ranges rebuilt from start dates.

Versions of one key are ordered and each row reads its neighbour.  Keys
normally have a few versions, but nothing bounds that, so neighbours are
found with ``next_in_group``, which never needs a whole key in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from layerhouse.session import freeze


def derive_end_dates(df: DataFrame, group: Column, start: str, tiebreak: Sequence[str],
                     end: str = "end_dt") -> DataFrame:
    """Each version ends the day before the next version of its group starts;
    the last stays open (NULL).  Versions sort by ``start`` with NULL first,
    then by ``tiebreak``.  A source end date, if any, is not read."""
    order = [F.col(start).asc_nulls_first(), *[F.col(t).asc_nulls_first() for t in tiebreak]]
    with_next = next_in_group(df, group, order, start, "_next_start")
    return with_next.withColumn(end, F.date_sub(F.col("_next_start"), 1)).drop("_next_start")


def current_versions(df: DataFrame, end: str) -> DataFrame:
    """Versions whose end date is open."""
    return df.where(F.col(end).isNull())


def previous_in_group(df: DataFrame, group: Column, order: Sequence[tuple[str, bool]], value: str,
                      out: str) -> DataFrame:
    """Adds ``out``: ``value`` of the previous row of the same group, with
    ``order`` given as (column, ascending) pairs, NULLs first when
    ascending.  The next row in the exactly reversed order."""
    reverse = [F.col(c).desc_nulls_last() if asc else F.col(c).asc_nulls_first() for c, asc in order]
    return next_in_group(df, group, reverse, value, out)


def next_in_group(df: DataFrame, group: Column, order: Sequence[Column], value: str,
                  out: str, num_partitions: int | None = None) -> DataFrame:
    """Adds ``out``: ``value`` of the next row of the same group in
    ``order`` (NULL for the group's last row), like ``lead`` over a window
    partitioned by ``group`` but without putting a whole group in one task.

    Rows are range-partitioned on (group, order), so a group larger than a
    partition spans several; ``lead`` runs inside each (partition, group)
    run, and the last row of a run takes the first value of the group's
    next run.  The table of runs has one row per (partition, group) pair,
    and a group's runs number at most the partition count.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    laid = freeze(df.withColumn("_grp", group)
                  .repartitionByRange(n, F.col("_grp").asc_nulls_first(), *order)
                  .withColumn("_run", F.spark_partition_id()))
    local = Window.partitionBy("_run", "_grp").orderBy(*order)
    laid = laid.withColumns({out: F.lead(value).over(local),
                             "_last": F.lead(F.lit(1)).over(local).isNull(),
                             "_first": F.lag(F.lit(1)).over(local).isNull()})
    runs = (laid.where("_first").select("_run", "_grp", F.col(value).alias("_first_value"))
            .withColumn("_next_run_value",
                        F.lead("_first_value").over(Window.partitionBy("_grp").orderBy("_run")))
            .select(F.col("_run").alias("_r"), F.col("_grp").alias("_g"), "_next_run_value"))
    joined = laid.join(runs, (F.col("_run") == F.col("_r")) & F.col("_grp").eqNullSafe(F.col("_g")))
    return (joined.withColumn(out, F.when(F.col("_last"), F.col("_next_run_value")).otherwise(F.col(out)))
            .drop("_grp", "_run", "_last", "_first", "_r", "_g", "_next_run_value"))
