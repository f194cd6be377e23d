"""Gap-free surrogate keys, 1..N in a given order.

A global ``row_number()`` window with no partition moves every row into one
task.  Instead the rows are range-partitioned on the order columns plus
every other column (so even a key shared by a third of the rows spreads over
several partitions), sorted inside each partition and tagged with their
position there.  That layout is checkpointed to the reliable checkpoint
folder, so the count pass and the numbering pass read identical partitions,
and so does every later reader.  The per-partition row counts, one number
per partition, give each partition's offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layerhouse.session import freeze

_POS_BITS = 33  # monotonically_increasing_id keeps the row position in the low 33 bits


def assign_surrogate_keys(df: DataFrame, order: Sequence[Column], name: str,
                          num_partitions: int | None = None) -> DataFrame:
    """Adds ``name`` (bigint), numbering all rows 1..N without gaps,
    ascending with ``order`` (NULLs first); rows tied on ``order`` get
    consecutive keys in an unspecified but fixed order.

    The result is checkpointed: reading it twice gives the same keys.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ties = [F.col(f"`{c}`").asc_nulls_first() for c in df.columns]
    sort_cols = [o.asc_nulls_first() if not _has_direction(o) else o for o in order] + ties
    laid_out = (df.repartitionByRange(n, *sort_cols)
                .sortWithinPartitions(*sort_cols)
                .withColumn("_part", F.spark_partition_id())
                .withColumn("_pos", F.monotonically_increasing_id()))
    laid_out = freeze(laid_out)
    # One row per partition: bounded by the partition count, not the data.
    counts = {r["_part"]: r["n"] for r in
              laid_out.groupBy("_part").agg(F.count(F.lit(1)).alias("n")).collect()}
    offsets, running = [], 0
    for p in range(max(counts, default=-1) + 1):
        offsets.append(running)
        running += counts.get(p, 0)
    offset = F.element_at(F.array(*[F.lit(o).cast("bigint") for o in offsets] or [F.lit(0)]),
                          F.col("_part") + 1)
    in_part = F.col("_pos") - F.shiftleft(F.col("_part").cast("bigint"), _POS_BITS)
    key = (offset + in_part + 1).cast("bigint")
    return laid_out.select(key.alias(name), *[F.col(f"`{c}`") for c in df.columns])


def _has_direction(c: Column) -> bool:
    text = str(c)
    return " ASC" in text or " DESC" in text
