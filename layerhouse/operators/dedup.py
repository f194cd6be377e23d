"""Keeping one row per key.

``latest_per_key`` is a grouped ``max`` over a struct whose leading fields
are the ordering.  Unlike a rank-and-filter window it aggregates map-side
before the shuffle, so a key holding a third of all rows costs one row per
map task on the wire, and the winner is deterministic: ties are broken by
the remaining columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` values.

    ``order`` columns compare left to right; NULL ranks below every value.
    Rows tied on all of ``order`` are resolved by their remaining columns,
    so the whole row kept is one of the tied rows.
    """
    payload = [c for c in df.columns if c not in keys]
    ordering = [F.struct(o.isNotNull(), o) for o in order]
    best = F.max(F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(ordering)],
                          *[F.col(f"`{c}`") for c in payload])).alias("_best")
    return (df.groupBy(*keys).agg(best)
            .select(*keys, *[F.col(f"_best.`{c}`").alias(c) for c in payload]))


def distinct_rows_with_stats(df: DataFrame, cols: Sequence[str], aggs: Sequence[Column]) -> DataFrame:
    """Group on every column of a row (NULLs equal to NULLs) with extra
    aggregates; grouping treats NULL as a value, as ``DISTINCT`` does."""
    return df.groupBy(*cols).agg(*aggs)
