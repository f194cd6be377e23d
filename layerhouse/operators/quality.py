"""Data-quality checks.  Each returns the offending rows as a DataFrame, so
a check is empty on clean data and can be counted, shown or stored.

Checks that group use partial (map-side) aggregation; the others are
single-pass filters with no shuffle.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layerhouse.functions.cleansing import int_date_violation, leading_space
from layerhouse.operators.keys import assign_surrogate_keys
from layerhouse.session import freeze


def key_counts(df: DataFrame, keys: Sequence[str], count_name: str = "row_count") -> DataFrame:
    """Rows per key value; NULL keys form one group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name))


def check_primary_key(df: DataFrame, key: str, count_name: str = "row_count") -> DataFrame:
    """Key values that repeat or are NULL, with their row counts."""
    return key_counts(df, [key], count_name).where(
        (F.col(count_name) > 1) | F.col(key).isNull())


def check_unique(df: DataFrame, key: str, count_name: str = "duplicate_count") -> DataFrame:
    """Key values occurring in more than one row; a single NULL passes."""
    return key_counts(df, [key], count_name).where(F.col(count_name) > 1)


def check_leading_spaces(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows where any of ``cols`` starts with a space.  Trailing spaces alone
    pass, as under a comparison that ignores them; NULL passes."""
    cond = None
    for c in cols:
        bad = F.coalesce(leading_space(c), F.lit(False))
        cond = bad if cond is None else (cond | bad)
    return df.where(cond)


def check_negative_or_null(df: DataFrame, col: str) -> DataFrame:
    """Rows where ``col`` is below 0 or NULL; zero passes."""
    return df.where((F.col(col) < 0) | F.col(col).isNull())


def check_date_order(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Rows where some ``earlier`` date is after its ``later`` date.  Equal
    dates and comparisons with NULL pass."""
    cond = None
    for earlier, later in pairs:
        bad = F.coalesce(F.col(earlier) > F.col(later), F.lit(False))
        cond = bad if cond is None else (cond | bad)
    return df.where(cond)


def check_int_dates(df: DataFrame, col: str) -> DataFrame:
    """Raw yyyyMMdd integers that are implausible, shown with 0 as NULL."""
    return (df.where(F.coalesce(int_date_violation(col), F.lit(False)))
            .select(F.nullif(F.col(col), F.lit(0)).alias(col)))


def amount_identity_broken(amount: str, qty: str, price: str) -> Column:
    a, q, p = F.col(amount), F.col(qty), F.col(price)
    return (a.isNull() | q.isNull() | p.isNull() | (a <= 0) | (q <= 0) | (p <= 0)
            | (a != q * p))


def check_amount_identity(df: DataFrame, amount: str, qty: str, price: str) -> DataFrame:
    """Distinct (amount, qty, price) triples breaking amount = qty * price or
    holding NULL or non-positive values."""
    return (df.where(amount_identity_broken(amount, qty, price))
            .select(amount, qty, price).distinct())


def check_date_range(df: DataFrame, col: str, lo: _dt.date, hi: _dt.date) -> DataFrame:
    """Distinct dates before ``lo`` or after ``hi``; the bounds and NULL pass."""
    c = F.col(col)
    return df.where((c < F.lit(lo)) | (c > F.lit(hi))).select(col).distinct()


def value_profile(df: DataFrame, col: str, table_name: str, column_name: str) -> DataFrame:
    """Every distinct value of ``col`` (exact comparison, NULL a value of its
    own) with its row count."""
    return (df.groupBy(F.col(col).alias("value")).agg(F.count(F.lit(1)).alias("value_count"))
            .select(F.lit(table_name).alias("table_name"), F.lit(column_name).alias("column_name"),
                    "value", "value_count"))


WHOLE_NUMBERS = ("tinyint", "smallint", "int", "bigint")


def check_references(fact: DataFrame, dims: Sequence[tuple[DataFrame, str, str]],
                     keep: Sequence[str]) -> DataFrame:
    """Fact rows whose key matches no row of some dimension; ``dims`` are
    (dimension, key, flag_name).  A row missing several dimensions appears
    once, with one boolean flag per dimension.

    Each dimension contributes only its distinct keys, so the fact is never
    multiplied by repeated dimension keys.  Of whole numbers, 64 neighbours form
    one row with a bit for each key that exists.  Gap-free keys are then few enough
    rows to be broadcast for tens of millions of members, and the fact need not be
    shuffled.
    """
    out = fact
    flags = []
    for dim, key, flag in dims:
        if dict(dim.dtypes)[key] in WHOLE_NUMBERS and dict(fact.dtypes)[key] in WHOLE_NUMBERS:
            number = F.col(key).cast("bigint")
            block, place = F.shiftright(number, 6), number.bitwiseAND(F.lit(63)).cast("int")
        else:
            block, place = F.col(key), F.lit(0)
        keys = (dim.where(F.col(key).isNotNull()).groupBy(block.alias("_block"))
                .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), place)).alias("_exist")))
        out = out.join(keys, block == F.col("_block"), "left")
        out = out.withColumn(flag, F.coalesce(F.getbit("_exist", place) == 0, F.lit(True))).drop("_block", "_exist")
        flags.append(F.col(flag))
    cond = flags[0]
    for f in flags[1:]:
        cond = cond | f
    return out.where(cond).select(*keep, *[d[2] for d in dims])


def _sortable(column: str, kind: str) -> Column:
    """Text whose byte order is the order of the column's values."""
    c = F.col(column)
    if kind == "string":
        return c
    if kind == "boolean":
        return c.cast("int").cast("string")
    number = F.unix_date(c) if kind == "date" else c
    # With the sign bit turned over, negative numbers come first.
    return F.lpad(F.hex(number.cast("bigint").bitwiseXOR(F.lit(-2**63))), 16, "0")


def sorted_report(findings: Mapping[str, DataFrame]) -> DataFrame:
    """All rows of the named tables of findings as one report: ``check_name``,
    ``position`` (from 1 without gaps in each check) and ``values``, the row's
    columns as text.  Rows ascend by their columns from left to right, numbers
    and dates by value, text by code point, NULL first.

    The rows of all checks are sorted together over many tasks, so a check that
    finds half of a large table needs no task of its own.  They are kept first,
    as sorting reads them twice and finding them may cost far more.  Columns may be
    texts, integers, dates and booleans."""
    parts = [df.select(F.lit(name).alias("check_name"), F.array(*[_sortable(c, kind) for c, kind in df.dtypes]).alias("_order"),
                       F.array(*[F.col(c).cast("string") for c in df.columns]).alias("values"))
             for name, df in findings.items()]
    found = freeze(reduce(DataFrame.unionByName, parts))
    numbered = assign_surrogate_keys(found, [F.col("check_name"), F.col("_order")], "_row")
    starts = numbered.groupBy(F.col("check_name").alias("_check")).agg(F.min("_row").alias("_first"))
    return (numbered.join(F.broadcast(starts), F.col("check_name") == F.col("_check"))
            .select("check_name", (F.col("_row") - F.col("_first") + 1).alias("position"), "values"))
