"""Generic column operators: each takes a DataFrame and column names and
returns a DataFrame, built from one projection or filter, so a chain of them
still compiles into a single whole-stage-codegen stage with no shuffle."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerhouse.functions import cleansing as C


def project(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Select, order and rename columns: ``{new_name: old_name}``."""
    return df.select(*[F.col(old).alias(new) for new, old in mapping.items()])


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows whose keys are all non-NULL.  Written as ``IS NOT NULL``
    predicates, which reach the Parquet scan as pushed filters (``dropna``
    plans a predicate the scan cannot use)."""
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return df.where(cond)


def trim_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Outer spaces removed (tabs and other white space kept)."""
    return df.withColumns({c: F.trim(F.col(c)) for c in cols})


def fill_missing(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})


def standardize(df: DataFrame, col: str, mapping: Mapping[str, str], otherwise: str) -> DataFrame:
    """Decode ``col`` by its trimmed, upper-cased value; anything else gives
    ``otherwise``."""
    return df.withColumn(col, C.decode(col, dict(mapping), otherwise))


def split_composite_key(df: DataFrame, col: str, category_col: str = "cat_id") -> DataFrame:
    """Category id from characters 1-5 (``-`` read as ``_``), and the rest
    of the key from character 7, by position."""
    return df.withColumns({category_col: C.category_id(col), col: C.product_number(col)})


def strip_key_prefix(df: DataFrame, col: str) -> DataFrame:
    return df.withColumn(col, C.strip_nas_prefix(col))


def remove_key_separators(df: DataFrame, col: str) -> DataFrame:
    return df.withColumn(col, C.remove_hyphens(col))


def parse_int_dates(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """yyyyMMdd integers to dates; implausible values give NULL."""
    return df.withColumns({c: C.int_date(c) for c in cols})


def repair_sales(df: DataFrame, amount: str, qty: str, price: str) -> DataFrame:
    """Amount and price repaired from each other in one projection, so both
    read the raw row (applying them one after the other would not)."""
    return df.withColumns({amount: C.repaired_amount(amount, qty, price),
                           price: C.repaired_price(amount, qty, price)})


def prefer_source(df: DataFrame, out: str, primary: str, fallback: str, sentinel: str) -> DataFrame:
    return df.withColumn(out, C.prefer(primary, fallback, sentinel))


def distinct_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """The domain of ``cols``: every distinct combination, NULL a value."""
    return df.select(*cols).distinct()
