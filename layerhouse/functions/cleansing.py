"""Column expressions that clean CRM and ERP values.

Every function here takes and returns a ``Column`` built from Spark's
built-in functions, so the cleaning runs inside whole-stage codegen and
never leaves the JVM.  Column arguments may be a ``Column`` or a name.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Labels for unknown values.  Customers use the lower-case form, products
# and ERP values the upper-case one; both spellings are part of the output.
UNKNOWN_CUSTOMER = "n/a"
UNKNOWN = "N/A"

# Marital status codes and their labels.
MARITAL_STATUS_LABELS = {"S": "Single", "M": "Married"}
# Gender codes and their labels (CRM and ERP use the same two codes).
GENDER_LABELS = {"F": "Female", "M": "Male"}
# Product line codes and their labels.
PRODUCT_LINE_LABELS = {"M": "Mountains", "S": "Other Sales", "R": "Road", "T": "Touring"}
# Country codes that are recoded to a name; every other value is kept
# trimmed and upper-cased.
COUNTRY_CODES = {"DE": "GERMANY", "US": "UNITED STATES", "USA": "UNITED STATES"}

# Plausible range of raw yyyyMMdd integers, inclusive.
RAW_DATE_MIN = 19000101
RAW_DATE_MAX = 20500101
# Earliest plausible birth date.
BIRTH_DATE_MIN = _dt.date(1924, 1, 1)


def col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm(c: ColumnOrName) -> Column:
    """Value with outer spaces removed and upper-cased (tabs are kept)."""
    return F.upper(F.trim(col(c)))


def text_key(c: ColumnOrName) -> Column:
    """Join key for text that must compare equal ignoring case and trailing
    spaces while leading spaces still matter."""
    return F.upper(F.rtrim(col(c)))


def decode(c: ColumnOrName, labels: dict[str, str], otherwise: Column | str) -> Column:
    """Map the normalised value through ``labels``; anything else, NULL
    included, gives ``otherwise``."""
    n = norm(c)
    out = None
    for code, label in labels.items():
        out = (F.when(n == code, F.lit(label)) if out is None
               else out.when(n == code, F.lit(label)))
    fallback = F.lit(otherwise) if isinstance(otherwise, str) else otherwise
    return out.otherwise(fallback)


def marital_status(c: ColumnOrName) -> Column:
    """``S`` → Single, ``M`` → Married, anything else → ``n/a``."""
    return decode(c, MARITAL_STATUS_LABELS, UNKNOWN_CUSTOMER)


def crm_gender(c: ColumnOrName) -> Column:
    """CRM rule: ``F``/``M`` codes only; even the word ``Female`` → ``n/a``."""
    return decode(c, GENDER_LABELS, UNKNOWN_CUSTOMER)


def product_line(c: ColumnOrName) -> Column:
    return decode(c, PRODUCT_LINE_LABELS, UNKNOWN)


def erp_gender(c: ColumnOrName) -> Column:
    """ERP rule: codes decoded, NULL or blank → ``N/A``, anything else kept
    trimmed with its case."""
    c = col(c)
    n = norm(c)
    blank = c.isNull() | (n == "")
    return F.when(blank, F.lit(UNKNOWN)).otherwise(decode(c, GENDER_LABELS, F.trim(c)))


def country(c: ColumnOrName) -> Column:
    """Country codes recoded to names; NULL or blank → ``N/A``; anything
    else trimmed and upper-cased."""
    c = col(c)
    n = norm(c)
    out = F.when(c.isNull() | (n == ""), F.lit(UNKNOWN))
    for code, name in COUNTRY_CODES.items():
        out = out.when(n == code, F.lit(name))
    return out.otherwise(n)


def category_id(product_key: ColumnOrName) -> Column:
    """Characters 1-5 of the raw product key, ``-`` read as ``_``."""
    return F.translate(F.substring(col(product_key), 1, 5), "-", "_")


def product_number(product_key: ColumnOrName) -> Column:
    """The raw product key from its seventh character on."""
    return F.substring(col(product_key), 7, 2147483647)


def strip_nas_prefix(c: ColumnOrName) -> Column:
    """If the trimmed, upper-cased id starts with ``NAS``, drop the first
    three raw characters (so a leading space shifts the cut); otherwise trim."""
    c = col(c)
    return F.when(norm(c).startswith("NAS"), F.substring(c, 4, 2147483647)).otherwise(F.trim(c))


def remove_hyphens(c: ColumnOrName) -> Column:
    return F.replace(col(c), F.lit("-"), F.lit(""))


def int_date(c: ColumnOrName) -> Column:
    """Date from a ``yyyyMMdd`` integer.  NULL, 0, text that is not eight
    characters long (a minus sign counts) or no calendar date give NULL.

    Works on the digits arithmetically: an eight-digit positive number whose
    month is 1-12 and whose day fits that month.  This avoids a text
    formatter per row and matches parsing the decimal text as yyyyMMdd."""
    v = col(c)
    year = (v / 10000).cast("int")
    month = (v / 100).cast("int") % 100
    day = v % 100
    plausible = (v >= 10000101) & (v <= 99991231) & (month >= 1) & (month <= 12) & (day >= 1)
    month_end = F.dayofmonth(F.last_day(F.when(plausible, F.make_date(year, month, F.lit(1)))))
    return F.when(plausible & (day <= month_end), F.make_date(year, month, day))


def int_date_violation(c: ColumnOrName) -> Column:
    """True where a raw ``yyyyMMdd`` integer is implausible: at most 0, not
    eight characters, or outside the plausible range.  NULL passes."""
    c = col(c)
    return ((c <= 0) | (F.length(c.cast("string")) != 8)
            | (c > RAW_DATE_MAX) | (c < RAW_DATE_MIN))


def repaired_amount(amount: ColumnOrName, qty: ColumnOrName, price: ColumnOrName) -> Column:
    """Amount replaced by ``qty * |price|`` when it is NULL, at most 0 or
    differs from that product.  Reads raw values only."""
    a, e = col(amount), col(qty) * F.abs(col(price))
    bad = a.isNull() | (a <= 0) | (e.isNotNull() & (a != e))
    return F.when(bad, e).otherwise(a)


def repaired_price(amount: ColumnOrName, qty: ColumnOrName, price: ColumnOrName) -> Column:
    """Price kept if above 0, otherwise raw amount over quantity truncated
    toward zero (NULL for quantity 0 or NULL operands).  Reads raw values."""
    p = col(price)
    derived = F.call_function("div", col(amount), F.nullif(col(qty), F.lit(0))).cast("int")
    return F.when(p > 0, p).otherwise(derived)


def prefer(primary: ColumnOrName, fallback: ColumnOrName, sentinel: str) -> Column:
    """``primary`` unless it equals ``sentinel``, else ``fallback`` (even NULL)."""
    p = col(primary)
    return F.when(p != sentinel, p).otherwise(col(fallback))


def leading_space(c: ColumnOrName) -> Column:
    """True where text starts with a space: it differs from its trimmed form
    under a comparison that ignores trailing spaces."""
    return col(c).startswith(" ")


def age_band(birth: ColumnOrName, on: ColumnOrName) -> Column:
    """Age band from whole years between ``birth`` and ``on``."""
    b, d = col(birth), col(on)
    years = (F.year(d) - F.year(b)
             - F.when((F.month(d) < F.month(b))
                      | ((F.month(d) == F.month(b)) & (F.dayofmonth(d) < F.dayofmonth(b))), 1)
             .otherwise(0))
    return (F.when(b.isNull() | d.isNull() | (years < 0), F.lit("unknown"))
            .when(years < 25, F.lit("<25"))
            .when(years < 35, F.lit("25-34"))
            .when(years < 45, F.lit("35-44"))
            .when(years < 55, F.lit("45-54"))
            .when(years < 65, F.lit("55-64"))
            .otherwise(F.lit("65+")))
