"""Silver builds: one cleaned table from each bronze table.

Each build is a pure ``DataFrame -> DataFrame`` function over its bronze
table.  Only the customer build shuffles (one row kept per customer id) and
the product build (validity ranges per product key); sales and the three
ERP builds are single projections that stay in the scan's stage.
"""

from __future__ import annotations

import datetime as _dt
import threading
from collections.abc import Callable, Iterator, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerhouse.functions import cleansing as C
from layerhouse.operators import columns as O
from layerhouse.operators.dedup import latest_per_key
from layerhouse.operators.history import derive_end_dates

CUSTOMER_COLUMNS = ["cst_id", "cst_key", "cst_firstname", "cst_lastname",
                    "cst_marital_status", "cst_gndr", "cst_create_date"]
PRODUCT_COLUMNS = ["prd_id", "cat_id", "prd_key", "prd_nm", "prd_cost", "prd_line",
                   "prd_start_dt", "prd_end_dt"]
SALES_COLUMNS = ["sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt", "sls_ship_dt",
                 "sls_due_dt", "sls_sales", "sls_quantity", "sls_price"]
DEMOGRAPHIC_COLUMNS = ["cid", "bdate", "gen"]
LOCATION_COLUMNS = ["cid", "cntry"]
CATEGORY_COLUMNS = ["id", "cat", "subcat", "maintenance"]
# Versions of one product with equal start dates are ordered by these raw
# columns, so rebuilt end dates are reproducible.
VERSION_TIEBREAK = ["prd_id", "prd_key", "prd_nm", "prd_cost", "prd_line"]


def clean_customer_attributes(df: DataFrame) -> DataFrame:
    """Names trimmed (tabs kept), marital status and gender decoded."""
    df = O.trim_columns(df, ["cst_firstname", "cst_lastname"])
    df = O.standardize(df, "cst_marital_status", C.MARITAL_STATUS_LABELS, C.UNKNOWN_CUSTOMER)
    return O.standardize(df, "cst_gndr", C.GENDER_LABELS, C.UNKNOWN_CUSTOMER)


def silver_customers(crm_cust_info: DataFrame) -> DataFrame:
    """Drop NULL ids, keep the newest row per customer id (NULL create date
    lowest; ties go to the latest delivery), then clean attributes."""
    raw = O.drop_null_keys(crm_cust_info, ["cst_id"])
    has_ts = "extract_ts" in raw.columns
    order = [F.col("cst_create_date")] + ([F.col("extract_ts")] if has_ts else [])
    latest = latest_per_key(raw, ["cst_id"], order)
    return clean_customer_attributes(latest).select(*CUSTOMER_COLUMNS)


def silver_products(crm_prd_info: DataFrame) -> DataFrame:
    """Every version kept.  End dates are rebuilt per raw product key (equal
    ignoring case and trailing spaces) before the key is split, so a product
    whose category changes keeps one history."""
    with_end = derive_end_dates(crm_prd_info.drop("prd_end_dt"), C.text_key("prd_key"),
                                "prd_start_dt", VERSION_TIEBREAK, end="prd_end_dt")
    split = O.split_composite_key(with_end, "prd_key", "cat_id")
    filled = O.fill_missing(split, {"prd_cost": 0})
    return O.standardize(filled, "prd_line", C.PRODUCT_LINE_LABELS, C.UNKNOWN).select(*PRODUCT_COLUMNS)


def silver_sales_columns() -> dict:
    """The cleaned sales columns.  Both repairs read the raw row, so they are
    computed together in one projection."""
    return {
        "sls_ord_num": F.col("sls_ord_num"),
        "sls_prd_key": F.col("sls_prd_key"),
        "sls_cust_id": F.col("sls_cust_id"),
        "sls_order_dt": C.int_date("sls_order_dt"),
        "sls_ship_dt": C.int_date("sls_ship_dt"),
        "sls_due_dt": C.int_date("sls_due_dt"),
        "sls_sales": C.repaired_amount("sls_sales", "sls_quantity", "sls_price"),
        "sls_quantity": F.col("sls_quantity"),
        "sls_price": C.repaired_price("sls_sales", "sls_quantity", "sls_price"),
    }


def silver_sales(crm_sales_details: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Dates parsed, amount and price repaired from each other; ``keep``
    names raw columns to carry along (such as ``extract_ts``)."""
    cols = [v.alias(k) for k, v in silver_sales_columns().items()]
    return crm_sales_details.select(*cols, *keep)


def silver_demographics(erp_cust_az12: DataFrame) -> DataFrame:
    stripped = O.strip_key_prefix(erp_cust_az12, "cid")
    return stripped.withColumn("gen", C.erp_gender("gen")).select(*DEMOGRAPHIC_COLUMNS)


def silver_locations(erp_loc_a101: DataFrame) -> DataFrame:
    dehyphenated = O.remove_key_separators(erp_loc_a101, "cid")
    return dehyphenated.withColumn("cntry", C.country("cntry")).select(*LOCATION_COLUMNS)


def silver_categories(erp_px_cat_g1v2: DataFrame) -> DataFrame:
    return erp_px_cat_g1v2.select(*CATEGORY_COLUMNS)


BUILDS = {
    "crm_cust_info": silver_customers,
    "crm_prd_info": silver_products,
    "crm_sales_details": silver_sales,
    "erp_cust_az12": silver_demographics,
    "erp_loc_a101": silver_locations,
    "erp_px_cat_g1v2": silver_categories,
}


def stamp_load_time(df: DataFrame, at: _dt.datetime | None = None) -> DataFrame:
    """Adds ``dwh_create_date``: ``at`` if given, else the session's local
    time, one value for every row of the query."""
    stamp = (F.lit(at.isoformat(sep=" ")).cast("timestamp_ntz") if at is not None
             else F.localtimestamp())
    return df.withColumn("dwh_create_date", stamp)


class LazyTables(Mapping):
    """Tables by name, each built on first access.  Some builds freeze
    their input (a Spark job), so a caller that needs two tables does not
    pay for the other four."""

    def __init__(self, builders: dict[str, Callable[[], DataFrame]]):
        self._builders = builders
        self._built: dict[str, DataFrame] = {}
        self._lock = threading.Lock()

    def __getitem__(self, name: str) -> DataFrame:
        with self._lock:
            if name not in self._built:
                self._built[name] = self._builders[name]()
            return self._built[name]

    def __iter__(self) -> Iterator[str]:
        return iter(self._builders)

    def __len__(self) -> int:
        return len(self._builders)


def build_silver(bronze: Mapping[str, DataFrame], at: _dt.datetime | None = None) -> LazyTables:
    """All six silver tables, stamped with one load time."""
    at = at or run_time()

    def builder(name: str, build: Callable[[DataFrame], DataFrame]) -> Callable[[], DataFrame]:
        return lambda: stamp_load_time(build(bronze[name]), at)

    return LazyTables({name: builder(name, build) for name, build in BUILDS.items()})


def run_time() -> _dt.datetime:
    """The load time of a run, as a naive UTC timestamp."""
    return _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None, microsecond=0)
