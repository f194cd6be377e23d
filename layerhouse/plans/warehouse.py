"""Jobs over one folder of delivered extracts.

Each job takes ``(spark, source_dir)`` and returns a lazy DataFrame.  The
silver and gold layers are derived in memory from the extracts, exactly as
the loads store them, so a job can run without a stored warehouse.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerhouse.functions import cleansing as C
from layerhouse.plans import gold as G
from layerhouse.plans import silver as S
from layerhouse.sources.extracts import read_source, read_sources


def bronze_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return read_sources(spark, source_dir)


def silver_tables(spark: SparkSession, source_dir: str,
                  at: _dt.datetime | None = None) -> dict[str, DataFrame]:
    return S.build_silver(bronze_tables(spark, source_dir), at)


def gold_tables(spark: SparkSession, source_dir: str,
                at: _dt.datetime | None = None) -> dict[str, DataFrame]:
    return G.build_gold(silver_tables(spark, source_dir, at))


def dimension_rows(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(silver sales, product rows, customer rows): the star's inputs with
    the dimensions not yet numbered."""
    s = silver_tables(spark, source_dir)
    products = G.product_rows(s["crm_prd_info"], s["erp_px_cat_g1v2"])
    customers = G.customer_rows(s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"])
    return s["crm_sales_details"], products, customers


def star_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """The star join's rows, read by natural keys (see
    ``gold.star_rows_by_natural_keys``)."""
    return G.star_rows_by_natural_keys(*dimension_rows(spark, source_dir))


# -- silver ---------------------------------------------------------------
def silver_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.silver_customers(read_source(spark, source_dir, "crm_cust_info"))


def silver_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.silver_products(read_source(spark, source_dir, "crm_prd_info"))


def silver_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.silver_sales(read_source(spark, source_dir, "crm_sales_details"))


def silver_demographics(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.silver_demographics(read_source(spark, source_dir, "erp_cust_az12"))


def silver_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.silver_locations(read_source(spark, source_dir, "erp_loc_a101"))


def silver_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.silver_categories(read_source(spark, source_dir, "erp_px_cat_g1v2"))


# -- gold -----------------------------------------------------------------
def dim_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    s = silver_tables(spark, source_dir)
    return G.dim_customers(s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"])


def dim_products(spark: SparkSession, source_dir: str) -> DataFrame:
    s = silver_tables(spark, source_dir)
    return G.dim_products(s["crm_prd_info"], s["erp_px_cat_g1v2"])


def fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return gold_tables(spark, source_dir)["fact_sales"]


def star_join_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return star_rows(spark, source_dir)


def revenue_by_category_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, units and sales lines per (category, country) over the star;
    rows multiplied by dimension fan-out count each time."""
    return category_country_revenue_preaggregated(*dimension_rows(spark, source_dir))


def category_country_revenue_preaggregated(sales: DataFrame, products: DataFrame,
                                           customers: DataFrame) -> DataFrame:
    """The same report with sales summed per (product, customer) before the
    dimension joins.  Sums survive fan-out unchanged (each matching
    dimension row receives the whole partial sum), so the joins see one row
    per product and customer pair instead of one per sales line, and the
    hot reseller account is combined map-side before any shuffle."""
    partial = (sales.groupBy(C.text_key("sls_prd_key").alias("_pk"), F.col("sls_cust_id").alias("_cid"))
               .agg(F.sum("sls_sales").cast("bigint").alias("_s"),
                    F.sum("sls_quantity").cast("bigint").alias("_q"),
                    F.count(F.lit(1)).alias("_n")))
    p = products.select(C.text_key("product_number").alias("_ppk"), "category")
    c = customers.select(F.col("customer_id").alias("_ccid"), "country")
    joined = (partial.join(p, F.col("_pk") == F.col("_ppk"), "left")
              .join(c, F.col("_cid") == F.col("_ccid"), "left"))
    return joined.groupBy("category", "country").agg(
        F.sum("_s").cast("bigint").alias("total_sales"),
        F.sum("_q").cast("bigint").alias("total_quantity"),
        F.sum("_n").cast("bigint").alias("line_count"))


def category_country_revenue(star: DataFrame) -> DataFrame:
    return star.groupBy("category", "country").agg(
        F.sum("sales").cast("bigint").alias("total_sales"),
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        F.count(F.lit(1)).alias("line_count"),
    )
