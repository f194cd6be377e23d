"""Approximate aggregates for dashboards over very large sales volumes.

* Distinct buying customers per month: one theta sketch per month, merged
  map-side.  It is exact up to its nominal size and estimates beyond.
* Revenue quantiles per category: Greenwald-Khanna summaries
  (``percentile_approx``) with a rank error of 1/accuracy of the group size.
* Products with the most lines: exact per-product counts (a partial
  aggregation, one row per product per task) and a distributed top-k, which
  is already cheaper than maintaining a heavy-hitter sketch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerhouse.functions.cleansing import text_key
from layerhouse.plans import warehouse as W
from layerhouse.sources.extracts import read_source

# Log2 of the customers that a month's sketch holds before it estimates.
SKETCH_SIZE_LOG2 = 14
# Rank accuracy of the quantile summaries: error at most n / accuracy.
QUANTILE_ACCURACY = 10000


def distinct_customers_by_month_of(sales: DataFrame) -> DataFrame:
    lines = (sales.where(F.col("sls_order_dt").isNotNull() & F.col("sls_cust_id").isNotNull())
             .select(F.trunc("sls_order_dt", "month").alias("order_month"), "sls_cust_id"))
    sketch = F.theta_sketch_agg("sls_cust_id", SKETCH_SIZE_LOG2)
    return lines.groupBy("order_month").agg(
        F.theta_sketch_estimate(sketch).cast("bigint").alias("approx_customers"))


def approx_distinct_customers_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct buying customers per order month."""
    return distinct_customers_by_month_of(W.silver_sales(spark, source_dir))


def sales_quantiles_of(star: DataFrame) -> DataFrame:
    q = F.percentile_approx("sales", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (star.where(F.col("sales").isNotNull()).groupBy("category")
            .agg(F.count(F.lit(1)).alias("line_count"), q.alias("_q"))
            .select("category", "line_count", F.col("_q")[0].cast("int").alias("p50"),
                    F.col("_q")[1].cast("int").alias("p90"), F.col("_q")[2].cast("int").alias("p99")))


def approx_sales_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of line revenue per category."""
    return sales_quantiles_of(W.star_rows(spark, source_dir))


def top_products_of(crm_sales_details: DataFrame, k: int = 20) -> DataFrame:
    counts = (crm_sales_details.where(F.col("sls_prd_key").isNotNull())
              .groupBy(text_key("sls_prd_key").alias("product"))
              .agg(F.count(F.lit(1)).alias("approx_lines")))
    return counts.orderBy(F.desc("approx_lines"), "product").limit(k)


def approx_top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """The twenty products with the most sales lines."""
    return top_products_of(read_source(spark, source_dir, "crm_sales_details"))
