"""Monthly reports that tie sales figures together: from the raw extract to the
star, from the first figures of a month to its last, and from what was ordered
to what was shipped on time.

The star repeats a line for every dimension row that it matches.  Lines are
therefore summed per product, customer and month first, and these few rows are
multiplied by the number of matches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layerhouse.functions.cleansing import text_key
from layerhouse.plans import silver as S
from layerhouse.plans import warehouse as W
from layerhouse.plans.statements import over_layers
from layerhouse.sources import schemas
from layerhouse.sources.extracts import extract_path, read_parquet_extract, read_source


def _total(value: Column | str) -> Column:
    return F.coalesce(F.sum(value), F.lit(0)).cast("bigint")


def _month(c: str) -> Column:
    return F.trunc(F.col(c), "month")


def _matches(rows: DataFrame, key: Column, name: str, *also: str) -> DataFrame:
    """How many rows of a dimension have each natural key, which NULL is none of."""
    return rows.where(key.isNotNull()).groupBy(key.alias(f"_{name}"), *also).agg(F.count(F.lit(1)).alias(name))


# -- deliveries by their due date --------------------------------------------------
def shipping_sla_of(sales: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Rows of the star per customer country and order month, each either
    shipped on time, shipped late, not shipped, or shipped without a due date."""
    kinds = {
        "on_time_lines": "sls_ship_dt <= sls_due_dt", "late_lines": "sls_ship_dt > sls_due_dt",
        "unshipped_lines": "sls_ship_dt IS NULL",
        "no_due_date_lines": "sls_ship_dt IS NOT NULL AND sls_due_dt IS NULL"}
    counts = {"line_count": F.count(F.lit(1))} | {k: F.count_if(F.expr(v)) for k, v in kinds.items()}
    summed = sales.groupBy(text_key("sls_prd_key").alias("product"), "sls_cust_id",
                           _month("sls_order_dt").alias("order_month")).agg(*[v.alias(k) for k, v in counts.items()])
    p = _matches(products, text_key("product_number"), "products")
    c = _matches(customers, F.col("customer_id"), "customers", "country")
    times = F.coalesce("products", F.lit(1)) * F.coalesce("customers", F.lit(1))
    due = F.col("on_time_lines") + F.col("late_lines") + F.col("unshipped_lines")
    return (summed.join(p, F.col("product") == F.col("_products"), "left")
            .join(c, F.col("sls_cust_id") == F.col("_customers"), "left")
            .groupBy("country", "order_month").agg(*[_total(F.col(k) * times).alias(k) for k in counts])
            .withColumn("on_time_share", F.when(due != 0, F.col("on_time_lines") / due)))


def shipping_sla_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """How reliably each country's orders, back orders included, ship by their due date."""
    _, products, customers = W.dimension_rows(spark, source_dir)
    back = read_parquet_extract(spark, extract_path(source_dir, "crm_backorders"), schemas.BRONZE["crm_sales_details"])
    lines = read_source(spark, source_dir, "crm_sales_details").unionByName(back)
    return shipping_sla_of(S.silver_sales(lines), products, customers)


SHIPPING_SLA_BY_COUNTRY_SQL = over_layers("""
SELECT country, order_month, line_count, on_time_lines, late_lines, unshipped_lines, no_due_date_lines,
       on_time_lines / nullif(on_time_lines + late_lines + unshipped_lines, 0) AS on_time_share
FROM (SELECT c.country, CAST(date_trunc('month', f.order_date) AS DATE) AS order_month, count(*) AS line_count,
             count(*) FILTER (shipping_date <= due_date) AS on_time_lines,
             count(*) FILTER (shipping_date > due_date) AS late_lines,
             count(*) FILTER (shipping_date IS NULL) AS unshipped_lines,
             count(*) FILTER (shipping_date IS NOT NULL AND due_date IS NULL) AS no_due_date_lines
      FROM fact_sales f LEFT JOIN dim_customers c ON c.customer_key = f.customer_key GROUP BY ALL)
""").replace("FROM crm_sales_details", "FROM (FROM crm_sales_details UNION ALL FROM crm_backorders)")


# -- figures that grow as late lines arrive ----------------------------------------
def revenue_restatement_of(raw_sales: DataFrame) -> DataFrame:
    """Per order month and month of arrival: new lines and revenue, and the
    revenue known by then.  A line counts when it first arrives."""
    lines = raw_sales.groupBy(*S.SALES_COLUMNS).agg(F.min("extract_ts").alias("first_extract_ts"))
    new = (S.silver_sales(lines, ("first_extract_ts",)).where("sls_order_dt IS NOT NULL")
           .groupBy(_month("sls_order_dt").alias("order_month"), _month("first_extract_ts").alias("arrival_month"))
           .agg(F.count(F.lit(1)).alias("new_lines"), _total("sls_sales").alias("new_revenue")))
    # One row for each month of arrival: the calendar bounds these groups.
    month = Window.partitionBy("order_month")
    final = F.sum("new_revenue").over(month)
    return (new.withColumn("known_revenue", F.sum("new_revenue").over(month.orderBy("arrival_month")))
            .withColumn("known_share", F.when(final != 0, F.col("known_revenue") / final)))


def revenue_restatement_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """How each order month's revenue grew after the month ended."""
    return revenue_restatement_of(read_source(spark, source_dir, "crm_sales_details"))


REVENUE_RESTATEMENT_BY_MONTH_SQL = over_layers("""
, monthly AS (
  SELECT CAST(date_trunc('month', sls_order_dt) AS DATE) AS order_month,
         CAST(date_trunc('month', first_extract_ts) AS DATE) AS arrival_month,
         count(*) AS new_lines, CAST(coalesce(sum(sls_sales), 0) AS BIGINT) AS new_revenue
  FROM silver_sales WHERE sls_order_dt IS NOT NULL GROUP BY ALL)
SELECT a.*, CAST(sum(b.new_revenue) FILTER (b.arrival_month <= a.arrival_month) AS BIGINT) AS known_revenue,
       sum(b.new_revenue) FILTER (b.arrival_month <= a.arrival_month) / nullif(sum(b.new_revenue), 0) AS known_share
FROM monthly a JOIN monthly b USING (order_month) GROUP BY ALL
""").replace(" AS sls_price\nFROM crm_sales_details", """ AS sls_price, first_extract_ts
FROM (SELECT * EXCLUDE extract_ts, min(extract_ts) AS first_extract_ts FROM crm_sales_details GROUP BY ALL)""")


# -- from the raw extract to the star ----------------------------------------------
def revenue_bridge_of(raw_sales: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Per order month: raw revenue, what repairs and repeated matches change,
    and the star's revenue.  The parts from repeated lines and from unmatched
    ones are shown besides."""
    lines = (raw_sales.groupBy(*S.SALES_COLUMNS).agg(F.count(F.lit(1)).alias("times"))
             .withColumn("raw", F.col("sls_sales").cast("bigint")))
    silver = S.silver_sales(lines, ("times", "raw")).withColumn("sales", F.col("sls_sales").cast("bigint"))
    summed = silver.groupBy(text_key("sls_prd_key").alias("product"), "sls_cust_id",
                            _month("sls_order_dt").alias("order_month")).agg(
        _total(F.col("raw") * F.col("times")).alias("raw"), _total(F.col("sales") * F.col("times")).alias("silver"),
        _total(F.col("sales") * (F.col("times") - 1)).alias("repeated"))
    p = _matches(products, text_key("product_number"), "products")
    c = _matches(customers, F.col("customer_id"), "customers")
    star = F.col("silver") * F.coalesce("products", F.lit(1)) * F.coalesce("customers", F.lit(1))
    unmatched = F.col("products").isNull() | F.col("customers").isNull()
    return (summed.join(p, F.col("product") == F.col("_products"), "left")
            .join(c, F.col("sls_cust_id") == F.col("_customers"), "left")
            .groupBy("order_month").agg(
                _total("raw").alias("raw_revenue"), _total(F.col("silver") - F.col("raw")).alias("repair_change"),
                _total(star - F.col("silver")).alias("fan_out_change"), _total(star).alias("star_revenue"),
                _total("repeated").alias("repeat_revenue"),
                _total(F.when(unmatched, star)).alias("unmatched_revenue")))


def revenue_bridge_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Why revenue in the star differs from revenue in the source system."""
    _, products, customers = W.dimension_rows(spark, source_dir)
    return revenue_bridge_of(read_source(spark, source_dir, "crm_sales_details"), products, customers)


REVENUE_BRIDGE_BY_MONTH_SQL = over_layers("""
, raw AS (
  SELECT CAST(date_trunc('month', sls_order_dt) AS DATE) AS order_month, coalesce(sum(raw_sales), 0) AS raw_revenue,
         coalesce(sum(sls_sales), 0) AS silver_revenue,
         coalesce(sum(sls_sales) FILTER (copy > 1), 0) AS repeat_revenue
  FROM silver_sales GROUP BY 1),
star AS (
  SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month, coalesce(sum(sales), 0) AS star_revenue,
         coalesce(sum(sales) FILTER (product_key IS NULL OR customer_key IS NULL), 0) AS unmatched_revenue
  FROM fact_sales GROUP BY 1)
SELECT order_month, CAST(COLUMNS(* EXCLUDE order_month) AS BIGINT)
FROM (SELECT raw.order_month, raw_revenue, silver_revenue - raw_revenue AS repair_change,
             star_revenue - silver_revenue AS fan_out_change, star_revenue, repeat_revenue, unmatched_revenue
      FROM raw JOIN star ON raw.order_month IS NOT DISTINCT FROM star.order_month)
""").replace(" AS sls_price\nFROM crm_sales_details", """ AS sls_price, raw_sales, copy
FROM (SELECT *, sls_sales AS raw_sales, row_number() OVER (PARTITION BY sls_ord_num, sls_prd_key, sls_cust_id,
        sls_order_dt, sls_ship_dt, sls_due_dt, sls_sales, sls_quantity, sls_price) AS copy FROM crm_sales_details)""")
