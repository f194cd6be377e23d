"""Reports over the cleaned sales lines and the star schema.

Every report is an aggregation planned by Spark: partial aggregation before
each shuffle, no per-row Python.  Windows appear only where their groups are
bounded by the calendar (days of one year, a customer's distinct order
days, product versions); ranks inside large groups (customers of a country,
products of a category) use ``operators.ranking``.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layerhouse.functions import cleansing as C
from layerhouse.operators.dedup import latest_per_key
from layerhouse.operators.history import current_versions, previous_in_group
from layerhouse.operators.joins import anti_join_text, busy_keys, left_join_spread, left_join_text
from layerhouse.operators.ranking import count_beyond, rank_desc
from layerhouse.plans import gold as G
from layerhouse.plans import silver as S
from layerhouse.plans import warehouse as W
from layerhouse.plans.statements import over_layers
from layerhouse.session import freeze, scratch_path
from layerhouse.sources.extracts import read_source
from layerhouse.sources.store import Warehouse, new_run_id


def _today() -> _dt.date:
    return _dt.datetime.now(_dt.timezone.utc).date()


def _sum0(c: str) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")


def _month(c: str) -> Column:
    return F.trunc(F.col(c), "month")


def _share(part: str, total: str) -> Column:
    return F.when(F.col(total) != 0, F.col(part) / F.col(total))


# -- order and customer grain ------------------------------------------------------
def order_summary_of(sales: DataFrame) -> DataFrame:
    """One row per order.  Its few products and customers are counted as sets; distinct
    counts of two columns would make three rows of every line."""
    return (sales.where(F.col("sls_ord_num").isNotNull()).groupBy("sls_ord_num").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.size(F.collect_set(C.text_key("sls_prd_key"))).cast("bigint").alias("product_count"),
        F.sum("sls_quantity").cast("bigint").alias("units"),
        F.sum("sls_sales").cast("bigint").alias("amount"),
        F.size(F.collect_set("sls_cust_id")).cast("bigint").alias("customer_count"),
        F.min("sls_cust_id").alias("min_customer_id"),
        F.min("sls_order_dt").alias("order_date"),
        F.max("sls_ship_dt").alias("last_ship_date")))


def order_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per order number: lines, products, units, amount, customer, dates."""
    return order_summary_of(W.silver_sales(spark, source_dir))


def lifetime_value_of(customers: DataFrame, sales: DataFrame) -> DataFrame:
    per = sales.where(F.col("sls_cust_id").isNotNull()).groupBy("sls_cust_id").agg(
        F.min("sls_order_dt").alias("first_order_date"),
        F.max("sls_order_dt").alias("last_order_date"),
        F.count_distinct("sls_ord_num").alias("order_count"),
        F.count(F.lit(1)).alias("line_count"),
        F.sum("sls_quantity").cast("bigint").alias("units"),
        F.sum("sls_sales").cast("bigint").alias("revenue"))
    joined = customers.select("cst_id").join(per, F.col("cst_id") == F.col("sls_cust_id"), "left")
    return joined.select(
        "cst_id", "first_order_date", "last_order_date",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("order_count", "line_count", "units", "revenue")])


def customer_lifetime_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lifetime totals for every cleaned CRM customer, zeros without sales."""
    return lifetime_value_of(W.silver_customers(spark, source_dir), W.silver_sales(spark, source_dir))


def purchases_per_customer(customers: DataFrame, sales: DataFrame, as_of: _dt.date) -> DataFrame:
    """Recency, frequency and monetary value of each buying customer.

    Lines are summed per order and orders per customer before customers are
    looked up, so an account with a tenth of all lines needs no task of its own."""
    orders = (sales.where(F.col("sls_order_dt") <= F.lit(as_of)).where(F.col("sls_cust_id").isNotNull())
              .groupBy("sls_cust_id", "sls_ord_num")
              .agg(F.max("sls_order_dt").alias("_last"), _sum0("sls_sales").alias("_amount")))
    per = orders.groupBy(F.col("sls_cust_id").alias("cst_id")).agg(
        F.datediff(F.lit(as_of), F.max("_last")).alias("recency_days"),
        F.count("sls_ord_num").alias("frequency"),
        _sum0("_amount").alias("monetary"))
    # Spark would push a semi join down to the lines.
    return per.join(customers.select("cst_id").distinct(), "cst_id")


def rfm_of(customers: DataFrame, sales: DataFrame, as_of: _dt.date) -> DataFrame:
    # Read by the count and by each score.
    per = freeze(purchases_per_customer(customers, sales, as_of))
    n = per.count()
    scored = count_beyond(per, [], "recency_days", "_r", greater=True)
    scored = count_beyond(scored, [], "frequency", "_f", greater=False)
    scored = count_beyond(scored, [], "monetary", "_m", greater=False)

    def score(c: str) -> Column:
        return (F.floor(F.col(c) * 5 / F.lit(max(n, 1))) + 1).cast("int")

    return scored.select("cst_id", F.col("recency_days").cast("int"), "frequency", "monetary",
                         score("_r").alias("r_score"), score("_f").alias("f_score"),
                         score("_m").alias("m_score"))


def customer_rfm_scores(spark: SparkSession, source_dir: str, as_of: _dt.date | None = None) -> DataFrame:
    """Recency, frequency and monetary scores 1..5 for buying customers."""
    return rfm_of(W.silver_customers(spark, source_dir), W.silver_sales(spark, source_dir),
                  as_of or _today())


def cohorts_of(sales: DataFrame) -> DataFrame:
    lines = sales.where(F.col("sls_cust_id").isNotNull() & F.col("sls_order_dt").isNotNull())
    active = lines.select("sls_cust_id", _month("sls_order_dt").alias("month")).distinct()
    first = active.groupBy("sls_cust_id").agg(F.min("month").alias("cohort_month"))
    sizes = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    counts = (active.join(first, "sls_cust_id")
              .withColumn("months_since",
                          (F.months_between("month", "cohort_month")).cast("int"))
              .groupBy("cohort_month", "months_since").agg(F.count(F.lit(1)).alias("active_customers")))
    return (counts.join(sizes, "cohort_month")
            .select("cohort_month", "months_since", "cohort_size", "active_customers",
                    (F.col("active_customers") / F.col("cohort_size")).alias("retention")))


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers of each first-order month still buying k months later."""
    return cohorts_of(W.silver_sales(spark, source_dir))


def order_gaps_of(sales: DataFrame) -> DataFrame:
    days = (sales.where(F.col("sls_cust_id").isNotNull() & F.col("sls_order_dt").isNotNull())
            .select("sls_cust_id", "sls_order_dt").distinct())
    w = Window.partitionBy("sls_cust_id").orderBy("sls_order_dt")
    gaps = days.withColumn("_gap", F.datediff("sls_order_dt", F.lag("sls_order_dt").over(w)))
    return (gaps.groupBy("sls_cust_id").agg(
        F.count(F.lit(1)).alias("order_days"),
        F.min("sls_order_dt").alias("_first"), F.max("sls_order_dt").alias("_last"),
        F.max("_gap").alias("max_gap_days"))
        .where(F.col("order_days") >= 2)
        .select("sls_cust_id", "order_days",
                (F.datediff("_last", "_first") / (F.col("order_days") - 1)).alias("avg_gap_days"),
                F.col("max_gap_days").cast("int")))


def customer_order_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct order days per customer and the mean and longest gap."""
    return order_gaps_of(W.silver_sales(spark, source_dir))


def dormant_of(customers: DataFrame, sales: DataFrame, as_of: _dt.date) -> DataFrame:
    upto = sales.where(F.col("sls_order_dt") <= F.lit(as_of))
    recent = upto.where(F.col("sls_order_dt") > F.date_sub(F.lit(as_of), 365))
    last = upto.groupBy(F.col("sls_cust_id").alias("cst_id")).agg(
        F.max("sls_order_dt").alias("last_order_date"))
    quiet = customers.select("cst_id").join(
        recent.select(F.col("sls_cust_id").alias("cst_id")).distinct(), "cst_id", "left_anti")
    return quiet.join(last, "cst_id", "left").select("cst_id", "last_order_date")


def dormant_customers(spark: SparkSession, source_dir: str, as_of: _dt.date | None = None) -> DataFrame:
    """Customers with no order in the 365 days up to ``as_of``."""
    return dormant_of(W.silver_customers(spark, source_dir), W.silver_sales(spark, source_dir),
                      as_of or _today())


def product_cost_changes_of(crm_prd_info: DataFrame) -> DataFrame:
    """Previous version's cost (NULL costs read as 0, so a NULL previous
    cost means no previous version)."""
    raw = crm_prd_info.withColumn("_cost", F.coalesce(F.col("prd_cost"), F.lit(0)))
    order = [(c, True) for c in ["prd_start_dt", *S.VERSION_TIEBREAK]]
    with_prev = previous_in_group(raw, C.text_key("prd_key"), order, "_cost", "_prev")
    return (with_prev.where(F.col("_prev").isNotNull())
            .select(C.product_number("prd_key").alias("prd_key"), "prd_id", "prd_start_dt",
                    F.col("_prev").alias("prev_cost"), F.col("_cost").alias("prd_cost"),
                    (F.col("_cost") - F.col("_prev")).alias("cost_change")))


def product_cost_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cost change between consecutive versions of each product."""
    return product_cost_changes_of(read_source(spark, source_dir, "crm_prd_info"))


# -- star-schema reports ----------------------------------------------------------
def rank_in_country_of(star: DataFrame) -> DataFrame:
    rev = (star.where(F.col("customer_id").isNotNull()).groupBy("country", "customer_id")
           .agg(_sum0("sales").alias("revenue")))
    totals = rev.groupBy(F.col("country").alias("_country")).agg(F.sum("revenue").alias("_total"))
    ranked = rank_desc(rev, ["country"], "revenue")
    out = ranked.join(totals, F.col("country").eqNullSafe(F.col("_country")))
    return out.select("country", "customer_id", "revenue", "rank",
                      _share("revenue", "_total").alias("share"))


def customer_rank_in_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each customer's revenue rank and share within its country."""
    return rank_in_country_of(W.star_rows(spark, source_dir))


def yearly_growth_of(star: DataFrame) -> DataFrame:
    yearly = (star.where(F.col("order_date").isNotNull())
              .groupBy("category", F.year("order_date").alias("order_year"))
              .agg(_sum0("sales").alias("revenue")))
    prev = yearly.select(F.col("category").alias("_cat"), (F.col("order_year") + 1).alias("_year"),
                         F.col("revenue").alias("prev_revenue"))
    out = yearly.join(prev, F.col("category").eqNullSafe(F.col("_cat"))
                      & (F.col("order_year") == F.col("_year")), "left")
    growth = F.when(F.col("prev_revenue") != 0, F.col("revenue") / F.col("prev_revenue") - 1)
    return out.select("category", "order_year", "revenue", "prev_revenue", growth.alias("growth"))


def yearly_category_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Year-over-year revenue growth per product category."""
    return yearly_growth_of(W.star_rows(spark, source_dir))


def top_products_of(star: DataFrame, top: int = 10) -> DataFrame:
    rev = (star.where(F.col("product_number").isNotNull()).groupBy("category", "product_number")
           .agg(F.sum("sales").cast("bigint").alias("revenue"))
           .where(F.col("revenue").isNotNull()))
    return (rank_desc(rev, ["category"], "revenue").where(F.col("rank") <= top)
            .select("category", "product_number", "revenue", "rank"))


def top_products_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten best-selling products of each category by revenue, ties kept."""
    return top_products_of(W.star_rows(spark, source_dir))


def running_total_of(star: DataFrame) -> DataFrame:
    daily = (star.where(F.col("order_date").isNotNull()).groupBy("country", "order_date")
             .agg(_sum0("sales").alias("revenue")))
    # One calendar year of one country: at most 366 rows per window group.
    w = (Window.partitionBy("country", F.year("order_date")).orderBy("order_date")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.withColumn("ytd_revenue", F.sum("revenue").over(w).cast("bigint"))


def daily_revenue_running_total(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily revenue per country with a running total restarting each year."""
    return running_total_of(W.star_rows(spark, source_dir))


def cube_of(star: DataFrame) -> DataFrame:
    """Fact rows are summed per year, category and country first; the cube
    then copies those few sums for every subtotal, not the rows."""
    cells = (star.where(F.col("order_date").isNotNull())
             .groupBy(F.year("order_date").alias("order_year"), "category", "country")
             .agg(_sum0("sales").alias("_revenue"), F.count(F.lit(1)).alias("_lines")))
    return (cells.cube("order_year", "category", "country")
            .agg(F.grouping_id().cast("int").alias("grouping_level"),
                 _sum0("_revenue").alias("revenue"), F.sum("_lines").alias("line_count"))
            .select("order_year", "category", "country", "grouping_level", "revenue", "line_count"))


def sales_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue over year x category x country with every subtotal."""
    return cube_of(W.star_rows(spark, source_dir))


def category_share_of(star: DataFrame) -> DataFrame:
    rev = star.groupBy("country", "category").agg(_sum0("sales").alias("revenue"))
    totals = rev.groupBy(F.col("country").alias("_country")).agg(F.sum("revenue").alias("_total"))
    return (rev.join(totals, F.col("country").eqNullSafe(F.col("_country")))
            .select("country", "category", "revenue", _share("revenue", "_total").alias("share")))


def category_share_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each category in each country's revenue."""
    return category_share_of(W.star_rows(spark, source_dir))


def age_band_revenue_of(star: DataFrame) -> DataFrame:
    """``star`` carries each fact row's customer ``birth_date``."""
    return (star.groupBy(C.age_band("birth_date", "order_date").alias("age_band"))
            .agg(_sum0("sales").alias("revenue"), F.count(F.lit(1)).alias("line_count")))


def revenue_by_age_band(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue and lines by the customer's age band on the order date."""
    sales, products, customers = W.dimension_rows(spark, source_dir)
    return age_band_revenue_of(G.star_rows_by_natural_keys(sales, products, customers,
                                                           extra_customer_cols=("birth_date",)))


def demographic_summary_of(customers: DataFrame, as_of: _dt.date) -> DataFrame:
    return (customers.groupBy("country", "gender",
                              C.age_band("birth_date", F.lit(as_of)).alias("age_band"))
            .agg(F.count_distinct("customer_id").alias("customer_count")))


def customer_demographic_summary(spark: SparkSession, source_dir: str,
                                 as_of: _dt.date | None = None) -> DataFrame:
    """Customers by country, gender and age band."""
    return demographic_summary_of(W.dim_customers(spark, source_dir), as_of or _today())


# -- sales-line reports ---------------------------------------------------------------
def monthly_summary_of(sales: DataFrame) -> DataFrame:
    return sales.groupBy(_month("sls_order_dt").alias("order_month")).agg(
        F.sum("sls_sales").cast("bigint").alias("revenue"),
        F.sum("sls_quantity").cast("bigint").alias("units"),
        F.count(F.lit(1)).alias("line_count"),
        F.count_distinct("sls_ord_num").alias("order_count"),
        F.count_distinct("sls_cust_id").alias("customer_count"))


def monthly_sales_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, units, lines, orders and buying customers per order month."""
    return monthly_summary_of(W.silver_sales(spark, source_dir))


def shipping_of(sales: DataFrame) -> DataFrame:
    rows = (sales.where(F.col("sls_order_dt").isNotNull() & F.col("sls_ship_dt").isNotNull())
            .withColumn("_days", F.datediff("sls_ship_dt", "sls_order_dt")))
    return rows.groupBy(_month("sls_order_dt").alias("order_month")).agg(
        F.count(F.lit(1)).alias("line_count"),
        F.avg("_days").alias("avg_ship_days"),
        F.max("_days").cast("int").alias("max_ship_days"),
        F.count_if(F.col("_days") < 0).cast("bigint").alias("early_ship_lines"),
        F.count_if(F.coalesce(F.col("sls_due_dt") < F.col("sls_ship_dt"), F.lit(False)))
        .cast("bigint").alias("late_lines"))


def shipping_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly shipping lead times, early shipments and late lines."""
    return shipping_of(W.silver_sales(spark, source_dir))


def basket_pairs_of(sales: DataFrame, min_orders: int = 5) -> DataFrame:
    items = (sales.where(F.col("sls_ord_num").isNotNull() & F.col("sls_prd_key").isNotNull())
             .select("sls_ord_num", C.text_key("sls_prd_key").alias("product")).distinct())
    a = items.select(F.col("sls_ord_num").alias("_o"), F.col("product").alias("product_a"))
    b = items.select(F.col("sls_ord_num").alias("_o2"), F.col("product").alias("product_b"))
    pairs = a.join(b, (F.col("_o") == F.col("_o2")) & (F.col("product_a") < F.col("product_b")))
    return (pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("order_count"))
            .where(F.col("order_count") >= min_orders))


def basket_product_pairs(spark: SparkSession, source_dir: str, min_orders: int = 5) -> DataFrame:
    """Pairs of products bought in the same order, with their order count."""
    return basket_pairs_of(read_source(spark, source_dir, "crm_sales_details"), min_orders)


def moving_average_of(sales: DataFrame) -> DataFrame:
    daily = (sales.where(F.col("sls_order_dt").isNotNull()).groupBy("sls_order_dt")
             .agg(_sum0("sls_sales").alias("revenue")))
    span = daily.agg(F.min("sls_order_dt").alias("lo"), F.max("sls_order_dt").alias("hi"))
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("order_date"))
    full = days.join(daily, F.col("order_date") == F.col("sls_order_dt"), "left").select(
        "order_date", F.coalesce(F.col("revenue"), F.lit(0)).cast("bigint").alias("revenue"))
    # One row per calendar day: the window is bounded by the date span.
    w = Window.orderBy("order_date").rowsBetween(-6, Window.currentRow)
    return full.withColumn("avg_7d", F.avg("revenue").over(w))


def daily_revenue_moving_average(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily revenue over every calendar day with a trailing 7-day mean."""
    return moving_average_of(W.silver_sales(spark, source_dir))


def price_outliers_of(sales: DataFrame, min_lines: int = 5, factor: int = 3) -> DataFrame:
    lines = (sales.where((F.col("sls_price") > 0) & F.col("sls_prd_key").isNotNull())
             .withColumn("product", C.text_key("sls_prd_key")))
    # percentile_disc(0.5) is the ceil(n/2)-th smallest value; its buffer
    # holds one count per distinct price, so a hot product stays small.
    stats = (lines.groupBy(F.col("product").alias("_product"))
             .agg(F.count(F.lit(1)).alias("_n"),
                  F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY sls_price)")
                  .cast("int").alias("median_price")))
    stats = stats.where(F.col("_n") >= min_lines)
    out = lines.join(stats, F.col("product") == F.col("_product"))
    far = ((F.col("sls_price") > factor * F.col("median_price"))
           | (F.col("sls_price") < F.col("median_price") / factor))
    return out.where(far).select("sls_ord_num", "product", "sls_price", "median_price")


def price_outlier_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines priced above 3x or below 1/3 of their product's median price."""
    return price_outliers_of(W.silver_sales(spark, source_dir))


def late_arrivals_of(crm_sales_details: DataFrame) -> DataFrame:
    rows = (S.silver_sales(crm_sales_details, keep=("extract_ts",))
            .where(F.col("sls_order_dt").isNotNull())
            .withColumn("_delay", F.datediff(F.to_date("extract_ts"), "sls_order_dt")))
    d = F.col("_delay")
    band = (F.when(d < 0, "negative").when(d <= 1, "0-1").when(d <= 7, "2-7")
            .when(d <= 30, "8-30").when(d <= 90, "31-90").otherwise("91+"))
    return (rows.groupBy(F.year("sls_order_dt").alias("order_year"), band.alias("delay_band"))
            .agg(F.count(F.lit(1)).alias("line_count"), F.max(d).cast("int").alias("max_delay_days")))


def late_arrival_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines by days between order date and arrival, per order year."""
    return late_arrivals_of(read_source(spark, source_dir, "crm_sales_details"))


LINE_COLUMNS = ["sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt", "sls_ship_dt",
                "sls_due_dt", "sls_sales", "sls_quantity", "sls_price"]


def duplicates_of(crm_sales_details: DataFrame) -> DataFrame:
    return (crm_sales_details.groupBy(*LINE_COLUMNS).agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("extract_ts").alias("extracts"),
        F.min("extract_ts").alias("first_extract_ts"),
        F.max("extract_ts").alias("last_extract_ts"))
        .where(F.col("copies") > 1))


def duplicate_sales_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales lines delivered more than once, with copies and deliveries."""
    return duplicates_of(read_source(spark, source_dir, "crm_sales_details"))


def quarantine_of(sales: DataFrame, crm_cust_info: DataFrame) -> DataFrame:
    known = (crm_cust_info.where(F.col("cst_id").isNotNull())
             .select(F.col("cst_id").alias("_known")).distinct().withColumn("_hit", F.lit(True)))
    rows = sales.join(known, F.col("sls_cust_id") == F.col("_known"), "left")
    o, s_, d = F.col("sls_order_dt"), F.col("sls_ship_dt"), F.col("sls_due_dt")
    amount_bad = (F.col("sls_sales").isNull() | F.col("sls_quantity").isNull()
                  | F.col("sls_price").isNull() | (F.col("sls_sales") <= 0)
                  | (F.col("sls_quantity") <= 0) | (F.col("sls_price") <= 0)
                  | (F.col("sls_sales") != F.col("sls_quantity") * F.col("sls_price")))
    reasons = F.array(
        F.when(o.isNull(), F.lit("order_date")),
        F.when(F.coalesce(o > s_, F.lit(False)) | F.coalesce(o > d, F.lit(False)), F.lit("date_order")),
        F.when(F.coalesce(amount_bad, F.lit(True)), F.lit("amount")),
        F.when(F.col("_hit").isNull(), F.lit("customer")),
        F.when(F.col("sls_prd_key").isNull(), F.lit("product")))
    listed = F.filter(reasons, lambda x: x.isNotNull())
    return (rows.withColumn("reasons", listed)
            .select(*sales.columns, F.when(F.size("reasons") == 0, F.lit("accepted"))
                    .otherwise(F.lit("quarantined")).alias("status"), "reasons"))


def write_quarantine_split(wh: Warehouse, split: DataFrame, run_id: str) -> tuple[int, int]:
    """Accepted lines to silver ``sales_accepted``, quarantined lines with
    their reasons to audit ``sales_quarantined``, in one commit, so every
    line lands in exactly one of the two.  Returns both row counts."""
    accepted = split.where(F.col("status") == "accepted").drop("status", "reasons")
    quarantined = split.where(F.col("status") == "quarantined").drop("status")
    va, na = wh.stage(accepted, "silver", "sales_accepted", run_id)
    vq, nq = wh.stage(quarantined, "audit", "sales_quarantined", run_id)
    wh.commit(run_id, [("silver", "sales_accepted", va, na), ("audit", "sales_quarantined", vq, nq)])
    return na, nq


def sales_quarantine_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned sales lines stored in two tables, accepted ones and quarantined
    ones with their reasons; every line with what became of it."""
    wh = Warehouse(spark, scratch_path(spark, "warehouse"))
    write_quarantine_split(wh, quarantine_of(W.silver_sales(spark, source_dir),
                                             read_source(spark, source_dir, "crm_cust_info")), new_run_id())
    line = ["sls_ord_num", "sls_prd_key", "sls_cust_id"]
    accepted = wh.read("silver", "sales_accepted").select(
        *line, F.lit("accepted").alias("status"), F.array().cast("array<string>").alias("reasons"))
    return accepted.unionByName(wh.read("audit", "sales_quarantined").select(
        *line, F.lit("quarantined").alias("status"), "reasons"))


def reconciliation_of(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    keys = reduce(DataFrame.unionByName, [
        customers.select(C.text_key("cst_key").alias("customer_key_norm"), F.lit("c").alias("_src")),
        demographics.select(C.text_key("cid").alias("customer_key_norm"), F.lit("a").alias("_src")),
        locations.select(C.text_key("cid").alias("customer_key_norm"), F.lit("l").alias("_src"))])
    counts = (keys.where(F.col("customer_key_norm").isNotNull()).groupBy("customer_key_norm").agg(
        F.count_if(F.col("_src") == "c").cast("bigint").alias("crm_rows"),
        F.count_if(F.col("_src") == "a").cast("bigint").alias("demographic_rows"),
        F.count_if(F.col("_src") == "l").cast("bigint").alias("location_rows")))
    return counts.where((F.col("crm_rows") == 0) | (F.col("demographic_rows") == 0)
                        | (F.col("location_rows") == 0))


def crm_erp_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer keys missing from CRM or either ERP extract."""
    s = W.silver_tables(spark, source_dir)
    return reconciliation_of(s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"])


def cleansing_impact_of(raw: dict[str, DataFrame]) -> DataFrame:
    cust, prd, sls = raw["crm_cust_info"], raw["crm_prd_info"], raw["crm_sales_details"]
    az, loc = raw["erp_cust_az12"], raw["erp_loc_a101"]

    def padded(c: str) -> Column:
        return F.coalesce(F.col(c) != F.trim(F.col(c)), F.lit(False))

    def nulled(c: str) -> Column:
        return F.col(c).isNotNull() & C.int_date(c).isNull()

    silver_sales = S.silver_sales_columns()
    parts = [
        cust.agg(F.count_if(F.col("cst_id").isNull()).alias("customers_null_id"),
                 (F.count(F.col("cst_id")) - F.count_distinct("cst_id")).alias("customers_superseded"),
                 F.count_if(padded("cst_firstname") | padded("cst_lastname")).alias("customer_names_padded")),
        prd.agg(F.count_if(F.col("prd_cost").isNull()).alias("product_cost_defaulted"),
                F.count_if(F.col("prd_end_dt").isNotNull()).alias("product_end_discarded")),
        sls.agg(F.count_if(nulled("sls_order_dt") | nulled("sls_ship_dt") | nulled("sls_due_dt"))
                .alias("sales_dates_nulled"),
                F.count_if(~silver_sales["sls_sales"].eqNullSafe(F.col("sls_sales")))
                .alias("sales_amount_repaired"),
                F.count_if(F.coalesce(F.col("sls_price") <= 0, F.lit(True))).alias("sales_price_repaired")),
        az.agg(F.count_if(F.coalesce(C.norm("cid").startswith("NAS"), F.lit(False)))
               .alias("demographic_id_stripped")),
        loc.agg(F.count_if(F.coalesce(F.col("cid").contains("-"), F.lit(False)))
                .alias("location_id_dehyphenated"),
                F.count_if(~C.country("cntry").eqNullSafe(F.col("cntry"))).alias("country_recoded")),
    ]
    stacked = [p.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("rule"), F.col(c).cast("bigint").alias("rows_affected"))
        for c in p.columns])).alias("r")).select("r.*") for p in parts]
    return reduce(DataFrame.unionByName, stacked)


def cleansing_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows changed or removed by each cleansing rule of the silver load."""
    return cleansing_impact_of(W.bronze_tables(spark, source_dir))


# -- products -------------------------------------------------------------------------
def never_sold_of(products: DataFrame, crm_sales_details: DataFrame) -> DataFrame:
    return (anti_join_text(products, crm_sales_details, "product_number", "sls_prd_key")
            .select("product_id", "product_number", "product_name", "category"))


def products_never_sold(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current products whose number appears on no sales line."""
    return never_sold_of(W.dim_products(spark, source_dir),
                         read_source(spark, source_dir, "crm_sales_details"))


def missing_category_of(products: DataFrame, categories: DataFrame) -> DataFrame:
    current = current_versions(products, "prd_end_dt")
    return (anti_join_text(current, F.broadcast(categories), "cat_id", "id")
            .select("prd_id", "cat_id", "prd_key", "prd_nm"))


def products_missing_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current products whose category id is not in the category lookup."""
    return missing_category_of(W.silver_products(spark, source_dir),
                               W.silver_categories(spark, source_dir))


def version_asof_of(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Each sales line with the product version valid on its order date.

    An equi-join on the product number followed by the date-range filter:
    a product has only a few versions, so the join fans out by at most that
    many before the filter.  Products with very many lines are spread over tasks."""
    p = products.select(C.text_key("prd_key").alias("_pk"), "prd_id", "prd_cost",
                        "prd_start_dt", "prd_end_dt", "cat_id")
    valid = ((F.col("prd_start_dt") <= F.col("sls_order_dt"))
             & (F.col("prd_end_dt").isNull() | (F.col("prd_end_dt") >= F.col("sls_order_dt"))))
    key = C.text_key("sls_prd_key")
    out = left_join_spread(sales, p, key, F.col("_pk"), *busy_keys(sales, key), ["sls_order_dt", "sls_quantity"], valid)
    margin = (F.col("sls_sales").cast("bigint")
              - F.col("sls_quantity").cast("bigint") * F.col("prd_cost").cast("bigint"))
    return out.select("sls_ord_num", "sls_prd_key", "sls_order_dt", "sls_quantity", "sls_sales",
                      "prd_id", "prd_cost", margin.alias("margin"), "cat_id",
                      F.col("prd_start_dt").isNotNull().alias("_matched"))


def sales_product_version_asof(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales lines costed with the product version valid on the order date."""
    return version_asof_of(W.silver_sales(spark, source_dir),
                           W.silver_products(spark, source_dir)).drop("cat_id", "_matched")


def margin_by_year_of(matched: DataFrame, categories: DataFrame) -> DataFrame:
    g = categories.select(F.col("id").alias("_gid"), F.col("cat").alias("category"))
    rows = left_join_text(matched.where("_matched"), g, "cat_id", "_gid", broadcast_right=True)
    return rows.groupBy(F.year("sls_order_dt").alias("order_year"), "category").agg(
        F.sum("sls_sales").cast("bigint").alias("revenue"),
        F.sum(F.col("sls_quantity").cast("bigint") * F.col("prd_cost")).cast("bigint").alias("cost"),
        F.sum("margin").cast("bigint").alias("margin"),
        F.count(F.lit(1)).alias("line_count"))


def category_margin_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly revenue, cost and margin per category, costed as of order date."""
    matched = version_asof_of(W.silver_sales(spark, source_dir), W.silver_products(spark, source_dir))
    return margin_by_year_of(matched, W.silver_categories(spark, source_dir))


# -- customer history -----------------------------------------------------------------
def history_of(crm_cust_info: DataFrame) -> DataFrame:
    raw = crm_cust_info.where(F.col("cst_id").isNotNull() & F.col("cst_create_date").isNotNull())
    versions = latest_per_key(raw, ["cst_id", "cst_create_date"], [F.col("extract_ts")])
    clean = S.clean_customer_attributes(versions)
    w = Window.partitionBy("cst_id").orderBy("cst_create_date")
    return clean.select(
        "cst_id", F.col("cst_create_date").alias("valid_from"), "cst_key", "cst_firstname",
        "cst_lastname", "cst_marital_status", "cst_gndr",
        F.date_sub(F.lead("cst_create_date").over(w), 1).alias("valid_to"),
        F.lead("cst_create_date").over(w).isNull().alias("is_current"),
        F.row_number().over(w).alias("version"))


# -- the same reports as SQL statements (DuckDB dialect) ------------------------------

ORDER_SUMMARY_SQL = over_layers("""
SELECT sls_ord_num, count(*) AS line_count,
       count(DISTINCT upper(rtrim(sls_prd_key, ' '))) AS product_count,
       CAST(sum(sls_quantity) AS BIGINT) AS units, CAST(sum(sls_sales) AS BIGINT) AS amount,
       count(DISTINCT sls_cust_id) AS customer_count, min(sls_cust_id) AS min_customer_id,
       min(sls_order_dt) AS order_date, max(sls_ship_dt) AS last_ship_date
FROM silver_sales WHERE sls_ord_num IS NOT NULL GROUP BY sls_ord_num""")

CUSTOMER_LIFETIME_VALUE_SQL = over_layers("""
SELECT c.cst_id, min(s.sls_order_dt) AS first_order_date, max(s.sls_order_dt) AS last_order_date,
       count(DISTINCT s.sls_ord_num) AS order_count, count(s.sls_cust_id) AS line_count,
       CAST(coalesce(sum(s.sls_quantity), 0) AS BIGINT) AS units,
       CAST(coalesce(sum(s.sls_sales), 0) AS BIGINT) AS revenue
FROM silver_customers c LEFT JOIN silver_sales s ON s.sls_cust_id = c.cst_id
GROUP BY c.cst_id""")

def _with(extra_ctes: str, body: str) -> str:
    """Statement over the layers with further CTEs."""
    return over_layers("").rstrip() + ",\n" + extra_ctes + "\n" + body


COHORT_RETENTION_SQL = _with("""
active AS (SELECT DISTINCT sls_cust_id, CAST(date_trunc('month', sls_order_dt) AS DATE) AS month
           FROM silver_sales WHERE sls_cust_id IS NOT NULL AND sls_order_dt IS NOT NULL),
first_month AS (SELECT sls_cust_id, min(month) AS cohort_month FROM active GROUP BY sls_cust_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM first_month GROUP BY cohort_month)""", """
SELECT f.cohort_month,
       CAST((year(a.month) - year(f.cohort_month)) * 12 + month(a.month) - month(f.cohort_month) AS INTEGER)
         AS months_since,
       s.cohort_size, count(*) AS active_customers, count(*) / s.cohort_size AS retention
FROM active a JOIN first_month f USING (sls_cust_id) JOIN sizes s USING (cohort_month)
GROUP BY f.cohort_month, months_since, s.cohort_size""")

CUSTOMER_ORDER_GAPS_SQL = _with("""
days AS (SELECT DISTINCT sls_cust_id, sls_order_dt FROM silver_sales
         WHERE sls_cust_id IS NOT NULL AND sls_order_dt IS NOT NULL),
gaps AS (SELECT sls_cust_id, sls_order_dt,
                sls_order_dt - lag(sls_order_dt) OVER (PARTITION BY sls_cust_id ORDER BY sls_order_dt) AS gap
         FROM days)""", """
SELECT sls_cust_id, count(*) AS order_days,
       (max(sls_order_dt) - min(sls_order_dt)) / (count(*) - 1) AS avg_gap_days,
       CAST(max(gap) AS INTEGER) AS max_gap_days
FROM gaps GROUP BY sls_cust_id HAVING count(*) >= 2""")


def dormant_customers_sql(as_of: _dt.date) -> str:
    d = f"DATE '{as_of.isoformat()}'"
    return over_layers(f"""
SELECT c.cst_id, (SELECT max(s.sls_order_dt) FROM silver_sales s
                  WHERE s.sls_cust_id = c.cst_id AND s.sls_order_dt <= {d}) AS last_order_date
FROM silver_customers c
WHERE NOT EXISTS (SELECT 1 FROM silver_sales s WHERE s.sls_cust_id = c.cst_id
                  AND s.sls_order_dt > {d} - 365 AND s.sls_order_dt <= {d})""")


PRODUCT_COST_CHANGES_SQL = """
WITH v AS (
  SELECT substr(prd_key, 7) AS pk, prd_id, prd_start_dt, coalesce(prd_cost, 0) AS cost,
         lag(coalesce(prd_cost, 0)) OVER w AS prev_cost, row_number() OVER w AS rn
  FROM crm_prd_info
  WINDOW w AS (PARTITION BY upper(rtrim(prd_key, ' '))
               ORDER BY prd_start_dt NULLS FIRST, prd_id NULLS FIRST, prd_key NULLS FIRST,
                        prd_nm NULLS FIRST, prd_cost NULLS FIRST, prd_line NULLS FIRST))
SELECT pk AS prd_key, prd_id, prd_start_dt, prev_cost, cost AS prd_cost, cost - prev_cost AS cost_change
FROM v WHERE rn > 1"""

CUSTOMER_RANK_IN_COUNTRY_SQL = _with("""
rev AS (SELECT country, customer_id, CAST(coalesce(sum(sales), 0) AS BIGINT) AS revenue
        FROM star_join_sales WHERE customer_id IS NOT NULL GROUP BY country, customer_id)""", """
SELECT country, customer_id, revenue,
       CAST(rank() OVER (PARTITION BY country ORDER BY revenue DESC) AS INTEGER) AS rank,
       CASE WHEN sum(revenue) OVER (PARTITION BY country) <> 0
            THEN revenue / sum(revenue) OVER (PARTITION BY country) END AS share
FROM rev""")

YEARLY_CATEGORY_GROWTH_SQL = _with("""
y AS (SELECT category, CAST(year(order_date) AS INTEGER) AS order_year,
             CAST(coalesce(sum(sales), 0) AS BIGINT) AS revenue
      FROM star_join_sales WHERE order_date IS NOT NULL GROUP BY category, order_year)""", """
SELECT a.category, a.order_year, a.revenue, b.revenue AS prev_revenue,
       CASE WHEN b.revenue <> 0 THEN a.revenue / b.revenue - 1 END AS growth
FROM y a LEFT JOIN y b ON a.category IS NOT DISTINCT FROM b.category AND b.order_year = a.order_year - 1""")

TOP_PRODUCTS_BY_CATEGORY_SQL = _with("""
r AS (SELECT category, product_number, CAST(sum(sales) AS BIGINT) AS revenue FROM star_join_sales
      WHERE product_number IS NOT NULL GROUP BY category, product_number HAVING sum(sales) IS NOT NULL),
k AS (SELECT *, CAST(rank() OVER (PARTITION BY category ORDER BY revenue DESC) AS INTEGER) AS rank FROM r)""", """
SELECT category, product_number, revenue, rank FROM k WHERE rank <= 10""")

DAILY_REVENUE_RUNNING_TOTAL_SQL = _with("""
d AS (SELECT country, order_date, CAST(coalesce(sum(sales), 0) AS BIGINT) AS revenue
      FROM star_join_sales WHERE order_date IS NOT NULL GROUP BY country, order_date)""", """
SELECT country, order_date, revenue,
       CAST(sum(revenue) OVER (PARTITION BY country, year(order_date) ORDER BY order_date
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS ytd_revenue
FROM d""")

SALES_CUBE_SQL = over_layers("""
SELECT CAST(order_year AS INTEGER) AS order_year, category, country,
       CAST(GROUPING(order_year, category, country) AS INTEGER) AS grouping_level,
       CAST(coalesce(sum(sales), 0) AS BIGINT) AS revenue, count(*) AS line_count
FROM (SELECT *, year(order_date) AS order_year FROM star_join_sales WHERE order_date IS NOT NULL)
GROUP BY CUBE (order_year, category, country)""")

CATEGORY_SHARE_BY_COUNTRY_SQL = _with("""
r AS (SELECT country, category, CAST(coalesce(sum(sales), 0) AS BIGINT) AS revenue
      FROM star_join_sales GROUP BY country, category)""", """
SELECT country, category, revenue,
       CASE WHEN sum(revenue) OVER (PARTITION BY country) <> 0
            THEN revenue / sum(revenue) OVER (PARTITION BY country) END AS share FROM r""")


def _age_band_sql(birth: str, on: str) -> str:
    years = (f"(year({on}) - year({birth}) - CASE WHEN month({on}) < month({birth}) OR "
             f"(month({on}) = month({birth}) AND day({on}) < day({birth})) THEN 1 ELSE 0 END)")
    return (f"CASE WHEN {birth} IS NULL OR {on} IS NULL OR {years} < 0 THEN 'unknown' "
            f"WHEN {years} < 25 THEN '<25' WHEN {years} < 35 THEN '25-34' "
            f"WHEN {years} < 45 THEN '35-44' WHEN {years} < 55 THEN '45-54' "
            f"WHEN {years} < 65 THEN '55-64' ELSE '65+' END")


REVENUE_BY_AGE_BAND_SQL = over_layers(f"""
SELECT {_age_band_sql('c.birth_date', 'f.order_date')} AS age_band,
       CAST(coalesce(sum(f.sales), 0) AS BIGINT) AS revenue, count(*) AS line_count
FROM fact_sales f LEFT JOIN dim_customers c ON c.customer_key = f.customer_key
GROUP BY age_band""")


def customer_demographic_summary_sql(as_of: _dt.date) -> str:
    d = f"DATE '{as_of.isoformat()}'"
    return over_layers(f"""
SELECT country, gender, {_age_band_sql('birth_date', d)} AS age_band,
       count(DISTINCT customer_id) AS customer_count
FROM dim_customers GROUP BY country, gender, age_band""")


MONTHLY_SALES_SUMMARY_SQL = over_layers("""
SELECT CAST(date_trunc('month', sls_order_dt) AS DATE) AS order_month,
       CAST(sum(sls_sales) AS BIGINT) AS revenue, CAST(sum(sls_quantity) AS BIGINT) AS units,
       count(*) AS line_count, count(DISTINCT sls_ord_num) AS order_count,
       count(DISTINCT sls_cust_id) AS customer_count
FROM silver_sales GROUP BY order_month""")

SHIPPING_PERFORMANCE_SQL = over_layers("""
SELECT CAST(date_trunc('month', sls_order_dt) AS DATE) AS order_month, count(*) AS line_count,
       avg(sls_ship_dt - sls_order_dt) AS avg_ship_days,
       CAST(max(sls_ship_dt - sls_order_dt) AS INTEGER) AS max_ship_days,
       count(*) FILTER (WHERE sls_ship_dt < sls_order_dt) AS early_ship_lines,
       count(*) FILTER (WHERE sls_due_dt < sls_ship_dt) AS late_lines
FROM silver_sales WHERE sls_order_dt IS NOT NULL AND sls_ship_dt IS NOT NULL GROUP BY order_month""")


def basket_product_pairs_sql(min_orders: int = 5) -> str:
    return f"""
WITH items AS (SELECT DISTINCT sls_ord_num, upper(rtrim(sls_prd_key, ' ')) AS product
               FROM crm_sales_details WHERE sls_ord_num IS NOT NULL AND sls_prd_key IS NOT NULL)
SELECT a.product AS product_a, b.product AS product_b, count(*) AS order_count
FROM items a JOIN items b ON a.sls_ord_num = b.sls_ord_num AND a.product < b.product
GROUP BY a.product, b.product HAVING count(*) >= {min_orders}"""


DAILY_REVENUE_MOVING_AVERAGE_SQL = _with("""
d AS (SELECT sls_order_dt, coalesce(sum(sls_sales), 0) AS revenue FROM silver_sales
      WHERE sls_order_dt IS NOT NULL GROUP BY sls_order_dt),
cal AS (SELECT CAST(unnest(generate_series(min(sls_order_dt), max(sls_order_dt), INTERVAL 1 DAY)) AS DATE)
               AS order_date FROM d)""", """
SELECT order_date, CAST(coalesce(revenue, 0) AS BIGINT) AS revenue,
       avg(coalesce(revenue, 0)) OVER (ORDER BY order_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS avg_7d
FROM cal LEFT JOIN d ON d.sls_order_dt = cal.order_date""")

PRICE_OUTLIER_LINES_SQL = _with("""
l AS (SELECT sls_ord_num, upper(rtrim(sls_prd_key, ' ')) AS product, sls_price FROM silver_sales
      WHERE sls_price > 0 AND sls_prd_key IS NOT NULL),
r AS (SELECT product, sls_price, row_number() OVER (PARTITION BY product ORDER BY sls_price) AS k,
             count(*) OVER (PARTITION BY product) AS n FROM l),
m AS (SELECT product, sls_price AS median_price FROM r WHERE n >= 5 AND k = CAST(ceil(n / 2) AS BIGINT))""", """
SELECT l.sls_ord_num, l.product, l.sls_price, m.median_price FROM l JOIN m USING (product)
WHERE l.sls_price > 3 * m.median_price OR l.sls_price < m.median_price / 3""")

LATE_ARRIVAL_PROFILE_SQL = _with("""
s AS (SELECT CASE WHEN length(CAST(sls_order_dt AS VARCHAR)) = 8
                  THEN CAST(try_strptime(CAST(sls_order_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS o,
             extract_ts FROM crm_sales_details),
d AS (SELECT o, CAST(extract_ts AS DATE) - o AS delay FROM s WHERE o IS NOT NULL)""", """
SELECT CAST(year(o) AS INTEGER) AS order_year,
       CASE WHEN delay < 0 THEN 'negative' WHEN delay <= 1 THEN '0-1' WHEN delay <= 7 THEN '2-7'
            WHEN delay <= 30 THEN '8-30' WHEN delay <= 90 THEN '31-90' ELSE '91+' END AS delay_band,
       count(*) AS line_count, CAST(max(delay) AS INTEGER) AS max_delay_days
FROM d GROUP BY order_year, delay_band""")

DUPLICATE_SALES_LINES_SQL = """
SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt, sls_sales,
       sls_quantity, sls_price, count(*) AS copies, count(DISTINCT extract_ts) AS extracts,
       min(extract_ts) AS first_extract_ts, max(extract_ts) AS last_extract_ts
FROM crm_sales_details GROUP BY ALL HAVING count(*) > 1"""

SALES_QUARANTINE_SPLIT_SQL = _with("""
known AS (SELECT DISTINCT cst_id FROM crm_cust_info WHERE cst_id IS NOT NULL),
r AS (SELECT s.sls_ord_num, s.sls_prd_key, s.sls_cust_id, list_filter([
        CASE WHEN s.sls_order_dt IS NULL THEN 'order_date' END,
        CASE WHEN s.sls_order_dt > s.sls_ship_dt OR s.sls_order_dt > s.sls_due_dt THEN 'date_order' END,
        CASE WHEN s.sls_sales IS NULL OR s.sls_quantity IS NULL OR s.sls_price IS NULL
               OR s.sls_sales <= 0 OR s.sls_quantity <= 0 OR s.sls_price <= 0
               OR s.sls_sales <> s.sls_quantity * s.sls_price THEN 'amount' END,
        CASE WHEN k.cst_id IS NULL THEN 'customer' END,
        CASE WHEN s.sls_prd_key IS NULL THEN 'product' END], lambda x: x IS NOT NULL) AS reasons
      FROM silver_sales s LEFT JOIN known k ON k.cst_id = s.sls_cust_id)""", """
SELECT sls_ord_num, sls_prd_key, sls_cust_id,
       CASE WHEN len(reasons) = 0 THEN 'accepted' ELSE 'quarantined' END AS status, reasons FROM r""")

CRM_ERP_RECONCILIATION_SQL = _with("""
k AS (SELECT upper(rtrim(cst_key, ' ')) AS key, 'c' AS src FROM silver_customers
      UNION ALL SELECT upper(rtrim(cid, ' ')), 'a' FROM silver_demographics
      UNION ALL SELECT upper(rtrim(cid, ' ')), 'l' FROM silver_locations)""", """
SELECT key AS customer_key_norm, count(*) FILTER (WHERE src = 'c') AS crm_rows,
       count(*) FILTER (WHERE src = 'a') AS demographic_rows,
       count(*) FILTER (WHERE src = 'l') AS location_rows
FROM k WHERE key IS NOT NULL GROUP BY key
HAVING crm_rows = 0 OR demographic_rows = 0 OR location_rows = 0""")

PRODUCTS_NEVER_SOLD_SQL = over_layers("""
SELECT product_id, product_number, product_name, category FROM dim_products p
WHERE NOT EXISTS (SELECT 1 FROM crm_sales_details s
                  WHERE upper(rtrim(s.sls_prd_key, ' ')) = upper(rtrim(p.product_number, ' ')))""")

PRODUCTS_MISSING_CATEGORY_SQL = over_layers("""
SELECT prd_id, cat_id, prd_key, prd_nm FROM silver_products p WHERE prd_end_dt IS NULL
AND NOT EXISTS (SELECT 1 FROM silver_categories g WHERE upper(rtrim(g.id, ' ')) = upper(rtrim(p.cat_id, ' ')))""")

_ASOF_CTE = """
m AS (SELECT s.sls_ord_num, s.sls_prd_key, s.sls_order_dt, s.sls_quantity, s.sls_sales,
             p.prd_id, p.prd_cost, p.cat_id, p.prd_start_dt,
             CAST(s.sls_sales AS BIGINT) - CAST(s.sls_quantity AS BIGINT) * p.prd_cost AS margin
      FROM silver_sales s LEFT JOIN silver_products p
        ON upper(rtrim(p.prd_key, ' ')) = upper(rtrim(s.sls_prd_key, ' '))
       AND p.prd_start_dt <= s.sls_order_dt
       AND (p.prd_end_dt IS NULL OR p.prd_end_dt >= s.sls_order_dt))"""

SALES_PRODUCT_VERSION_ASOF_SQL = _with(_ASOF_CTE, """
SELECT sls_ord_num, sls_prd_key, sls_order_dt, sls_quantity, sls_sales, prd_id, prd_cost, margin FROM m""")

CATEGORY_MARGIN_BY_YEAR_SQL = _with(_ASOF_CTE, """
SELECT CAST(year(m.sls_order_dt) AS INTEGER) AS order_year, g.cat AS category,
       CAST(sum(m.sls_sales) AS BIGINT) AS revenue,
       CAST(sum(CAST(m.sls_quantity AS BIGINT) * m.prd_cost) AS BIGINT) AS cost,
       CAST(sum(m.margin) AS BIGINT) AS margin, count(*) AS line_count
FROM m LEFT JOIN silver_categories g ON upper(rtrim(g.id, ' ')) = upper(rtrim(m.cat_id, ' '))
WHERE m.prd_start_dt IS NOT NULL GROUP BY order_year, category""")

CUSTOMER_HISTORY_SCD2_SQL = """
WITH v AS (
  SELECT * FROM (SELECT *, row_number() OVER (
      PARTITION BY cst_id, cst_create_date
      ORDER BY extract_ts DESC NULLS LAST, cst_key DESC NULLS LAST, cst_firstname DESC NULLS LAST,
               cst_lastname DESC NULLS LAST, cst_marital_status DESC NULLS LAST,
               cst_gndr DESC NULLS LAST) AS rn
    FROM crm_cust_info WHERE cst_id IS NOT NULL AND cst_create_date IS NOT NULL) WHERE rn = 1)
SELECT cst_id, cst_create_date AS valid_from, cst_key,
       trim(cst_firstname, ' ') AS cst_firstname, trim(cst_lastname, ' ') AS cst_lastname,
       CASE upper(trim(cst_marital_status, ' ')) WHEN 'S' THEN 'Single' WHEN 'M' THEN 'Married'
            ELSE 'n/a' END AS cst_marital_status,
       CASE upper(trim(cst_gndr, ' ')) WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male'
            ELSE 'n/a' END AS cst_gndr,
       lead(cst_create_date) OVER w - 1 AS valid_to,
       lead(cst_create_date) OVER w IS NULL AS is_current,
       CAST(row_number() OVER w AS INTEGER) AS version
FROM v WINDOW w AS (PARTITION BY cst_id ORDER BY cst_create_date)"""


def customer_rfm_scores_sql(as_of: _dt.date) -> str:
    d = f"DATE '{as_of.isoformat()}'"
    return _with(f"""
p AS (SELECT s.sls_cust_id AS cst_id, CAST({d} - max(s.sls_order_dt) AS INTEGER) AS recency_days,
             count(DISTINCT s.sls_ord_num) AS frequency,
             CAST(coalesce(sum(s.sls_sales), 0) AS BIGINT) AS monetary
      FROM silver_sales s WHERE s.sls_order_dt <= {d}
       AND s.sls_cust_id IN (SELECT cst_id FROM silver_customers) GROUP BY s.sls_cust_id)""", """
SELECT cst_id, recency_days, frequency, monetary,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY recency_days DESC) - 1) / count(*) OVER ()) AS INTEGER) AS r_score,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY frequency) - 1) / count(*) OVER ()) AS INTEGER) AS f_score,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY monetary) - 1) / count(*) OVER ()) AS INTEGER) AS m_score
FROM p""")


CLEANSING_IMPACT_SQL = """
SELECT 'customers_null_id' AS rule, count(*) FILTER (WHERE cst_id IS NULL) AS rows_affected FROM crm_cust_info
UNION ALL SELECT 'customers_superseded', count(cst_id) - count(DISTINCT cst_id) FROM crm_cust_info
UNION ALL SELECT 'customer_names_padded', count(*) FILTER (WHERE cst_firstname <> trim(cst_firstname, ' ')
          OR cst_lastname <> trim(cst_lastname, ' ')) FROM crm_cust_info
UNION ALL SELECT 'product_cost_defaulted', count(*) FILTER (WHERE prd_cost IS NULL) FROM crm_prd_info
UNION ALL SELECT 'product_end_discarded', count(prd_end_dt) FROM crm_prd_info
UNION ALL SELECT 'sales_dates_nulled', count(*) FILTER (WHERE
          (sls_order_dt IS NOT NULL AND NOT (length(CAST(sls_order_dt AS VARCHAR)) = 8
             AND try_strptime(CAST(sls_order_dt AS VARCHAR), '%Y%m%d') IS NOT NULL))
       OR (sls_ship_dt IS NOT NULL AND NOT (length(CAST(sls_ship_dt AS VARCHAR)) = 8
             AND try_strptime(CAST(sls_ship_dt AS VARCHAR), '%Y%m%d') IS NOT NULL))
       OR (sls_due_dt IS NOT NULL AND NOT (length(CAST(sls_due_dt AS VARCHAR)) = 8
             AND try_strptime(CAST(sls_due_dt AS VARCHAR), '%Y%m%d') IS NOT NULL))) FROM crm_sales_details
UNION ALL SELECT 'sales_amount_repaired', count(*) FILTER (WHERE sls_sales IS DISTINCT FROM (
          CASE WHEN sls_sales IS NULL OR sls_sales <= 0
                 OR (sls_quantity * abs(sls_price) IS NOT NULL AND sls_sales <> sls_quantity * abs(sls_price))
               THEN sls_quantity * abs(sls_price) ELSE sls_sales END)) FROM crm_sales_details
UNION ALL SELECT 'sales_price_repaired', count(*) FILTER (WHERE sls_price IS NULL OR sls_price <= 0)
          FROM crm_sales_details
UNION ALL SELECT 'demographic_id_stripped', count(*) FILTER (WHERE upper(trim(cid, ' ')) LIKE 'NAS%')
          FROM erp_cust_az12
UNION ALL SELECT 'location_id_dehyphenated', count(*) FILTER (WHERE cid LIKE '%-%') FROM erp_loc_a101
UNION ALL SELECT 'country_recoded', count(*) FILTER (WHERE cntry IS DISTINCT FROM (
          CASE WHEN cntry IS NULL OR trim(cntry, ' ') = '' THEN 'N/A'
               WHEN upper(trim(cntry, ' ')) = 'DE' THEN 'GERMANY'
               WHEN upper(trim(cntry, ' ')) IN ('US', 'USA') THEN 'UNITED STATES'
               ELSE upper(trim(cntry, ' ')) END)) FROM erp_loc_a101"""


# -- fan-out audits ------------------------------------------------------------------------
def category_changes_of(products: DataFrame) -> DataFrame:
    """Versions whose category id differs from the previous version of the
    same product number (equal ignoring case and trailing spaces)."""
    w = Window.partitionBy(C.text_key("prd_key")).orderBy(
        F.col("prd_start_dt").asc_nulls_first(), F.col("prd_id").asc_nulls_first(),
        F.col("cat_id").asc_nulls_first())
    return (products.withColumn("previous_cat_id", F.lag("cat_id").over(w))
            .withColumn("_has_prev", F.lag(F.lit(1)).over(w).isNotNull())
            .where(F.col("_has_prev") & ~F.col("previous_cat_id").eqNullSafe(F.col("cat_id")))
            .select(F.col("prd_key").alias("product_number"), "prd_id", "prd_start_dt",
                    "previous_cat_id", "cat_id"))


def product_category_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products whose versions moved between categories.  Such a product
    keeps one history but can have several current rows, one per category,
    which multiplies its sales in the star."""
    return category_changes_of(W.silver_products(spark, source_dir))


def fanout_of(sales: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    lines = (sales.groupBy(C.text_key("sls_prd_key").alias("product_key_norm"), "sls_cust_id")
             .agg(F.count(F.lit(1)).alias("sales_lines")))
    pm = (products.groupBy(C.text_key("product_number").alias("_pk"))
          .agg(F.count(F.lit(1)).alias("product_matches")))
    cm = (customers.groupBy(F.col("customer_id").alias("_cid"))
          .agg(F.count(F.lit(1)).alias("customer_matches")))
    out = (lines.join(pm, F.col("product_key_norm") == F.col("_pk"), "left")
           .join(cm, F.col("sls_cust_id") == F.col("_cid"), "left")
           .withColumns({"product_matches": F.coalesce("product_matches", F.lit(0)),
                         "customer_matches": F.coalesce("customer_matches", F.lit(0))}))
    fact_rows = (F.col("sales_lines") * F.greatest("product_matches", F.lit(1))
                 * F.greatest("customer_matches", F.lit(1)))
    return (out.where((F.col("product_matches") > 1) | (F.col("customer_matches") > 1))
            .select("product_key_norm", "sls_cust_id", "sales_lines", "product_matches",
                    "customer_matches", fact_rows.cast("bigint").alias("fact_rows")))


def fact_fanout_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales lines the star multiplies: per product number and customer id
    whose product matches several current product rows or whose customer
    matches several customer rows, the lines, the matches on each side and
    the fact rows they become."""
    return fanout_of(*W.dimension_rows(spark, source_dir))


PRODUCT_CATEGORY_CHANGES_SQL = _with("""
v AS (SELECT prd_key, prd_id, prd_start_dt, cat_id,
             lag(cat_id) OVER w AS previous_cat_id, row_number() OVER w AS rn
      FROM silver_products
      WINDOW w AS (PARTITION BY upper(rtrim(prd_key, ' '))
                   ORDER BY prd_start_dt NULLS FIRST, prd_id NULLS FIRST, cat_id NULLS FIRST))""", """
SELECT prd_key AS product_number, prd_id, prd_start_dt, previous_cat_id, cat_id FROM v
WHERE rn > 1 AND previous_cat_id IS DISTINCT FROM cat_id""")

FACT_FANOUT_LINES_SQL = _with("""
l AS (SELECT upper(rtrim(sls_prd_key, ' ')) AS product_key_norm, sls_cust_id, count(*) AS sales_lines
      FROM silver_sales GROUP BY ALL),
pm AS (SELECT upper(rtrim(product_number, ' ')) AS k, count(*) AS n FROM dim_products GROUP BY 1),
cm AS (SELECT customer_id AS k, count(*) AS n FROM dim_customers GROUP BY 1)""", """
SELECT l.product_key_norm, l.sls_cust_id, l.sales_lines, coalesce(pm.n, 0) AS product_matches,
       coalesce(cm.n, 0) AS customer_matches,
       l.sales_lines * greatest(coalesce(pm.n, 0), 1) * greatest(coalesce(cm.n, 0), 1) AS fact_rows
FROM l LEFT JOIN pm ON pm.k = l.product_key_norm LEFT JOIN cm ON cm.k = l.sls_cust_id
WHERE coalesce(pm.n, 0) > 1 OR coalesce(cm.n, 0) > 1""")


# -- product lines and customer versions --------------------------------------------------
def product_line_revenue_of(star: DataFrame) -> DataFrame:
    return (star.where(F.col("order_date").isNotNull())
            .groupBy("product_line", F.year("order_date").alias("order_year"))
            .agg(_sum0("sales").alias("revenue"), F.sum("quantity").cast("bigint").alias("units"),
                 F.count(F.lit(1)).alias("line_count")))


def sales_by_product_line(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, units and lines per product line and order year over the
    star, the product-line counterpart of the category reports."""
    return product_line_revenue_of(W.star_rows(spark, source_dir))


def customer_version_asof_of(sales: DataFrame, history: DataFrame) -> DataFrame:
    """Each sales line with the customer version valid on its order date: an
    equi-join on the customer id (a customer has few versions) filtered to
    the validity range.  Lines without a valid version keep NULLs.  Customers
    with very many lines are spread over tasks."""
    h = history.select(F.col("cst_id").alias("_hid"), "valid_from", "valid_to", "cst_lastname",
                       "cst_marital_status", "cst_gndr")
    valid = ((F.col("valid_from") <= F.col("sls_order_dt"))
             & (F.col("valid_to").isNull() | (F.col("valid_to") >= F.col("sls_order_dt"))))
    key = F.col("sls_cust_id")
    return (left_join_spread(sales, h, key, F.col("_hid"), *busy_keys(sales, key), ["sls_ord_num"], valid)
            .select("sls_ord_num", "sls_cust_id", "sls_order_dt", "sls_sales", "valid_from",
                    "cst_lastname", "cst_marital_status", "cst_gndr"))


def customer_version_asof_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales lines with the name, marital status and gender their customer
    had on the order date, from the type-2 customer history."""
    return customer_version_asof_of(W.silver_sales(spark, source_dir),
                                    history_of(read_source(spark, source_dir, "crm_cust_info")))


SALES_BY_PRODUCT_LINE_SQL = over_layers("""
SELECT product_line, CAST(year(order_date) AS INTEGER) AS order_year,
       CAST(coalesce(sum(sales), 0) AS BIGINT) AS revenue, CAST(sum(quantity) AS BIGINT) AS units,
       count(*) AS line_count
FROM star_join_sales WHERE order_date IS NOT NULL GROUP BY product_line, order_year""")

CUSTOMER_VERSION_ASOF_SALES_SQL = over_layers("""
SELECT s.sls_ord_num, s.sls_cust_id, s.sls_order_dt, s.sls_sales, h.valid_from, h.cst_lastname,
       h.cst_marital_status, h.cst_gndr
FROM silver_sales s LEFT JOIN (""" + CUSTOMER_HISTORY_SCD2_SQL + """) h
  ON h.cst_id = s.sls_cust_id AND h.valid_from <= s.sls_order_dt
 AND (h.valid_to IS NULL OR h.valid_to >= s.sls_order_dt)""")


# -- revenue concentration ------------------------------------------------------------------
def concentration_of(sales: DataFrame) -> DataFrame:
    """Per order month: revenue, buying customers, the largest customer's
    share, and how many of the largest customers make half the revenue.

    Customers are ranked by revenue within the month without a window per
    month: ``count_beyond`` gives each distinct revenue value the number and
    the revenue of customers above it, from which the crossing point of half
    the month's revenue follows per value."""
    per = (sales.where(F.col("sls_order_dt").isNotNull() & F.col("sls_cust_id").isNotNull())
           .groupBy(_month("sls_order_dt").alias("order_month"), "sls_cust_id")
           .agg(_sum0("sls_sales").alias("revenue")))
    month = per.groupBy(F.col("order_month").alias("_m")).agg(
        F.sum("revenue").cast("bigint").alias("revenue_total"),
        F.count(F.lit(1)).alias("customers"), F.max("revenue").alias("_top"))
    # One row per distinct revenue value of a month, with its customer count.
    values = (per.groupBy("order_month", "revenue").agg(F.count(F.lit(1)).alias("_c"))
              .withColumn("_vw", F.col("revenue") * F.col("_c")))
    ranked = count_beyond(values, ["order_month"], "revenue", "_values_above", greater=True,
                          weight="_vw", weight_out="_w_above")
    ranked = count_beyond(ranked.drop("_values_above"), ["order_month"], "revenue", "_values_above",
                          greater=True, weight="_c", weight_out="_n_above")
    half = F.col("revenue_total") / 2
    crossing = ranked.join(month, F.col("order_month") == F.col("_m")).where(
        (F.col("revenue") > 0) & (F.col("_w_above") < half)
        & (F.col("_w_above") + F.col("_vw") >= half))
    k = (F.col("_n_above") + F.ceil((half - F.col("_w_above")) / F.col("revenue"))).cast("bigint")
    needed = crossing.groupBy("order_month").agg(F.min(k).alias("customers_for_half"))
    return (month.join(needed, F.col("_m") == F.col("order_month"), "left")
            .select(F.col("_m").alias("order_month"), "revenue_total", "customers",
                    F.when(F.col("revenue_total") > 0, F.col("_top") / F.col("revenue_total"))
                    .alias("top_customer_share"),
                    F.when(F.col("revenue_total") > 0, F.col("customers_for_half"))
                    .alias("customers_for_half")))


def customer_concentration_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dependence on a few accounts: per order month, the largest
    customer's share of revenue and the number of largest customers that
    together make half of it."""
    return concentration_of(W.silver_sales(spark, source_dir))


CUSTOMER_CONCENTRATION_BY_MONTH_SQL = _with("""
per AS (SELECT CAST(date_trunc('month', sls_order_dt) AS DATE) AS m, sls_cust_id,
               coalesce(sum(sls_sales), 0) AS r
        FROM silver_sales WHERE sls_order_dt IS NOT NULL AND sls_cust_id IS NOT NULL GROUP BY ALL),
ranked AS (SELECT m, r,
                  sum(r) OVER (PARTITION BY m ORDER BY r DESC, sls_cust_id ROWS UNBOUNDED PRECEDING) AS cum,
                  row_number() OVER (PARTITION BY m ORDER BY r DESC, sls_cust_id) AS k,
                  sum(r) OVER (PARTITION BY m) AS total, count(*) OVER (PARTITION BY m) AS n,
                  max(r) OVER (PARTITION BY m) AS top
           FROM per)""", """
SELECT m AS order_month, CAST(any_value(total) AS BIGINT) AS revenue_total, any_value(n) AS customers,
       CASE WHEN any_value(total) > 0 THEN any_value(top) / any_value(total) END AS top_customer_share,
       CASE WHEN any_value(total) > 0 THEN min(k) FILTER (WHERE cum >= total / 2.0) END AS customers_for_half
FROM ranked GROUP BY m""")
