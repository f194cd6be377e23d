"""A star schema in which every sales line counts exactly once.

Each dimension has one member per natural key.  Keys that only sales know get a
placeholder, and lines without a key refer to the unknown member, so every line
finds exactly one customer and one product, and totals equal those of the sales.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from layerhouse.functions.cleansing import text_key
from layerhouse.operators.joins import busy_keys, left_join_spread
from layerhouse.operators.keys import assign_surrogate_keys
from layerhouse.plans import warehouse as W
from layerhouse.plans.loads import new_run
from layerhouse.plans.statements import over_layers
from layerhouse.session import scratch_path
from layerhouse.sources.store import Commit, Warehouse

MEMBERS = {"customer": "customer_members", "product": "product_members"}
LINES = "member_sales"


def dimension_members(rows: DataFrame, member_id: Column, sold: DataFrame, key: str) -> DataFrame:
    """One row per member, numbered in ``key``: ``member_id``, ``kind`` and the
    columns of ``rows``.

    A member that several rows describe takes the smallest of them.  ``sold``
    has one column, the member ids in sales."""
    described = (rows.select(member_id.alias("member_id"), F.struct(*rows.columns).alias("row"))
                 .where("member_id IS NOT NULL").groupBy("member_id").agg(F.min("row").alias("row")))
    sold = sold.toDF("_sold").where("_sold IS NOT NULL").distinct()
    kind = F.when(F.col("row").isNull(), "placeholder").otherwise("known")
    members = (described.join(sold, F.col("member_id") == F.col("_sold"), "full")
               .select(F.coalesce("member_id", "_sold").alias("member_id"), kind.alias("kind"), "row.*"))
    unknown = rows.sparkSession.range(1).select(F.lit(None).cast("string").alias("member_id"),
                                                F.lit("unknown").alias("kind"))
    return assign_surrogate_keys(members.unionByName(unknown, allowMissingColumns=True), [F.col("member_id")], key)


def load_members(wh: Warehouse, sales: DataFrame, products: DataFrame, customers: DataFrame,
                 run_id: str) -> list[Commit]:
    """Store both dimensions and the fact; readers see all three change at once."""
    customer, product = F.col("sls_cust_id").cast("string"), text_key("sls_prd_key")
    busy_customers, busy_products = busy_keys(sales, customer, product)
    staged = []
    for name, rows, member_id, sold, busy in (
            ("customer", customers, F.col("customer_id").cast("string"), customer, busy_customers),
            ("product", products, text_key("product_number"), product, busy_products)):
        members = dimension_members(rows, member_id, sales.select(sold), f"{name}_key")
        version, count = wh.stage(members, "gold", MEMBERS[name], run_id)
        staged.append(("gold", MEMBERS[name], version, count))
        keys = wh.spark.read.parquet(wh.table_path("gold", MEMBERS[name], version)).select(
            f"{name}_key", F.col("member_id").alias("_member"))
        sales = left_join_spread(sales, keys, sold, F.col("_member"), busy, ["sls_ord_num"],
                                 nulls_match=True).drop("_member")
    version, count = wh.stage(sales, "gold", LINES, run_id)
    return wh.commit(run_id, [*staged, ("gold", LINES, version, count)])


def member_totals(wh: Warehouse) -> DataFrame:
    """Lines and revenue of every member, with or without sales."""
    def totals(name: str) -> DataFrame:
        key = f"{name}_key"
        sold = wh.read("gold", LINES).groupBy(key).agg(F.count(F.lit(1)).alias("n"), F.sum("sls_sales").alias("sum"))
        return wh.read("gold", MEMBERS[name]).join(sold, key, "left").select(
            F.lit(name).alias("dimension"), "member_id", "kind", F.coalesce("n", F.lit(0)).alias("line_count"),
            F.coalesce("sum", F.lit(0)).cast("bigint").alias("revenue"))

    return totals("customer").unionByName(totals("product"))


def load_complete_star(spark: SparkSession, source_dir: str) -> DataFrame:
    """The complete star in a new warehouse, and the totals of its members."""
    wh = Warehouse(spark, scratch_path(spark, "warehouse"))
    load_members(wh, *W.dimension_rows(spark, source_dir), new_run())
    return member_totals(wh)


def _totals_sql(dimension: str, known: str, sold: str, text: str) -> str:
    return f"""
SELECT '{dimension}' AS dimension, m.id AS member_id,
       CASE WHEN m.id IS NULL THEN 'unknown' WHEN bool_or(m.known) THEN 'known' ELSE 'placeholder' END AS kind,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS line_count, CAST(coalesce(sum(revenue), 0) AS BIGINT) AS revenue
FROM (SELECT {text.format(known.split()[0])} AS id, true AS known, 0 AS n, 0 AS revenue FROM {known.split()[1]}
      GROUP BY ALL
      UNION ALL SELECT {text.format(sold)}, false, 1, sls_sales FROM silver_sales
      UNION ALL SELECT NULL, false, 0, 0) m
GROUP BY m.id"""


COMPLETE_STAR_SQL = over_layers(
    _totals_sql("customer", "cst_id silver_customers", "sls_cust_id", "CAST({} AS VARCHAR)") + "\nUNION ALL"
    + _totals_sql("product", "prd_key silver_products", "sls_prd_key", "upper(rtrim({}, ' '))"))
