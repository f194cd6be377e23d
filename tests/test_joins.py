"""Joins in which single keys hold many rows, and checks of references."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from layerhouse.operators import joins as J
from layerhouse.operators.quality import check_references
from layerhouse.plans import gold as G


@pytest.fixture
def shuffled_joins(spark):
    """Joins as between two large tables."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def lines(spark):
    """1,000 lines, most of them of customer 7, some without a customer."""
    customer = F.when(F.col("id") % 10 < 6, 7).when(F.col("id") % 10 == 6, None).otherwise(F.col("id") % 50)
    return spark.range(1000).select("id", customer.cast("bigint").alias("cust"))


@pytest.mark.parametrize("nulls_match", [False, True])
def test_spread_join_gives_the_rows_of_a_plain_join(spark, monkeypatch, shuffled_joins, nulls_match):
    monkeypatch.setattr(J, "ROWS_PER_PART", 50)
    left = lines(spark)
    right = spark.createDataFrame([(7, 1), (7, 900), (8, 0), (None, 5)], "k bigint, first bigint")
    busy, = J.busy_keys(left, F.col("cust"))
    assert busy == J.BusyKeys([7], 13)
    later = F.col("first") <= F.col("id")
    same = F.col("cust").eqNullSafe(F.col("k")) if nulls_match else F.col("cust") == F.col("k")
    spread = J.left_join_spread(left, right, F.col("cust"), F.col("k"), busy, ["id"], later, nulls_match)
    assert spread.columns == ["id", "cust", "k", "first"]
    assert Counter(spread.collect()) == Counter(left.join(right, same & later, "left").collect())


def test_lines_of_one_large_customer_are_dealt_over_tasks(spark, monkeypatch, shuffled_joins):
    monkeypatch.setattr(J, "ROWS_PER_PART", 50)
    sales = lines(spark).select(
        F.col("id").cast("string").alias("sls_ord_num"), F.lit("P1 ").alias("sls_prd_key"), F.col("cust").alias("sls_cust_id"),
        *[F.lit(None).cast("date").alias(c) for c in ("sls_order_dt", "sls_ship_dt", "sls_due_dt")],
        *[F.lit(1).alias(c) for c in ("sls_sales", "sls_quantity", "sls_price")], F.lit(0).alias("dwh_create_date"))
    products = spark.createDataFrame([("p1", 1)], "product_number string, product_key bigint")
    customers = spark.createDataFrame([(7, 70), (8, 80)], "customer_id bigint, customer_key bigint")
    monkeypatch.setattr(J, "ROWS_PER_PART", 50)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        parts = (G.fact_sales(sales, products, customers).where("customer_key = 70 AND product_key = 1")
                 .groupBy(F.spark_partition_id()).count().collect())
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert sum(r["count"] for r in parts) == 620
    assert max(r["count"] for r in parts) < 400


@pytest.mark.parametrize("kind", ["bigint", "string"])
def test_references_are_found_for_any_keys(spark, kind):
    keys = [-65, -64, -1, 0, 1, 63, 64, 2**40, 2**63 - 1, -2**63]
    dim = spark.createDataFrame([(k,) for k in keys + [1, None]], "k bigint").select(F.col("k").cast(kind))
    fact = spark.createDataFrame([(k,) for k in keys + [2, -2, 62, 65, 2**40 + 1, None, None]], "k bigint")
    found = check_references(fact.select(F.col("k").cast(kind)), [(dim, "k", "missing")], ["k"]).collect()
    assert Counter(r["k"] and int(r["k"]) for r in found) == Counter([2, -2, 62, 65, 2**40 + 1, None, None])
    assert all(r["missing"] for r in found)


def test_reference_check_of_gap_free_keys_leaves_the_fact_in_place(spark):
    """The keys alone, a million numbers, are too many to broadcast."""
    dim = spark.range(1_000_000).select(F.col("id").alias("k"))
    fact = spark.range(0, 3_000_000, 3).select(F.col("id").alias("k"))
    found = check_references(fact, [(dim, "k", "missing")], ["k"])
    assert found.count() == 666_666
    found.collect()
    plan = found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_numbers_are_looked_up_like_a_left_join(spark):
    ids = [-65, -64, -1, 0, 1, 1, 1, 62, 63, 63, 64, 2**40, 2**63 - 1, -2**63, None]
    members = spark.createDataFrame([(k, n) for n, k in enumerate(ids)], "k bigint, n bigint")
    left = spark.createDataFrame([(k, i) for i, k in enumerate(ids + [2, -2, 65, 2**40 + 1])], "id bigint, i int")
    found = J.look_up_number(left, members, "id", "k", "n")
    assert found.columns == ["id", "i", "n"]
    assert Counter(found.collect()) == Counter(left.join(members, left["id"] == members["k"], "left").drop("k").collect())


def sold_lines(spark):
    return lines(spark).select(
        F.col("id").cast("string").alias("sls_ord_num"), F.format_string("P%d ", F.col("id") % 3).alias("sls_prd_key"), F.col("cust").alias("sls_cust_id"),
        *[F.lit(None).cast("date").alias(c) for c in ("sls_order_dt", "sls_ship_dt", "sls_due_dt")],
        *[F.lit(1).alias(c) for c in ("sls_sales", "sls_quantity", "sls_price")], F.lit(0).alias("dwh_create_date"))


def test_fact_leaves_its_lines_in_place_whatever_the_planner_knows(spark, monkeypatch, shuffled_joins):
    products = spark.createDataFrame([("p1", 1), ("P1", 2)], "product_number string, product_key bigint")
    customers = spark.createDataFrame([(7, 70), (8, 80), (8, 81)], "customer_id bigint, customer_key bigint")
    fact = G.fact_sales(sold_lines(spark), products, customers)
    plan = fact._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan and plan.count("BroadcastHashJoin") == 2
    monkeypatch.setattr(J, "MOST_BROADCAST_BYTES", 0)
    shuffled = G.fact_sales(sold_lines(spark), products, customers)
    assert "SortMergeJoin" in shuffled._jdf.queryExecution().executedPlan().toString()
    assert Counter(fact.collect()) == Counter(shuffled.collect())
