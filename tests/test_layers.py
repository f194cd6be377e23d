"""Silver and gold jobs against their SQL statements in DuckDB."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from layerhouse.plans import statements as Q
from layerhouse.plans import warehouse as W
from tests.conftest import assert_same_rows, duck

SILVER = {
    "silver_customers": (W.silver_customers, Q.SILVER_CUSTOMERS_SQL),
    "silver_products": (W.silver_products, Q.SILVER_PRODUCTS_SQL),
    "silver_sales": (W.silver_sales, Q.SILVER_SALES_SQL),
    "silver_demographics": (W.silver_demographics, Q.SILVER_DEMOGRAPHICS_SQL),
    "silver_locations": (W.silver_locations, Q.SILVER_LOCATIONS_SQL),
    "silver_categories": (W.silver_categories, Q.SILVER_CATEGORIES_SQL),
}


@pytest.mark.parametrize("name", sorted(SILVER))
@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_silver_matches_sql(spark, request, name, which):
    d = request.getfixturevalue(which)
    job, sql = SILVER[name]
    assert_same_rows(job(spark, d), duck(d), sql)


def test_dim_customers_rows_and_keys(spark, sf_dir):
    df = W.dim_customers(spark, sf_dir)
    cols = [c for c in df.columns if c not in ("customer_key", "dwh_create_date")]
    assert_same_rows(df, duck(sf_dir), Q.layer_query("dim_customers"), cols)
    keys = [r["customer_key"] for r in df.select("customer_key").collect()]
    assert sorted(keys) == list(range(1, len(keys) + 1))
    # keys ascend with customer id
    bad = (df.groupBy("customer_id").agg(F.min("customer_key").alias("lo"), F.max("customer_key").alias("hi"))
           .orderBy("customer_id").collect())
    for a, b in zip(bad, bad[1:]):
        assert a["hi"] < b["lo"]


def test_dim_products_rows_and_keys(spark, odd_dir):
    df = W.dim_products(spark, odd_dir)
    cols = [c for c in df.columns if c not in ("product_key", "dwh_create_date")]
    assert_same_rows(df, duck(odd_dir), Q.layer_query("dim_products"), cols)
    keys = [r["product_key"] for r in df.select("product_key").collect()]
    assert sorted(keys) == list(range(1, len(keys) + 1))


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_star_join_matches_sql(spark, request, which):
    d = request.getfixturevalue(which)
    assert_same_rows(W.star_join_sales(spark, d), duck(d), Q.layer_query("star_join_sales"))


def test_flagship_matches_sql(spark, sf_dir):
    assert_same_rows(W.revenue_by_category_country(spark, sf_dir), duck(sf_dir),
                     Q.REVENUE_BY_CATEGORY_COUNTRY_SQL)


def test_fact_keeps_every_sales_line_when_keys_unique(spark, small_dir):
    g = W.gold_tables(spark, small_dir)
    silver = W.silver_sales(spark, small_dir).count()
    fact = g["fact_sales"].count()
    assert fact >= silver


def test_next_in_group_matches_lead_on_a_hot_group(spark):
    from pyspark.sql import Window

    from layerhouse.operators.history import next_in_group
    # made-up rows: one group holds two thirds of them, plus a NULL group
    # and NULL values, spread over more partitions than the hot group needs
    rows = [("hot" if i % 3 else f"g{i % 50}", None if i % 97 == 0 else i % 400, i) for i in range(6000)]
    rows += [(None, 5, 1), (None, None, 2)]
    df = spark.createDataFrame(rows, "g string, v int, id int")
    order = [F.col("v").asc_nulls_first(), F.col("id").asc_nulls_first()]
    got = next_in_group(df, F.col("g"), order, "v", "nxt", num_partitions=16)
    want = df.withColumn("nxt", F.lead("v").over(Window.partitionBy("g").orderBy(*order)))
    key = lambda r: (str(r[0]), r[2])
    assert sorted(map(tuple, got.select("g", "v", "id", "nxt").collect()), key=key) == \
        sorted(map(tuple, want.collect()), key=key)
