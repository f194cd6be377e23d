"""Approximate aggregates stay within their stated error bounds."""

from __future__ import annotations

import math

from layerhouse.plans import approximate as A
from layerhouse.plans import statements as Q
from tests.conftest import duck


def test_distinct_customers_within_bounds(spark, sf_dir):
    got = {r["order_month"]: r["approx_customers"]
           for r in A.approx_distinct_customers_by_month(spark, sf_dir).collect()}
    exact = dict(duck(sf_dir).execute(Q.over_layers("""
        SELECT CAST(date_trunc('month', sls_order_dt) AS DATE), count(DISTINCT sls_cust_id)
        FROM silver_sales WHERE sls_order_dt IS NOT NULL AND sls_cust_id IS NOT NULL GROUP BY 1""")).fetchall())
    assert got.keys() == exact.keys()
    for m, e in exact.items():
        if e <= 100:
            assert got[m] == e
        assert abs(got[m] - e) <= 0.05 * e


def test_quantiles_within_rank_bounds(spark, sf_dir):
    got = {r["category"]: r for r in A.approx_sales_quantiles(spark, sf_dir).collect()}
    rows = duck(sf_dir).execute(Q.over_layers(
        "SELECT category, list(sales ORDER BY sales) FROM star_join_sales WHERE sales IS NOT NULL GROUP BY 1"
    )).fetchall()
    for cat, values in rows:
        n = len(values)
        r = got[cat]
        assert r["line_count"] == n
        slack = max(1, math.floor(0.01 * n))
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            k = math.ceil(q * n)
            window = values[max(0, k - 1 - slack): min(n, k + slack)]
            assert r[name] in window


def test_top_products_exact_enough(spark, sf_dir):
    got = {r["product"]: r["approx_lines"] for r in A.approx_top_products(spark, sf_dir).collect()}
    exact = dict(duck(sf_dir).execute("""
        SELECT upper(rtrim(sls_prd_key, ' ')), count(*) FROM crm_sales_details
        WHERE sls_prd_key IS NOT NULL GROUP BY 1""").fetchall())
    n = sum(exact.values())
    assert len(got) == min(20, len(exact))
    twentieth = sorted(exact.values(), reverse=True)[min(20, len(exact)) - 1]
    for p, c in exact.items():
        if c > twentieth + 0.002 * n:
            assert p in got
    for p, c in got.items():
        assert abs(c - exact[p]) <= 0.001 * n
