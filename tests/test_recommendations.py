"""Recommendations: against scores of every customer and product pair, and against
a list of the most bought products on purchases that were held out."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from layerhouse.plans import recommendations as R
from layerhouse.sources.extracts import read_source


def _brute_force(purchases, category):
    """All scores, for every weight the blend can take."""
    known = [(c, p) for c, p in purchases if p in category]
    buyers, by_category = Counter(p for _, p in known), Counter(category[p] for _, p in known)
    own, total = Counter((c, category[p]) for c, p in known), Counter(c for c, _ in known)
    share = {k: n / len(known) for k, n in by_category.items()}

    def fit(w):
        return sum(math.log((own[c, category[p]] - 1 + w * share[category[p]]) / (total[c] - 1 + w)) for c, p in known)

    w = max(R.BLEND_WEIGHTS, key=fit)
    out = {}
    for c in {c for c, _ in purchases}:
        scores = [(-(own[c, category[p]] + w * share[category[p]]) / (total[c] + w) * n / by_category[category[p]], p)
                  for p, n in buyers.items() if (c, p) not in purchases]
        out[c] = [-s for s, _ in sorted(scores)[:R.LIST_LENGTH]]
    return out


def test_lists_hold_the_best_of_all_pairs(spark):
    # Purchases made up for this test: customers favour one category, customer 0 has bought
    # nearly everything, and customer 99 only a product that no list names.
    rng = random.Random(3)
    category = {f"P{i}": f"C{i % 6}" for i in range(60)}
    purchases = {(c, f"P{6 * min(int(rng.expovariate(.4)), 9) + (c % 6 if rng.random() < .7 else rng.randrange(6))}")
                 for c in range(1, 50) for _ in range(rng.randrange(1, 12))}
    purchases |= {(0, f"P{i}") for i in range(55)} | {(99, "unlisted")}
    got = defaultdict(list)
    rows = R.recommend(spark.createDataFrame(sorted(purchases), "sls_cust_id bigint, product string"),
                       spark.createDataFrame(sorted(category.items()), "product string, category string")).collect()
    for r in sorted(rows, key=lambda r: r["rank"]):
        assert (r["sls_cust_id"], r["product"]) not in purchases
        got[r["sls_cust_id"]].append(r["score"])
        assert r["rank"] == len(got[r["sls_cust_id"]])
    want = _brute_force(purchases, category)
    assert {c: [round(s, 9) for s in v] for c, v in got.items()} == {
        c: [round(s, 9) for s in v] for c, v in want.items() if v}


def test_held_out_purchases_are_found(spark, sf_dir):
    products = R.products_of(read_source(spark, sf_dir, "crm_prd_info")).cache()
    pairs = [tuple(r) for r in R.purchases_of(read_source(spark, sf_dir, "crm_sales_details")).collect()]
    listed = {r["product"] for r in products.collect()}
    rng, baskets = random.Random(11), defaultdict(list)
    for c, p in sorted(pairs):
        baskets[c].append(p)
    held = {c: rng.choice(k) for c, b in baskets.items() if len(b) > 1 and (k := [p for p in b if p in listed])}
    rest = [(c, p) for c, p in pairs if held.get(c) != p]
    popular = [p for p, _ in Counter(p for _, p in rest if p in listed).most_common()]
    simple = 0
    for c, p in held.items():
        unbought = (q for q in popular if q == p or q not in baskets[c])
        simple += p in [q for _, q in zip(range(10), unbought)]
    lists = R.recommend(spark.createDataFrame(rest, "sls_cust_id bigint, product string"), products).collect()
    found = sum(held.get(r["sls_cust_id"]) == r["product"] for r in lists)
    assert found >= 0.9 * simple > 0, f"found {found}, by the simple list {simple}, of {len(held)}"


def test_first_places_come_from_all_blocks_of_the_catalog(spark):
    places = {"a": 100, "b": 5}
    catalog = spark.createDataFrame([(k, f"{k}{i}", i, .5, .1) for k, n in places.items() for i in range(1, n + 1)],
                                    "category string, product string, category_place bigint, category_share double, "
                                    "product_share double")
    wanted = [(1, "a", 3), (2, "a", 32), (3, "a", 33), (4, "a", 90), (5, "a", 500), (6, "b", 7), (7, "b", 40)]
    customers = spark.createDataFrame(wanted, "sls_cust_id bigint, category string, n bigint")
    listed = R.with_first_places(customers, catalog, "category_place", F.col("n"), ["category"])
    got = [(r["sls_cust_id"], r["product"]) for r in listed.collect()]
    assert sorted(got) == sorted((c, f"{k}{i}") for c, k, n in wanted for i in range(1, min(n, places[k]) + 1))
