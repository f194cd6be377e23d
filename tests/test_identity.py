"""Identity clusters against a brute-force union-find on the same links."""

from __future__ import annotations

from layerhouse.operators.graph import connected_components
from layerhouse.plans import identity, warehouse as W


def _union_find(ids, pairs):
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {i: find(i) for i in ids}


def test_components_on_a_long_chain(spark):
    # made-up graph: a chain of 200 nodes, a separate pair, a lone node
    edges = [(i, i + 1) for i in range(1, 200)] + [(500, 501)]
    nodes = spark.createDataFrame([(i,) for i in list(range(1, 201)) + [500, 501, 900]], "id long")
    e = spark.createDataFrame(edges, "src long, dst long")
    got = {r["id"]: r["component"] for r in connected_components(nodes, e).collect()}
    assert got == _union_find(list(range(1, 201)) + [500, 501, 900], edges)


def test_clusters_match_brute_force(spark, odd_dir):
    s = W.silver_tables(spark, odd_dir)
    cust = [r.asDict() for r in s["crm_cust_info"].collect()]
    demo = [r.asDict() for r in s["erp_cust_az12"].collect()]
    births = {}
    for d in demo:
        if d["cid"] is not None and d["bdate"] is not None:
            births.setdefault(d["cid"].rstrip(" ").upper(), set()).add(d["bdate"])
    groups = {}
    for c in cust:
        if c["cst_key"] is not None:
            groups.setdefault(("k", c["cst_key"].replace(" ", "").upper()), []).append(c["cst_id"])
        f, l = c["cst_firstname"], c["cst_lastname"]
        if f is not None and l is not None and c["cst_key"] is not None:
            for b in births.get(c["cst_key"].rstrip(" ").upper(), ()):
                groups.setdefault(("p", f.strip(" ").upper(), l.strip(" ").upper(), b), []).append(c["cst_id"])
    pairs = [(m[0], x) for m in groups.values() for x in m[1:]]
    want = _union_find([c["cst_id"] for c in cust], pairs)
    got = {r["cst_id"]: (r["cluster_id"], r["cluster_size"])
           for r in identity.customer_identity_clusters(spark, odd_dir).collect()}
    sizes = {}
    for v in want.values():
        sizes[v] = sizes.get(v, 0) + 1
    assert got == {k: (v, sizes[v]) for k, v in want.items()}


def test_chain_with_its_smallest_id_inside(spark):
    """Ids rise from the middle to both ends, the slowest order for labels."""
    order = [*range(199, 0, -2), *range(0, 200, 2)]
    edges = spark.createDataFrame(list(zip(order, order[1:])), "src bigint, dst bigint")
    nodes = spark.range(201)
    got = {r["id"]: r["component"] for r in connected_components(nodes, edges).collect()}
    assert got == {i: 0 for i in range(200)} | {200: 200}
