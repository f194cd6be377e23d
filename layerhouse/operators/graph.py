"""Connected components of large graphs as DataFrame iterations.

Links come from shared attributes.  Linking every pair of a group would be
quadratic in the group's size, so each group contributes star edges from its
members to its smallest member: the components are the same, and the edge
count equals the row count.

Components are found by min-label propagation with hooking and jumping.  Each
round every node takes the smallest label among itself and its neighbours and
also offers it to the node that it was labelled with, so whole trees merge at
once; then it takes the label of its label, which halves path lengths.  The
number of rounds grows with the logarithm of the longest chain, whatever the
order of its ids.  Each round's labels are checkpointed to the reliable
checkpoint folder, which keeps the plan small and lets a lost executor
recompute only the current round.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layerhouse.session import freeze


def star_edges(nodes: DataFrame, id_col: str, key: Sequence[Column]) -> DataFrame:
    """Edges (src, dst) from every node to the smallest node sharing all of
    ``key`` (rows with a NULL key part link nothing)."""
    cond = None
    for k in key:
        cond = k.isNotNull() if cond is None else (cond & k.isNotNull())
    keyed = nodes.where(cond).select(F.col(id_col).alias("src"),
                                     *[k.alias(f"_k{i}") for i, k in enumerate(key)])
    hubs = keyed.groupBy(*[f"_k{i}" for i in range(len(key))]).agg(F.min("src").alias("dst"))
    return (keyed.join(hubs, [f"_k{i}" for i in range(len(key))])
            .where(F.col("src") != F.col("dst")).select("src", "dst"))


def connected_components(nodes: DataFrame, edges: DataFrame, id_col: str = "id") -> DataFrame:
    """(id, component): component is the smallest id of the node's
    connected component.  ``edges`` has columns src and dst."""
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"),
                                                               F.col("src").alias("dst")))
    both = freeze(both.where(F.col("src") != F.col("dst")).distinct())
    labels = freeze(nodes.select(F.col(id_col).alias("id")).distinct()
                    .withColumn("label", F.col("id")))
    while True:
        nearest = (both.join(labels, both["src"] == labels["id"])
                   .groupBy("dst").agg(F.min("label").alias("_near")))
        best = F.least(F.col("label"), F.col("_near"))
        offers = (labels.join(nearest, labels["id"] == nearest["dst"], "left")
                  .select(F.explode(F.array(F.struct(F.col("id"), best.alias("label")),
                                            F.struct(F.col("label").alias("id"), best.alias("label")))).alias("o"))
                  .select("o.*"))
        step = offers.groupBy("id").agg(F.min("label").alias("label"))
        hop = step.select(F.col("id").alias("_l"), F.col("label").alias("_ll"))
        jumped = freeze(step.join(hop, step["label"] == hop["_l"])
                        .select("id", F.least("label", "_ll").alias("label")))
        settled = (jumped.join(labels.select("id", F.col("label").alias("_old")), "id")
                   .where(F.col("label") != F.col("_old")).isEmpty())
        labels = jumped
        if settled:
            return labels.select(F.col("id").alias(id_col), F.col("label").alias("component"))
