"""Customer identity resolution: CRM ids that denote the same person.

Two ids are linked when their keys match after removing every space and
upper-casing, or when trimmed upper-cased first name, last name and a birth
date from the ERP demographics all match.  Links are transitive; clusters
are the connected components, named by their smallest id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerhouse.functions.cleansing import text_key
from layerhouse.operators.graph import connected_components, star_edges
from layerhouse.plans import warehouse as W


def identity_clusters_of(customers: DataFrame, demographics: DataFrame) -> DataFrame:
    nodes = customers.select("cst_id", "cst_key", "cst_firstname", "cst_lastname")
    by_key = star_edges(nodes, "cst_id", [F.upper(F.regexp_replace("cst_key", " ", ""))])
    births = demographics.where(F.col("bdate").isNotNull()).select(
        text_key("cid").alias("_cid"), "bdate").distinct()
    with_birth = nodes.join(births, text_key("cst_key") == F.col("_cid"))
    by_person = star_edges(with_birth, "cst_id", [F.upper(F.trim("cst_firstname")),
                                                  F.upper(F.trim("cst_lastname")), F.col("bdate")])
    comp = connected_components(nodes, by_key.unionByName(by_person), id_col="cst_id")
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comp.join(sizes, "component").select("cst_id", F.col("component").alias("cluster_id"),
                                                "cluster_size")


def customer_identity_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster id (smallest member id) and cluster size for every customer."""
    s = W.silver_tables(spark, source_dir)
    return identity_clusters_of(s["crm_cust_info"], s["erp_cust_az12"])
