"""Surrogate keys of customers that later loads never change.

The customer dimension numbers its rows anew in every build, so a new customer
with a low id moves all keys after it.  Facts and exports that must stay valid
need the keys kept here: a stored map that only grows.  A run adds the customers
it sees first, numbered after the highest key, and one commit makes them visible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerhouse.operators.keys import assign_surrogate_keys
from layerhouse.plans.incremental import arrival_batches
from layerhouse.plans.loads import new_run
from layerhouse.session import scratch_path
from layerhouse.sources.extracts import read_source
from layerhouse.sources.store import Warehouse
from layerhouse.sources import schemas

KEY_TABLE = "customer_keys"


def assign_customer_keys(wh: Warehouse, arrived: DataFrame, run_id: str) -> int:
    """Give keys to the customers of ``arrived`` that have none, by arrival day,
    then id; returns how many.  ``arrived`` holds whole days of deliveries, no
    earlier than those of former runs.  Rows without an id are ignored."""
    known = wh.read("gold", KEY_TABLE, schemas.CUSTOMER_KEYS)
    first = (arrived.where("cst_id IS NOT NULL").groupBy("cst_id")
             .agg(F.min(F.to_date("extract_ts")).alias("first_arrival")))
    new = first.join(known.select("cst_id"), "cst_id", "left_anti")
    # Keys have no gaps, so the highest is the number of rows.
    highest = sum(c.row_count for c in wh.parts("gold", KEY_TABLE))
    keyed = assign_surrogate_keys(new, [F.col("first_arrival"), F.col("cst_id")], "position")
    added = keyed.select("cst_id", (F.col("position") + highest).alias("customer_key"), "first_arrival")
    if added.isEmpty():
        return 0
    return wh.append(added, "gold", KEY_TABLE, run_id).row_count


def customer_keys(wh: Warehouse) -> DataFrame:
    return wh.read("gold", KEY_TABLE, schemas.CUSTOMER_KEYS)


def assign_stable_customer_keys(spark: SparkSession, source_dir: str, unit: str = "year") -> DataFrame:
    """Keys of all customers, assigned in one run per ``unit`` of arrival."""
    wh, run_id = Warehouse(spark, scratch_path(spark, "warehouse")), new_run()
    for _, batch in arrival_batches(read_source(spark, source_dir, "crm_cust_info"), unit):
        assign_customer_keys(wh, batch, run_id)
    return customer_keys(wh)


CUSTOMER_KEYS_SQL = """
SELECT cst_id, row_number() OVER (ORDER BY first_arrival, cst_id) AS customer_key, first_arrival
FROM (SELECT cst_id, CAST(min(extract_ts) AS DATE) AS first_arrival FROM crm_cust_info
      WHERE cst_id IS NOT NULL GROUP BY cst_id)"""
