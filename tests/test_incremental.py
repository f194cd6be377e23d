"""Incremental sales load and customer upsert: results do not depend on
batch boundaries, reruns or arrival order."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from layerhouse.plans import incremental as I
from layerhouse.plans import statements as Q
from layerhouse.plans.loads import new_run
from layerhouse.sources.extracts import read_source
from layerhouse.sources.store import Warehouse
from tests.conftest import assert_same_rows, duck, rows_of_spark

INCREMENTAL_SQL = Q.over_layers("") .rstrip() + """,
d AS (SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt, sls_sales,
             sls_quantity, sls_price, min(extract_ts) AS first_extract_ts
      FROM crm_sales_details GROUP BY ALL)
SELECT * REPLACE (
  CASE WHEN length(CAST(sls_order_dt AS VARCHAR)) = 8
       THEN CAST(try_strptime(CAST(sls_order_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_order_dt,
  CASE WHEN length(CAST(sls_ship_dt AS VARCHAR)) = 8
       THEN CAST(try_strptime(CAST(sls_ship_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_ship_dt,
  CASE WHEN length(CAST(sls_due_dt AS VARCHAR)) = 8
       THEN CAST(try_strptime(CAST(sls_due_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_due_dt,
  CASE WHEN sls_sales IS NULL OR sls_sales <= 0
         OR (sls_quantity * abs(sls_price) IS NOT NULL AND sls_sales <> sls_quantity * abs(sls_price))
       THEN sls_quantity * abs(sls_price) ELSE sls_sales END AS sls_sales,
  CASE WHEN sls_price > 0 THEN sls_price
       ELSE CAST(sls_sales // nullif(sls_quantity, 0) AS INTEGER) END AS sls_price)
FROM d"""


def test_incremental_matches_distinct_lines(spark, odd_dir):
    assert_same_rows(I.incremental_sales_load(spark, odd_dir), duck(odd_dir), INCREMENTAL_SQL)


def test_incremental_batches_and_reruns(spark, small_dir):
    raw = read_source(spark, small_dir, "crm_sales_details")
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="layerhouse-inc-"))
    run = new_run()
    batches = I.arrival_batches(raw, unit="quarter")
    for batch_id, batch in batches:
        I.load_sales_batch(wh, batch, batch_id, run)
    # a rerun of every batch adds nothing
    for batch_id, batch in batches:
        assert I.load_sales_batch(wh, batch, batch_id, run) == 0
    wh2 = Warehouse(spark, tempfile.mkdtemp(prefix="layerhouse-inc-"))
    I.load_sales_batch(wh2, raw, "all", run)
    assert rows_of_spark(I.incremental_lines(wh)) == rows_of_spark(I.incremental_lines(wh2))


def test_upsert_equals_silver_except_ties(spark, sf_dir):
    got = I.customer_upsert_merge(spark, sf_dir)
    cols = ["cst_id", "cst_create_date"]
    assert_same_rows(got, duck(sf_dir), Q.SILVER_CUSTOMERS_SQL, cols)
    # reversed arrival order in one batch per row group gives the same state
    raw = read_source(spark, sf_dir, "crm_cust_info")
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="layerhouse-ups-"))
    run = new_run()
    for batch_id, batch in reversed(I.arrival_batches(raw, unit="year")):
        I.upsert_customer_batch(wh, batch, batch_id, run)
        assert not I.upsert_customer_batch(wh, batch, batch_id, run)
    state = I.current_customer_state(wh)
    assert rows_of_spark(state.select(*cols)) == rows_of_spark(got.select(*cols))
    assert state.groupBy("cst_id").count().where(F.col("count") > 1).count() == 0
    # compaction keeps the state and leaves one row per id in the table
    I.compact_customer_state(wh, run)
    table = wh.read("silver", I.STATE_TABLE)
    assert rows_of_spark(table.select(*cols)) == rows_of_spark(got.select(*cols))


def test_history_log_merges_idempotently(spark, small_dir):
    from layerhouse.plans import reports as R
    raw = read_source(spark, small_dir, "crm_cust_info")
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="layerhouse-hist-"))
    run = new_run()
    batches = I.arrival_batches(raw, unit="year")
    for batch_id, batch in batches:
        I.merge_customer_history(wh, batch, batch_id, run)
    before = rows_of_spark(I.customer_history(wh))
    # replaying every delivery under new batch ids adds no versions
    for batch_id, batch in batches:
        assert I.merge_customer_history(wh, batch, batch_id + "-again", run) == 0
    after = rows_of_spark(I.customer_history(wh))
    assert before == after == rows_of_spark(R.history_of(raw))


def test_quarantine_split_stores_whole_lines(spark, odd_dir):
    """Both tables together are silver sales, column by column, and the accepted part passes the sales checks."""
    from layerhouse.plans import checks, warehouse
    from layerhouse.plans import reports as R
    sales = warehouse.silver_sales(spark, odd_dir)
    split = R.quarantine_of(sales, read_source(spark, odd_dir, "crm_cust_info"))
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="layerhouse-q-"))
    for _ in range(2):  # a rerun replaces both tables
        R.write_quarantine_split(wh, split, new_run())
        accepted, quarantined = wh.read("silver", "sales_accepted"), wh.read("audit", "sales_quarantined")
        assert rows_of_spark(accepted) + rows_of_spark(quarantined.drop("reasons")) == rows_of_spark(sales)
        assert quarantined.where(F.size("reasons") == 0).isEmpty()
        assert checks.sales_amount_check(accepted).isEmpty() and checks.sales_date_order_check(accepted).isEmpty()
