"""Daily refresh with delivered files: in one run, in several and after a stop."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from layerhouse.plans import loads, refresh
from layerhouse.sources import schemas
from layerhouse.sources.store import Warehouse
from tests.conftest import rows_of_spark


def test_refresh_equals_a_full_rebuild(spark, small_dir, monkeypatch):
    _, wh = loads.build_warehouse_at(spark, small_dir, tempfile.mkdtemp(prefix="layerhouse-daily-"))
    before = refresh.object_sizes(wh)
    lines = spark.read.parquet(f"{small_dir}/extract_lines.parquet")
    half = F.crc32(F.col("file_name").cast("binary")) % 2 == 0
    refresh.refresh_with_deliveries(wh, lines.where(half), loads.new_run())

    # The next run stops after it stored the files; the one after it finishes the work.
    with monkeypatch.context() as m, pytest.raises(RuntimeError):
        m.setattr(refresh, "refresh_silver", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        refresh.refresh_with_deliveries(wh, lines, loads.new_run())
    refresh.refresh_with_deliveries(wh, lines, loads.new_run())
    sizes, gold = refresh.object_sizes(wh), wh.parts("gold", "fact_sales")
    assert sizes["silver", "crm_sales_details"] > before["silver", "crm_sales_details"]
    refresh.refresh_with_deliveries(wh, lines, loads.new_run())
    assert refresh.object_sizes(wh) == sizes and wh.parts("gold", "fact_sales") == gold

    whole = Warehouse(spark, tempfile.mkdtemp(prefix="layerhouse-whole-"))
    run = loads.new_run()
    for table in schemas.EXTRACTS:
        whole.refresh(wh.read("bronze", table), "bronze", table, run)
    loads.load_silver(whole, run)
    loads.load_gold(whole, run)
    # Among equal dates any row of a customer may be kept, so dimensions are compared by their keys.
    by_key = {"crm_cust_info": ["cst_id", "cst_create_date"], "dim_customers": ["customer_key", "customer_id"]}
    for key in sizes:
        columns = by_key.get(key[1]) if key[0] != "bronze" else None
        mine, rebuilt = (w.read(*key).drop("dwh_create_date") for w in (wh, whole))
        if columns:
            mine, rebuilt = mine.select(*columns), rebuilt.select(*columns)
        found = rows_of_spark(mine)
        assert found == rows_of_spark(rebuilt) and sum(found.values()) == sizes[key], key
