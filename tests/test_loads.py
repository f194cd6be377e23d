"""Layer loads, the warehouse build, restart after a stop, and ingest of
delivered extract lines."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import functions as F

from layerhouse.sources.extracts import read_source
from layerhouse.plans import loads
from layerhouse.sources import schemas
from layerhouse.sources.store import Warehouse
from tests.conftest import rows_of_spark


def _root():
    return tempfile.mkdtemp(prefix="layerhouse-wh-")


def test_bronze_rerun_keeps_one_copy(spark, small_dir):
    wh = Warehouse(spark, _root())
    first = {c.table_name: c.row_count for c in loads.load_bronze(wh, small_dir, loads.new_run())}
    second = {c.table_name: c.row_count for c in loads.load_bronze(wh, small_dir, loads.new_run())}
    assert first == second
    for name in schemas.EXTRACTS:
        src = spark.read.parquet(os.path.join(small_dir, f"{name}.parquet"))
        assert rows_of_spark(wh.read("bronze", name)) == rows_of_spark(src)


def test_build_then_restart_after_stop(spark, small_dir):
    root = _root()
    full, _ = loads.build_warehouse_at(spark, small_dir, root)
    expected = {(c.layer, c.table_name): c.row_count for c in full}

    # a second build stops after three bronze tables and a half-written fourth
    root2 = _root()
    wh = Warehouse(spark, root2)
    run_id = loads.new_run()
    loads.load_bronze(wh, small_dir, run_id, tables=schemas.EXTRACTS[:3])
    partial = spark.read.parquet(os.path.join(small_dir, "erp_cust_az12.parquet")).limit(5)
    partial.write.parquet(wh.table_path("bronze", "erp_cust_az12", run_id + "-stopped"))
    resumed, _ = loads.build_warehouse_at(spark, small_dir, root2, run_id)
    got = {(c.layer, c.table_name): c.row_count for c in resumed}
    assert got == expected
    again, _ = loads.build_warehouse_at(spark, small_dir, root2, run_id)
    assert {(c.layer, c.table_name): c.row_count for c in again} == expected
    # completed tables were reused, not rewritten
    assert [c.version for c in again] == [c.version for c in resumed]


def test_silver_rerun_changes_only_stamp(spark, small_dir):
    wh = Warehouse(spark, _root())
    r1 = loads.new_run()
    loads.load_bronze(wh, small_dir, r1)
    loads.load_silver(wh, r1)
    a = rows_of_spark(wh.read("silver", "crm_sales_details").drop("dwh_create_date"))
    r2 = loads.new_run()
    loads.load_silver(wh, r2)
    b = rows_of_spark(wh.read("silver", "crm_sales_details").drop("dwh_create_date"))
    assert a == b
    stamps = wh.read("silver", "crm_cust_info").select("dwh_create_date").distinct().count()
    assert stamps == 1


def test_gold_fact_keys_refer_to_published_dimensions(spark, small_dir):
    _, wh = loads.build_warehouse_at(spark, small_dir, _root())
    fact, dp = wh.read("gold", "fact_sales"), wh.read("gold", "dim_products")
    keys = fact.where(F.col("product_key").isNotNull()).select("product_key").distinct()
    assert keys.join(dp, "product_key", "left_anti").count() == 0
    report = {r["check_name"]: r["row_count"] for r in wh.read("audit", "gold_validation").collect()}
    assert report["customer_key_repeated"] == 0


def _expected_ingest(d):
    con = duckdb.connect()
    return con.execute(f"SELECT count(DISTINCT file_name) FROM read_parquet('{d}/extract_lines.parquet')").fetchall()[0][0]


def test_define_layer_gives_typed_empty_tables(spark):
    wh = Warehouse(spark, _root())
    commits = wh.define_layer("silver", schemas.SILVER, loads.new_run())
    assert {c.table_name for c in commits} == set(schemas.SILVER)
    for name, schema in schemas.SILVER.items():
        df = wh.read("silver", name)
        assert df.count() == 0
        assert [(f.name, f.dataType) for f in df.schema] == [(f.name, f.dataType) for f in schema]


def _write_csv(spark, df, path):
    (df.write.option("header", True).option("quote", "").option("escape", "")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("nullValue", "").option("emptyValue", "").option("dateFormat", "yyyy-MM-dd")
     .csv(path))


def test_csv_extracts_round_trip_with_padding(spark, small_dir):
    from layerhouse.sources.extracts import read_csv_extract
    for name in ("erp_loc_a101", "erp_cust_az12"):
        src = spark.read.parquet(os.path.join(small_dir, f"{name}.parquet"))
        src = src.where(~F.col(src.columns[0]).contains(","))
        path = os.path.join(_root(), f"{name}.csv")
        _write_csv(spark, src, path)
        back = read_csv_extract(spark, path, schemas.BRONZE[name])
        # padding survives; empty fields come back as NULL (as do empty strings)
        norm = [F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) if t == "string" else F.col(c)
                for c, t in src.dtypes]
        assert rows_of_spark(back) == rows_of_spark(src.select(*norm))


def test_csv_row_with_extra_field_fails_the_load(spark):
    from layerhouse.sources.extracts import read_csv_extract
    root = _root()
    path = os.path.join(root, "loc.csv")
    with open(path, "w") as fh:
        # made-up extract: the second row holds a quoted comma, which splits it
        fh.write("CID,CNTRY\nCU-1, Germany \nCU-2,\"Korea, Republic of\"\n")
    df = read_csv_extract(spark, path, schemas.BRONZE["erp_loc_a101"])
    with pytest.raises(Exception):
        df.collect()
    ok = os.path.join(root, "ok.csv")
    with open(ok, "w") as fh:
        fh.write("CID,CNTRY\nCU-1, Germany \n\"CU-2\",\n")
    rows = read_csv_extract(spark, ok, schemas.BRONZE["erp_loc_a101"]).collect()
    assert [(r["cid"], r["cntry"]) for r in rows] == [("CU-1", " Germany "), ('"CU-2"', None)]


def test_published_views_read_current_versions(spark, small_dir):
    _, wh = loads.build_warehouse_at(spark, small_dir, _root())
    wh.publish_views("gold", schemas.GOLD_OBJECTS)
    n = spark.sql("SELECT count(*) FROM gold_fact_sales").first()[0]
    assert n == wh.read("gold", "fact_sales").count()


def test_delivered_csv_files_without_delivery_time(spark, tmp_path):
    """Made-up files in the columns that the source systems write."""
    (tmp_path / "crm_cust_info.csv").write_text(
        "cst_id,cst_key,cst_firstname,cst_lastname,cst_marital_status,cst_gndr,cst_create_date\n"
        "1,CU1, Ann,Lee ,S,F,2024-02-29\n,CU2,,,,,\n")
    (tmp_path / "crm_sales_details.csv").write_text(
        "sls_ord_num,sls_prd_key,sls_cust_id,sls_order_dt,sls_ship_dt,sls_due_dt,sls_sales,sls_quantity,sls_price\n"
        "SO1,AB-1,1,20240301,20240303,20240310,20,2,10\n")
    customers = read_source(spark, str(tmp_path), "crm_cust_info", "csv").collect()
    assert [(r["cst_id"], r["cst_firstname"], r["cst_lastname"]) for r in customers] == [(1, " Ann", "Lee "), (None, None, None)]
    assert all(r["extract_ts"] is not None for r in customers)
    sale = read_source(spark, str(tmp_path), "crm_sales_details", "csv").first()
    assert (sale["sls_order_dt"], sale["sls_sales"], sale["sls_price"]) == (20240301, 20, 10)
