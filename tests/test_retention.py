"""Erasing inactive customers: against SQL, and what the stored tables hold."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from layerhouse.plans import retention
from layerhouse.plans.loads import new_run
from layerhouse.sources import schemas
from layerhouse.sources.store import Warehouse
from tests.conftest import assert_same_rows, duck, rows_of_spark


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("as_of", [dt.date(2025, 6, 1), dt.date(2028, 2, 29)])
def test_counts_match_sql(spark, data_root, folder, as_of):
    source = os.path.join(data_root, folder)
    con = duck(source)
    con.execute(f"CREATE OR REPLACE VIEW crm_backorders AS SELECT * FROM '{source}/crm_backorders.parquet'")
    assert_same_rows(retention.expire_customer_data(spark, source, as_of), con,
                     retention.expire_customer_data_sql(as_of))


def _tables(spark):
    # Customers and orders made up for this test.  Ids 1 and 5 expire; 2 has a late order, 3 a
    # late backorder, 4 a late second row.  Ids 4 and 5 share a key.
    old, new, ts = dt.date(2015, 1, 1), dt.date(2024, 1, 1), dt.datetime(2024, 1, 2)
    customers = [(i, key, "A", "B", None, None, day, ts) for i, key, day in [
        (1, "AW-01", old), (1, None, None), (2, "AW02", old), (3, "AW03", old), (4, "AW04", old),
        (4, "AW04", new), (5, "aw 04", old), (None, "AW06", old), (5, "", old)]]
    line = lambda i, day: ("SO1", "P", i, day, None, None, 10, 1, 10, ts)
    sales = [line(1, 20150101), line(1, 20249999), line(2, 20240101), line(None, 20150101), line(9, 20150101)]
    erp = ["NASAW01", "AW-01", "aw02", "AW04", "AW06", "", None, "NAS"]
    rows = {"crm_cust_info": customers, "crm_sales_details": sales, "crm_backorders": [line(3, 20240101)],
            "erp_cust_az12": [(c, old, "F") for c in erp], "erp_loc_a101": [(c, "DE") for c in erp]}
    return {t: spark.createDataFrame(r, schemas.BRONZE.get(t, schemas.BRONZE["crm_sales_details"]))
            for t, r in rows.items()}


def test_erased_data_is_gone_and_sales_stay(spark):
    tables, as_of = _tables(spark), dt.date(2025, 1, 1)
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="layerhouse-retention-"))
    first = {r[0]: r[2] for r in retention.expire_customers(wh, tables, as_of, new_run()).collect()}
    assert first == {"crm_cust_info": 4, "crm_sales_details": 2, "crm_backorders": 0,
                     "erp_cust_az12": 2, "erp_loc_a101": 2}
    stored = {t: wh.read("bronze", t) for t in tables}
    assert {r[0] for r in stored["crm_cust_info"].select("cst_id").collect()} == {2, 3, 4, None}
    assert {r[0] for r in stored["erp_loc_a101"].select("cid").collect()} == {"aw02", "AW04", "AW06", "", None, "NAS"}
    assert sorted(str(r[0]) for r in stored["crm_sales_details"].select("sls_cust_id").collect()) == [
        "2", "9", "None", "None", "None"]
    others = [c for c in stored["crm_sales_details"].columns if c != "sls_cust_id"]
    assert rows_of_spark(stored["crm_sales_details"], others) == rows_of_spark(tables["crm_sales_details"], others)
    assert all(stored[t].columns == tables[t].columns for t in tables)

    again = retention.expire_customers(wh, stored, as_of, new_run())
    assert all(r["affected_rows"] == 0 for r in again.collect())
