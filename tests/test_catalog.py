"""Published views, declared tables, the findings report and stable customer keys."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from layerhouse.operators.quality import sorted_report
from layerhouse.plans import catalog, checks, customer_keys, definitions
from layerhouse.plans.incremental import arrival_batches
from layerhouse.plans.loads import LoadError, new_run, refresh_all
from layerhouse.sources import schemas, store
from layerhouse.sources.extracts import read_source
from layerhouse.sources.store import Warehouse
from tests.conftest import assert_same_rows, duck, rows_of_spark


def fresh(spark) -> Warehouse:
    return Warehouse(spark, tempfile.mkdtemp(prefix="layerhouse-catalog-"))


def test_gold_can_be_queried_by_name(spark, odd_dir):
    spark.range(3).createOrReplaceTempView("dim_customers")
    got = {(r["object_name"], r["column_name"]): r for r in catalog.publish_gold_catalog(spark, odd_dir).collect()}
    assert [(o, f.name) for o in schemas.GOLD_OBJECTS for f in schemas.GOLD[o]] == sorted(
        got, key=lambda k: (schemas.GOLD_OBJECTS.index(k[0]), got[k]["position"]))
    for name in schemas.GOLD_OBJECTS:
        rows = spark.sql(f"SELECT * FROM {name}").collect()
        for i, field in enumerate(schemas.GOLD[name], 1):
            r, values = got[name, field.name], [row[field.name] for row in rows]
            assert (r["position"], r["data_type"], r["row_count"]) == (i, field.dataType.simpleString(), len(rows))
            assert r["null_count"] == values.count(None)
            assert r["distinct_count"] == len({v for v in values if v is not None})
    lost = spark.sql("SELECT 1 FROM fact_sales f LEFT ANTI JOIN dim_customers c ON f.customer_key = c.customer_key "
                     "WHERE f.customer_key IS NOT NULL")
    assert lost.isEmpty()
    assert not any(t.isTemporary for t in spark.catalog.listTables() if t.name in schemas.GOLD_OBJECTS)


def test_catalog_of_an_empty_table(spark):
    spark.createDataFrame([], "a int, b string").createOrReplaceTempView("nothing_here")
    assert [tuple(r)[3:] for r in catalog.column_catalog(spark, ["nothing_here"]).orderBy("position").collect()] == [
        ("int", 0, 0, 0), ("string", 0, 0, 0)]


def test_misfits_of_declared_types(spark):
    rows = [("x" * 50, 2**31 - 1, dt.date(1, 1, 1)), ("x" * 50 + " ", 2**31, None), ("\U0001f600" * 25, -2**31, None),
            ("\U0001f600" * 26, -2**31 - 1, None), (None, None, None), ("x" * 51, 0, None)]
    df = spark.createDataFrame(rows, "t string, n bigint, d date")
    got = [tuple(r) for r in definitions.misfit_report(df, "bronze", "made_up").orderBy("position").collect()]
    assert got == [("bronze", "made_up", "t", 1, "varchar(50)", 3), ("bronze", "made_up", "n", 2, "int", 2),
                   ("bronze", "made_up", "d", 3, "date", 0)]


def test_defined_tables_hold_every_row(spark, odd_dir):
    got = definitions.define_layer_tables(spark, odd_dir).collect()
    assert len(got) == sum(len(s) for tables in definitions.DEFINITIONS.values() for s in tables.values())
    con = duck(odd_dir)
    for r in got:
        if r["layer"] == "bronze" and r["declared_type"] == "varchar(50)":
            long = con.execute(f"SELECT count(*) FROM {r['table_name']} WHERE len({r['column_name']}) > 50").fetchall()[0][0]
            assert r["misfit_count"] == long


def test_loads_must_fit_their_tables(spark, odd_dir):
    wh, run = fresh(spark), new_run()
    wh.define_layer("bronze", definitions.DEFINITIONS["bronze"], run)
    good = read_source(spark, odd_dir, "erp_loc_a101")
    refresh_all(wh, "bronze", {"erp_loc_a101": good}, run, {}, defined=True)
    wrong = [good.select("cntry", "cid"), good.withColumnRenamed("cid", "id"), good.withColumn("more", F.lit(1)),
             good.withColumn("cid", F.lit(1)), good.drop("cid")]
    for df in wrong:
        with pytest.raises(store.ColumnMismatch):
            wh.refresh_defined(df, "bronze", "erp_loc_a101", run)
    with pytest.raises(LoadError):
        refresh_all(wh, "bronze", {"erp_loc_a101": wrong[0]}, run, {}, defined=True)
    assert rows_of_spark(wh.read("bronze", "erp_loc_a101")) == rows_of_spark(good)


def test_sorted_report_orders_by_value(spark):
    rows = [(10, "b", dt.date(2020, 1, 2), True), (9, "é", dt.date(1969, 1, 1), False), (-5, None, None, None), (None, "a", None, None),
            (9, "é", dt.date(1970, 1, 1), False), (9, "z", None, True), (9, "z", None, False), (10, "b", dt.date(2020, 1, 2), True)]
    df = spark.createDataFrame(rows, "n int, t string, d date, b boolean")
    got = sorted_report({"one": df, "two": df.select("t"), "none": df.where("n > 99")}).orderBy("check_name", "position").collect()
    low = lambda row: tuple((v is not None, v.encode() if isinstance(v, str) else v) for v in row)
    text = lambda v: None if v is None else str(v).lower() if isinstance(v, bool) else str(v)
    want = [("one", i, [text(v) for v in r]) for i, r in enumerate(sorted(rows, key=low), 1)]
    want += [("two", i, [r[0]]) for i, r in enumerate(sorted([(r[1],) for r in rows], key=low), 1)]
    assert [tuple(r) for r in got] == want


def test_findings_agree_with_both_validations(spark, odd_dir):
    as_of = dt.date(2026, 1, 1)
    report = checks.quality_findings_report(spark, odd_dir, as_of)
    got = {r["check_name"]: (r["n"], r["last"]) for r in report.groupBy("check_name").agg(
        F.count(F.lit(1)).alias("n"), F.max("position").alias("last")).collect()}
    counts = checks.validate_silver(spark, odd_dir, as_of).unionByName(checks.validate_gold(spark, odd_dir)).collect()
    assert got == {r["check_name"]: (r["row_count"], r["row_count"]) for r in counts if r["row_count"]}


def test_customer_keys_do_not_depend_on_runs(spark, odd_dir):
    sql, con = customer_keys.CUSTOMER_KEYS_SQL, duck(odd_dir)
    assert_same_rows(customer_keys.assign_stable_customer_keys(spark, odd_dir), con, sql)
    raw = read_source(spark, odd_dir, "crm_cust_info")
    wh, run, before = fresh(spark), new_run(), {}
    batches = arrival_batches(raw, "quarter")[::3] + [("all", raw)]
    wh_all = fresh(spark)
    customer_keys.assign_customer_keys(wh_all, raw, run)
    assert_same_rows(customer_keys.customer_keys(wh_all), con, sql)
    for _, batch in batches:
        customer_keys.assign_customer_keys(wh, batch, run)
        assert customer_keys.assign_customer_keys(wh, batch, run) == 0
        now = {r["cst_id"]: r["customer_key"] for r in customer_keys.customer_keys(wh).collect()}
        assert before.items() <= now.items() and sorted(now.values()) == list(range(1, len(now) + 1))
        before = now


def test_commits_keep_their_order_when_the_clock_steps_back(spark, monkeypatch):
    wh = fresh(spark)
    wh.refresh(spark.range(1), "audit", "numbers", "a")

    class Earlier(dt.datetime):
        @classmethod
        def now(cls, tz=None):
            return dt.datetime(2001, 1, 1, tzinfo=tz)

    monkeypatch.setattr(store._dt, "datetime", Earlier)
    wh.refresh(spark.range(5), "audit", "numbers", "b")
    monkeypatch.undo()
    assert wh.read("audit", "numbers").count() == 5
