"""Monthly reconciliations and the complete star, against SQL and their own laws."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from layerhouse.plans import complete_star, reconciliation, warehouse
from layerhouse.plans.loads import new_run
from layerhouse.sources.store import Warehouse
from tests.conftest import assert_same_rows, duck, rows_of_spark

CASES = {
    "shipping": (reconciliation.shipping_sla_by_country, reconciliation.SHIPPING_SLA_BY_COUNTRY_SQL),
    "restatement": (reconciliation.revenue_restatement_by_month, reconciliation.REVENUE_RESTATEMENT_BY_MONTH_SQL),
    "bridge": (reconciliation.revenue_bridge_by_month, reconciliation.REVENUE_BRIDGE_BY_MONTH_SQL),
    "star": (complete_star.load_complete_star, complete_star.COMPLETE_STAR_SQL),
}


@pytest.mark.parametrize("name", CASES)
def test_matches_sql(spark, odd_dir, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, odd_dir), duck(odd_dir), sql)


def test_lines_sent_again_restate_nothing(spark, small_dir):
    raw = warehouse.bronze_tables(spark, small_dir)["crm_sales_details"]
    again = raw.withColumn("extract_ts", F.expr("extract_ts + INTERVAL 90 DAYS"))
    assert rows_of_spark(reconciliation.revenue_restatement_of(raw)) == rows_of_spark(
        reconciliation.revenue_restatement_of(raw.unionByName(again)))


def test_every_line_has_one_member_in_each_dimension(spark, odd_dir):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="layerhouse-members-"))
    sales, products, customers = warehouse.dimension_rows(spark, odd_dir)
    for _ in range(2):  # a second load replaces the first
        complete_star.load_members(wh, sales, products, customers, new_run())
    lines = wh.read("gold", complete_star.LINES)
    assert rows_of_spark(lines, [c for c in sales.columns if c != "dwh_create_date"]) == rows_of_spark(
        sales.drop("dwh_create_date"))
    for name, rows in (("customer", customers), ("product", products)):
        key, members = f"{name}_key", wh.read("gold", complete_star.MEMBERS[name])
        assert members.select(key).distinct().count() == members.count()
        assert lines.join(members, key, "left_anti").count() == 0
        columns = [c for c in rows.columns if c != "dwh_create_date"]
        assert set(rows_of_spark(members.where("kind = 'known'"), columns)) <= set(rows_of_spark(rows, columns))
