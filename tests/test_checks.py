"""Quality checks and validation suites against SQL statements and
against small tables with planted defects."""

from __future__ import annotations

import datetime as dt

import pytest

from layerhouse.plans import checks as K
from tests.conftest import assert_same_rows, duck, rows_of_spark, scalar

AS_OF = dt.date(2025, 6, 30)

CASES = {
    "customer_id_violations": (K.customer_id_violations, K.CUSTOMER_ID_VIOLATIONS_SQL),
    "product_id_violations": (K.product_id_violations, K.PRODUCT_ID_VIOLATIONS_SQL),
    "customer_key_spaces": (K.customer_key_spaces, K.CUSTOMER_KEY_SPACES_SQL),
    "product_name_spaces": (K.product_name_spaces, K.PRODUCT_NAME_SPACES_SQL),
    "category_spaces": (K.category_spaces, K.CATEGORY_SPACES_SQL),
    "product_cost_violations": (K.product_cost_violations, K.PRODUCT_COST_VIOLATIONS_SQL),
    "product_date_order_violations": (K.product_date_order_violations,
                                      K.PRODUCT_DATE_ORDER_VIOLATIONS_SQL),
    "raw_due_date_violations": (K.raw_due_date_violations, K.RAW_DUE_DATE_VIOLATIONS_SQL),
    "sales_date_order_violations": (K.sales_date_order_violations,
                                    K.SALES_DATE_ORDER_VIOLATIONS_SQL),
    "sales_amount_violations": (K.sales_amount_violations, K.SALES_AMOUNT_VIOLATIONS_SQL),
    "column_value_profiles": (K.column_value_profiles, K.COLUMN_VALUE_PROFILES_SQL),
    "dimension_key_duplicates": (K.dimension_key_duplicates, K.DIMENSION_KEY_DUPLICATES_SQL),
    "fact_orphan_rows": (K.fact_orphan_rows, K.FACT_ORPHAN_ROWS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_check_matches_sql(spark, odd_dir, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, odd_dir), duck(odd_dir), sql)


def test_birth_dates_with_as_of(spark, odd_dir):
    df = K.birth_date_violations(spark, odd_dir, as_of=AS_OF)
    assert_same_rows(df, duck(odd_dir), K.birth_date_violations_sql(AS_OF))


def test_validate_silver_counts_each_check(spark, sf_dir):
    report = {r["check_name"]: r["row_count"]
              for r in K.validate_silver(spark, sf_dir, as_of=AS_OF).collect()}
    assert len(report) == 16
    con = duck(sf_dir)
    assert report["customer_id_violations"] == 0
    for name in ("product_id_violations", "sales_amount_violations", "raw_due_date_violations"):
        job, sql = CASES[name]
        assert report[name] == scalar(con, f"SELECT count(*) FROM ({sql})")
    assert report["birth_date_violations"] == scalar(
        con, f"SELECT count(*) FROM ({K.birth_date_violations_sql(AS_OF)})")
    # the five value profiles count distinct values, NULL included
    n = scalar(con, "SELECT count(*) FROM (SELECT DISTINCT cntry FROM ("
               + K.over_layers("SELECT * FROM silver_locations") + "))")
    assert report["country_values"] == n


def test_validate_gold(spark, sf_dir):
    report = {r["check_name"]: r["row_count"] for r in K.validate_gold(spark, sf_dir).collect()}
    assert report["customer_key_repeated"] == 0
    assert report["product_key_repeated"] == 0
    orphans = K.fact_orphan_rows(spark, sf_dir).count()
    assert report["fact_missing_dimension"] == orphans > 0


def test_checks_on_planted_rows(spark):
    # made-up rows for the test: a padded key, a NULL id, a repeated id
    rows = [(1, " CU1", "a", "b", "S", "F", dt.date(2020, 1, 1)),
            (1, "CU1 ", "a", "b", "S", "F", dt.date(2020, 1, 1)),
            (None, "CU2", "a", "b", "M", "M", None),
            (2, "   ", "a", "b", "M", "M", None)]
    df = spark.createDataFrame(rows, "cst_id long, cst_key string, cst_firstname string, "
                               "cst_lastname string, cst_marital_status string, cst_gndr string, "
                               "cst_create_date date")
    assert rows_of_spark(K.customer_id_check(df)) == {(1, 2): 1, (None, 1): 1}
    assert rows_of_spark(K.customer_key_space_check(df)) == {(" CU1",): 1, ("   ",): 1}


def test_shared_scan_sales_counts_equal_the_checks(spark, odd_dir):
    from layerhouse.sources.extracts import read_source
    raw = read_source(spark, odd_dir, "crm_sales_details")
    shared = {r["check_name"]: r["row_count"] for r in K.sales_check_counts(raw).collect()}
    assert shared == {
        "raw_due_date_violations": K.raw_due_date_violations(spark, odd_dir).count(),
        "sales_date_order_violations": K.sales_date_order_violations(spark, odd_dir).count(),
        "sales_amount_violations": K.sales_amount_violations(spark, odd_dir).count(),
    }
