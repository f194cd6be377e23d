"""Quality checks run after a load, and the two validation suites.

Each check returns its offending rows.  The suites return one row per
check with its row count; all counts of a suite form one Spark job (a union
of small aggregates), so shared inputs are scanned together rather than once
per check.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerhouse.functions.cleansing import BIRTH_DATE_MIN, int_date_violation
from layerhouse.operators import quality as Qy
from layerhouse.plans import gold as G
from layerhouse.plans import silver as S
from layerhouse.plans import warehouse as W
from layerhouse.plans.statements import over_layers
from layerhouse.sources.extracts import read_source


def _today() -> _dt.date:
    return _dt.datetime.now(_dt.timezone.utc).date()


# -- single checks over DataFrames -----------------------------------------
def customer_id_check(customers: DataFrame) -> DataFrame:
    return Qy.check_primary_key(customers, "cst_id")


def product_id_check(products: DataFrame) -> DataFrame:
    return Qy.check_primary_key(products, "prd_id")


def customer_key_space_check(customers: DataFrame) -> DataFrame:
    return Qy.check_leading_spaces(customers, ["cst_key"]).select("cst_key")


def product_name_space_check(products: DataFrame) -> DataFrame:
    return Qy.check_leading_spaces(products, ["prd_nm"]).select("prd_nm")


def category_space_check(categories: DataFrame) -> DataFrame:
    return (Qy.check_leading_spaces(categories, ["cat", "subcat", "maintenance"])
            .select("id", "cat", "subcat", "maintenance"))


def product_cost_check(products: DataFrame) -> DataFrame:
    return Qy.check_negative_or_null(products, "prd_cost").select("prd_cost")


def product_date_order_check(products: DataFrame) -> DataFrame:
    return (Qy.check_date_order(products, [("prd_start_dt", "prd_end_dt")])
            .select("prd_key", "prd_start_dt", "prd_end_dt"))


def raw_due_date_check(bronze_sales: DataFrame) -> DataFrame:
    return Qy.check_int_dates(bronze_sales, "sls_due_dt")


def sales_date_order_check(sales: DataFrame) -> DataFrame:
    return (Qy.check_date_order(sales, [("sls_order_dt", "sls_ship_dt"),
                                        ("sls_order_dt", "sls_due_dt")])
            .select(*S.SALES_COLUMNS))


def sales_amount_check(sales: DataFrame) -> DataFrame:
    return Qy.check_amount_identity(sales, "sls_sales", "sls_quantity", "sls_price")


def birth_date_check(demographics: DataFrame, as_of: _dt.date | None = None) -> DataFrame:
    return Qy.check_date_range(demographics, "bdate", BIRTH_DATE_MIN, as_of or _today())


PROFILED = [
    ("crm_cust_info", "cst_marital_status", "marital_status_values"),
    ("crm_prd_info", "prd_line", "product_line_values"),
    ("erp_cust_az12", "gen", "gender_values"),
    ("erp_loc_a101", "cntry", "country_values"),
    ("erp_px_cat_g1v2", "maintenance", "maintenance_values"),
]


def value_profiles(silver: dict[str, DataFrame]) -> DataFrame:
    parts = [Qy.value_profile(silver[t], c, t, c) for t, c, _ in PROFILED]
    return reduce(DataFrame.unionByName, parts)


def silver_checks(silver: dict[str, DataFrame], bronze_sales: DataFrame,
                  as_of: _dt.date | None = None) -> dict[str, DataFrame]:
    """The sixteen silver-stage queries by name, as offending rows (or, for
    the five value profiles, the distinct values)."""
    c, p = silver["crm_cust_info"], silver["crm_prd_info"]
    s, a = silver["crm_sales_details"], silver["erp_cust_az12"]
    loc, g = silver["erp_loc_a101"], silver["erp_px_cat_g1v2"]
    return {
        "customer_id_violations": customer_id_check(c),
        "customer_key_spaces": customer_key_space_check(c),
        "marital_status_values": c.select("cst_marital_status").distinct(),
        "product_id_violations": product_id_check(p),
        "product_name_spaces": product_name_space_check(p),
        "product_cost_violations": product_cost_check(p),
        "product_line_values": p.select("prd_line").distinct(),
        "product_date_order_violations": product_date_order_check(p),
        "raw_due_date_violations": raw_due_date_check(bronze_sales),
        "sales_date_order_violations": sales_date_order_check(s),
        "sales_amount_violations": sales_amount_check(s),
        "birth_date_violations": birth_date_check(a, as_of),
        "gender_values": a.select("gen").distinct(),
        "country_values": loc.select("cntry").distinct(),
        "category_spaces": category_space_check(g),
        "maintenance_values": g.select("maintenance").distinct(),
    }


def gold_checks(gold: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The three star-schema checks by name, as offending rows."""
    return {
        "customer_key_repeated": Qy.check_unique(gold["dim_customers"], "customer_key"),
        "product_key_repeated": Qy.check_unique(gold["dim_products"], "product_key"),
        "fact_missing_dimension": orphan_fact_rows(gold),
    }


def sales_check_counts(bronze_sales: DataFrame) -> DataFrame:
    """Row counts of the three sales checks from one scan of the sales
    table: raw due dates, date order and the amount identity.

    The amount check counts distinct offending (amount, quantity, price)
    triples, so the scan groups by that triple, with NULL standing for every
    row that passes; passing rows collapse into one group map-side and the
    shuffle carries little more than the distinct offending triples."""
    cleaned = bronze_sales.select(
        F.coalesce(int_date_violation(F.col("sls_due_dt")), F.lit(False)).alias("_due_bad"),
        *[v.alias(k) for k, v in S.silver_sales_columns().items()])
    order_bad = F.coalesce(F.col("sls_order_dt") > F.col("sls_ship_dt"), F.lit(False)) | F.coalesce(
        F.col("sls_order_dt") > F.col("sls_due_dt"), F.lit(False))
    triple = F.when(Qy.amount_identity_broken("sls_sales", "sls_quantity", "sls_price"),
                    F.struct("sls_sales", "sls_quantity", "sls_price"))
    grouped = cleaned.groupBy(triple.alias("_t")).agg(
        F.count_if(F.col("_due_bad")).alias("_due"), F.count_if(order_bad).alias("_order"))
    totals = grouped.agg(F.sum("_due").cast("bigint").alias("raw_due_date_violations"),
                         F.sum("_order").cast("bigint").alias("sales_date_order_violations"),
                         F.count("_t").alias("sales_amount_violations"))
    return totals.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("check_name"), F.col(c).alias("row_count"))
        for c in ("raw_due_date_violations", "sales_date_order_violations",
                  "sales_amount_violations")])).alias("r")).select("r.*")


def count_report(checks: dict[str, DataFrame]) -> DataFrame:
    """One row per check: check_name and row_count, as one job."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("check_name"), "row_count")
             for name, df in checks.items()]
    return reduce(DataFrame.unionByName, parts)


def orphan_fact_rows(gold: dict[str, DataFrame]) -> DataFrame:
    return Qy.check_references(
        gold["fact_sales"],
        [(gold["dim_products"], "product_key", "missing_product"),
         (gold["dim_customers"], "customer_key", "missing_customer")],
        keep=["order_number", "order_date", "sales", "quantity", "price"])


def key_duplicates(gold: dict[str, DataFrame]) -> DataFrame:
    checked = [("dim_customers", "customer_key"), ("dim_customers", "customer_id"),
               ("dim_products", "product_key"), ("dim_products", "product_number")]
    parts = [Qy.check_unique(gold[d], c)
             .select(F.lit(d).alias("dimension"), F.lit(c).alias("column_name"),
                     F.col(c).cast("string").alias("key_value"), "duplicate_count")
             for d, c in checked]
    return reduce(DataFrame.unionByName, parts)


# -- jobs over a folder of extracts ------------------------------------------
def customer_id_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    return customer_id_check(W.silver_customers(spark, source_dir))


def product_id_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    return product_id_check(W.silver_products(spark, source_dir))


def customer_key_spaces(spark: SparkSession, source_dir: str) -> DataFrame:
    return customer_key_space_check(W.silver_customers(spark, source_dir))


def product_name_spaces(spark: SparkSession, source_dir: str) -> DataFrame:
    return product_name_space_check(W.silver_products(spark, source_dir))


def category_spaces(spark: SparkSession, source_dir: str) -> DataFrame:
    return category_space_check(W.silver_categories(spark, source_dir))


def product_cost_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    return product_cost_check(W.silver_products(spark, source_dir))


def product_date_order_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    return product_date_order_check(W.silver_products(spark, source_dir))


def raw_due_date_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    return raw_due_date_check(read_source(spark, source_dir, "crm_sales_details"))


def sales_date_order_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales_date_order_check(W.silver_sales(spark, source_dir))


def sales_amount_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales_amount_check(W.silver_sales(spark, source_dir))


def birth_date_violations(spark: SparkSession, source_dir: str,
                          as_of: _dt.date | None = None) -> DataFrame:
    return birth_date_check(W.silver_demographics(spark, source_dir), as_of)


def column_value_profiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return value_profiles(W.silver_tables(spark, source_dir))


def dimension_key_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    return key_duplicates(W.gold_tables(spark, source_dir))


def fact_orphan_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return orphan_fact_rows(W.gold_tables(spark, source_dir))


SALES_CHECKS = ("raw_due_date_violations", "sales_date_order_violations", "sales_amount_violations")


def silver_report(silver: dict[str, DataFrame], bronze_sales: DataFrame,
                  as_of: _dt.date | None = None) -> DataFrame:
    """Row count of each of the sixteen silver checks.  The three sales
    checks share one scan of the sales table; the rest read the smaller
    tables."""
    others = {k: v for k, v in silver_checks(silver, bronze_sales, as_of).items()
              if k not in SALES_CHECKS}
    return count_report(others).unionByName(sales_check_counts(bronze_sales))


def validate_silver(spark: SparkSession, source_dir: str,
                    as_of: _dt.date | None = None) -> DataFrame:
    silver = W.silver_tables(spark, source_dir)
    bronze_sales = read_source(spark, source_dir, "crm_sales_details")
    return silver_report(silver, bronze_sales, as_of)


def validate_gold(spark: SparkSession, source_dir: str) -> DataFrame:
    return count_report(gold_checks(W.gold_tables(spark, source_dir)))


def quality_findings_report(spark: SparkSession, source_dir: str, as_of: _dt.date | None = None) -> DataFrame:
    """Every row that the silver and gold checks find, sorted and numbered for a
    person to work through after a load."""
    tables = W.silver_tables(spark, source_dir)
    silver = silver_checks(tables, read_source(spark, source_dir, "crm_sales_details"), as_of)
    gold = gold_checks(G.build_gold(tables))
    for name, key in (("customer_key_repeated", "customer_key"), ("product_key_repeated", "product_key")):
        gold[name] = gold[name].select(key)
    return Qy.sorted_report(silver | gold)


# -- the same checks as SQL statements ----------------------------------------
CUSTOMER_ID_VIOLATIONS_SQL = over_layers("""
SELECT cst_id, count(*) AS row_count FROM silver_customers GROUP BY cst_id
HAVING count(*) > 1 OR cst_id IS NULL""")

PRODUCT_ID_VIOLATIONS_SQL = over_layers("""
SELECT prd_id, count(*) AS row_count FROM silver_products GROUP BY prd_id
HAVING count(*) > 1 OR prd_id IS NULL""")

CUSTOMER_KEY_SPACES_SQL = over_layers("""
SELECT cst_key FROM silver_customers WHERE cst_key LIKE ' %'""")

PRODUCT_NAME_SPACES_SQL = over_layers("""
SELECT prd_nm FROM silver_products WHERE prd_nm LIKE ' %'""")

CATEGORY_SPACES_SQL = over_layers("""
SELECT id, cat, subcat, maintenance FROM silver_categories
WHERE cat LIKE ' %' OR subcat LIKE ' %' OR maintenance LIKE ' %'""")

PRODUCT_COST_VIOLATIONS_SQL = over_layers("""
SELECT prd_cost FROM silver_products WHERE prd_cost < 0 OR prd_cost IS NULL""")

PRODUCT_DATE_ORDER_VIOLATIONS_SQL = over_layers("""
SELECT prd_key, prd_start_dt, prd_end_dt FROM silver_products WHERE prd_end_dt < prd_start_dt""")

RAW_DUE_DATE_VIOLATIONS_SQL = """
SELECT nullif(sls_due_dt, 0) AS sls_due_dt FROM crm_sales_details
WHERE sls_due_dt <= 0 OR length(CAST(sls_due_dt AS VARCHAR)) <> 8
   OR sls_due_dt > 20500101 OR sls_due_dt < 19000101"""

SALES_DATE_ORDER_VIOLATIONS_SQL = over_layers("""
SELECT * FROM silver_sales WHERE sls_order_dt > sls_ship_dt OR sls_order_dt > sls_due_dt""")

SALES_AMOUNT_VIOLATIONS_SQL = over_layers("""
SELECT DISTINCT sls_sales, sls_quantity, sls_price FROM silver_sales
WHERE sls_sales <> sls_quantity * sls_price OR sls_sales IS NULL OR sls_quantity IS NULL
   OR sls_price IS NULL OR sls_sales <= 0 OR sls_quantity <= 0 OR sls_price <= 0""")


def birth_date_violations_sql(as_of: _dt.date) -> str:
    return over_layers(f"""
SELECT DISTINCT bdate FROM silver_demographics
WHERE bdate < DATE '1924-01-01' OR bdate > DATE '{as_of.isoformat()}'""")


COLUMN_VALUE_PROFILES_SQL = over_layers("""
SELECT 'crm_cust_info' AS table_name, 'cst_marital_status' AS column_name,
       cst_marital_status AS value, count(*) AS value_count
FROM silver_customers GROUP BY cst_marital_status
UNION ALL SELECT 'crm_prd_info', 'prd_line', prd_line, count(*) FROM silver_products GROUP BY prd_line
UNION ALL SELECT 'erp_cust_az12', 'gen', gen, count(*) FROM silver_demographics GROUP BY gen
UNION ALL SELECT 'erp_loc_a101', 'cntry', cntry, count(*) FROM silver_locations GROUP BY cntry
UNION ALL SELECT 'erp_px_cat_g1v2', 'maintenance', maintenance, count(*)
          FROM silver_categories GROUP BY maintenance""")

DIMENSION_KEY_DUPLICATES_SQL = over_layers("""
SELECT 'dim_customers' AS dimension, 'customer_id' AS column_name,
       CAST(customer_id AS VARCHAR) AS key_value, count(*) AS duplicate_count
FROM dim_customers GROUP BY customer_id HAVING count(*) > 1
UNION ALL SELECT 'dim_products', 'product_number', product_number, count(*)
FROM dim_products GROUP BY product_number HAVING count(*) > 1""")

FACT_ORPHAN_ROWS_SQL = over_layers("""
SELECT order_number, order_date, sales, quantity, price,
       product_key IS NULL AS missing_product, customer_key IS NULL AS missing_customer
FROM fact_sales WHERE product_key IS NULL OR customer_key IS NULL""")
