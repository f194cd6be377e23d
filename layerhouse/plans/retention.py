"""Erasing customers who have been inactive for years.

A customer id expires when neither its CRM rows nor its orders reach the cutoff
date.  Its rows go from the customer table and, by customer key, from both ERP
tables.  Its sales lines stay for reporting, without the customer id.

The given tables are only read.  The five results are written to the warehouse's
bronze layer and switch over in one commit, so no reader ever sees a customer
erased from some tables and present in others.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from layerhouse.functions.cleansing import int_date
from layerhouse.plans.loads import new_run
from layerhouse.plans.silver import run_time
from layerhouse.session import freeze, scratch_path
from layerhouse.sources import schemas
from layerhouse.sources.extracts import extract_path, read_parquet_extract, read_source
from layerhouse.sources.store import Warehouse

SALES_TABLES = ("crm_sales_details", "crm_backorders")
ERP_TABLES = ("erp_cust_az12", "erp_loc_a101")
TABLES = ("crm_cust_info", *SALES_TABLES, *ERP_TABLES)


def shared_key(key: str) -> Column:
    """The form in which CRM and ERP customer keys agree; NULL for an empty key."""
    plain = F.translate(F.upper(key), " -", "")
    return F.nullif(F.regexp_replace(plain, "^NAS", ""), F.lit(""))


def expired_ids(tables: dict[str, DataFrame], as_of: _dt.date, years: int) -> DataFrame:
    """Customer ids without a creation or order date on or after the cutoff."""
    cutoff = F.add_months(F.lit(as_of), -12 * years)
    customers = tables["crm_cust_info"].where("cst_id IS NOT NULL")
    # One flag per id: rows are reduced before the shuffle, however many a customer has.
    active = customers.select("cst_id", (F.col("cst_create_date") >= cutoff).alias("active"), F.lit(True).alias("known"))
    for name in SALES_TABLES:
        active = active.unionByName(tables[name].where(int_date("sls_order_dt") >= cutoff).select(
            F.col("sls_cust_id").alias("cst_id"), F.lit(True).alias("active"), F.lit(False).alias("known")))
    return (active.groupBy("cst_id").agg(F.bool_or("known").alias("known"), F.bool_or("active").alias("active"))
            .where(F.col("known") & ~F.coalesce("active", F.lit(False))).select("cst_id"))


def without_expired(tables: dict[str, DataFrame], as_of: _dt.date, years: int) -> dict[str, DataFrame]:
    """The five tables without the data of expired customers."""
    expired = freeze(expired_ids(tables, as_of, years))
    customers = tables["crm_cust_info"]
    remaining = customers.join(expired, "cst_id", "left_anti").select(*customers.columns)
    keys = [rows.select(shared_key("cst_key").alias("_key")).where("_key IS NOT NULL").distinct()
            for rows in (customers.join(expired, "cst_id", "left_semi"), remaining)]
    erased_keys = freeze(keys[0].join(keys[1], "_key", "left_anti"))
    out = {"crm_cust_info": remaining}
    for name in SALES_TABLES:
        sales = tables[name]
        gone = expired.withColumnRenamed("cst_id", "_expired")
        kept_id = F.when(F.col("_expired").isNull(), F.col("sls_cust_id")).alias("sls_cust_id")
        out[name] = (sales.join(gone, F.col("sls_cust_id") == F.col("_expired"), "left")
                     .select(*[kept_id if c == "sls_cust_id" else c for c in sales.columns]))
    for name in ERP_TABLES:
        rows = tables[name]
        out[name] = rows.join(erased_keys, shared_key("cid") == F.col("_key"), "left_anti")
    return out


def expire_customers(wh: Warehouse, tables: dict[str, DataFrame], as_of: _dt.date, run_id: str,
                     years: int = 3) -> DataFrame:
    """Store ``tables`` without expired customers; per table its rows before and
    the rows erased or, for sales, parted from their customer."""
    staged, report = [], []
    for name, rows in without_expired(tables, as_of, years).items():
        # What changes is rows in customer tables and ids in sales tables.
        changing = F.count("sls_cust_id" if name in SALES_TABLES else F.lit(1))
        version, count = wh.stage(rows, "bronze", name, run_id)
        staged.append(("bronze", name, version, count))
        before = tables[name].agg(F.count(F.lit(1)), changing).first()
        after = wh.spark.read.parquet(wh.table_path("bronze", name, version)).agg(changing).first()
        report.append((name, before[0], before[1] - after[0]))
    wh.commit(run_id, staged)
    return wh.spark.createDataFrame(report, "table_name string, row_count bigint, affected_rows bigint")


def expire_customer_data(spark: SparkSession, source_dir: str, as_of: _dt.date | None = None,
                         years: int = 3) -> DataFrame:
    """Erase customers inactive for ``years`` up to ``as_of`` (today) from the extracts' copies."""
    tables = {name: read_source(spark, source_dir, name) for name in TABLES if name != "crm_backorders"}
    tables["crm_backorders"] = read_parquet_extract(
        spark, extract_path(source_dir, "crm_backorders"), schemas.BRONZE["crm_sales_details"])
    return expire_customers(Warehouse(spark, scratch_path(spark, "warehouse")), tables,
                            as_of or run_time().date(), new_run(), years)


def expire_customer_data_sql(as_of: _dt.date, years: int = 3) -> str:
    return f"""
WITH sales AS (
  SELECT 'crm_sales_details' AS t, sls_cust_id AS id, sls_order_dt AS d FROM crm_sales_details
  UNION ALL SELECT 'crm_backorders', sls_cust_id, sls_order_dt FROM crm_backorders),
active AS (
  SELECT cst_id AS id FROM crm_cust_info WHERE cst_create_date >= DATE '{as_of}' - INTERVAL {years} YEAR
  UNION SELECT id FROM sales WHERE length(CAST(d AS VARCHAR)) = 8
    AND try_strptime(CAST(d AS VARCHAR), '%Y%m%d') >= DATE '{as_of}' - INTERVAL {years} YEAR),
cust AS (
  SELECT cst_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM active WHERE id = cst_id) AS gone, cst_id,
         regexp_replace(replace(replace(upper(cst_key), ' ', ''), '-', ''), '^NAS', '') AS k
  FROM crm_cust_info),
keys AS (SELECT k FROM cust WHERE k <> '' GROUP BY k HAVING bool_and(gone)),
erp AS (
  SELECT t, regexp_replace(replace(replace(upper(cid), ' ', ''), '-', ''), '^NAS', '') AS k
  FROM (SELECT 'erp_cust_az12' AS t, cid FROM erp_cust_az12
        UNION ALL SELECT 'erp_loc_a101', cid FROM erp_loc_a101))
SELECT 'crm_cust_info' AS table_name, count(*) AS row_count, count(*) FILTER (WHERE gone) AS affected_rows FROM cust
UNION ALL SELECT t, count(*), count(*) FILTER (WHERE id IN (SELECT cst_id FROM cust WHERE gone)) FROM sales GROUP BY t
UNION ALL SELECT t, count(*), count(*) FILTER (WHERE k IN (SELECT k FROM keys)) FROM erp GROUP BY t"""
