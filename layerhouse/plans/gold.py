"""Gold star schema: two dimensions with gap-free surrogate keys and the
sales fact at sales-line grain.

Keys are positions, fixed when the dimensions are built (see
``operators.keys``); the fact is built from those same frozen dimensions, so
every reader of one published version sees consistent keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerhouse.functions.cleansing import UNKNOWN_CUSTOMER, prefer, text_key
from layerhouse.operators.history import current_versions
from layerhouse.operators.joins import (busy_keys, enrich, few_enough_to_broadcast, ids_lie_close,
                                        left_join_spread, left_join_text, look_up_number)
from layerhouse.operators.keys import assign_surrogate_keys

DIM_CUSTOMER_COLUMNS = ["customer_key", "customer_id", "customer_number", "first_name",
                        "last_name", "marital_status", "gender", "country", "birth_date",
                        "create_date", "dwh_create_date"]
DIM_PRODUCT_COLUMNS = ["product_key", "product_id", "product_number", "product_name",
                       "product_cost", "category", "subcategory", "maintenance", "product_line",
                       "start_date", "dwh_create_date"]
FACT_COLUMNS = ["order_number", "product_key", "customer_key", "order_date", "shipping_date",
                "due_date", "sales", "quantity", "price", "dwh_create_date"]
STAR_COLUMNS = ["order_number", "order_date", "sales", "quantity", "price", "product_number",
                "product_name", "category", "subcategory", "product_line", "customer_id",
                "customer_number", "country", "gender"]


def customer_rows(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Rows of the customer dimension before numbering: CRM customers
    enriched with ERP birth date, gender and country.

    Unmatched customers stay; a customer matching k demographic and m
    location rows gives k*m rows, as the source systems deliver them.
    """
    a = demographics.select(F.col("cid").alias("a_cid"), F.col("bdate").alias("a_bdate"),
                            F.col("gen").alias("a_gen"))
    loc = locations.select(F.col("cid").alias("l_cid"), F.col("cntry").alias("l_cntry"))
    joined = enrich(customers, [(a, "cst_key", "a_cid"), (loc, "cst_key", "l_cid")])
    rows = joined.select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        F.col("cst_marital_status").alias("marital_status"),
        prefer("cst_gndr", "a_gen", UNKNOWN_CUSTOMER).alias("gender"),
        F.col("l_cntry").alias("country"),
        F.col("a_bdate").alias("birth_date"),
        F.col("cst_create_date").alias("create_date"),
        "dwh_create_date",
    )
    return rows


def dim_customers(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """The customer dimension: its rows numbered 1..N by customer id."""
    rows = customer_rows(customers, demographics, locations)
    return assign_surrogate_keys(rows, [F.col("customer_id")], "customer_key").select(
        *DIM_CUSTOMER_COLUMNS)


def product_rows(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Rows of the product dimension before numbering: current product
    versions enriched with category, subcategory and maintenance.  The
    category lookup is a fixed list of a few dozen rows, so it is broadcast."""
    g = categories.select(F.col("id").alias("g_id"), "cat", "subcat",
                          F.col("maintenance").alias("g_maintenance"))
    joined = left_join_text(current_versions(products, "prd_end_dt"), g, "cat_id", "g_id",
                            broadcast_right=True)
    rows = joined.select(
        F.col("prd_id").alias("product_id"),
        F.col("prd_key").alias("product_number"),
        F.col("prd_nm").alias("product_name"),
        F.col("prd_cost").alias("product_cost"),
        F.col("cat").alias("category"),
        F.col("subcat").alias("subcategory"),
        F.col("g_maintenance").alias("maintenance"),
        F.col("prd_line").alias("product_line"),
        F.col("prd_start_dt").alias("start_date"),
        "dwh_create_date",
    )
    return rows


def dim_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """The product dimension: its rows numbered 1..N by product id."""
    rows = product_rows(products, categories)
    return assign_surrogate_keys(rows, [F.col("product_id")], "product_key").select(
        *DIM_PRODUCT_COLUMNS)


def fact_sales(sales: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Sales lines with product number and customer id swapped for the
    dimensions' surrogate keys.  Only the two key columns of each dimension
    enter the join; order dates play no part.

    The lines, by far the most rows, stay where they are while the keys of a dimension
    can be broadcast.  Otherwise they are shuffled, and a customer or product with a
    large share of all lines is spread over tasks."""
    p = products.select(F.col("product_number").alias("_p_number"), "product_key")
    c = customers.select(F.col("customer_id").alias("_c_id"), "customer_key")
    product, customer = text_key("sls_prd_key"), F.col("sls_cust_id")
    if few_enough_to_broadcast(p):
        with_p = left_join_text(sales, p, "sls_prd_key", "_p_number", broadcast_right=True)
    else:
        with_p = left_join_spread(sales, p, product, text_key("_p_number"), *busy_keys(sales, product), ["sls_ord_num"])
    if ids_lie_close(c, "_c_id"):
        with_c = look_up_number(with_p, c, "sls_cust_id", "_c_id", "customer_key")
    else:
        with_c = left_join_spread(with_p, c, customer, F.col("_c_id"), *busy_keys(sales, customer), ["sls_ord_num"])
    return with_c.select(
        F.col("sls_ord_num").alias("order_number"),
        "product_key",
        "customer_key",
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("shipping_date"),
        F.col("sls_due_dt").alias("due_date"),
        F.col("sls_sales").alias("sales"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"),
        "dwh_create_date",
    )


def star_join(fact: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Reporting read path: each fact row with its product and customer
    attributes, joined back on the surrogate keys (unique per dimension, so
    the fact is never multiplied here)."""
    p = products.select(F.col("product_key").alias("_pk"), "product_number", "product_name",
                        "category", "subcategory", "product_line")
    c = customers.select(F.col("customer_key").alias("_ck"), "customer_id", "customer_number",
                         "country", "gender")
    out = fact.join(p, fact["product_key"] == p["_pk"], "left")
    out = out.join(c, out["customer_key"] == c["_ck"], "left")
    return out.select(*STAR_COLUMNS)


def star_rows_by_natural_keys(sales: DataFrame, products: DataFrame, customers: DataFrame,
                              extra_customer_cols: tuple[str, ...] = ()) -> DataFrame:
    """The star join without surrogate keys.

    Every fact row's keys were taken from exactly one product row and one
    customer row matched on natural keys, so joining sales lines to the
    un-numbered dimension rows on those natural keys yields the same rows
    as fact-to-dimension joins on surrogate keys, without numbering or
    freezing either dimension.  ``products`` and ``customers`` are the
    outputs of ``product_rows`` and ``customer_rows``.
    """
    p = products.select(F.col("product_number").alias("_p_number"), "product_name", "category",
                        "subcategory", "product_line")
    c = customers.select(F.col("customer_id").alias("_c_id"), "customer_number", "country", "gender",
                         *extra_customer_cols)
    with_p = left_join_text(sales, p, "sls_prd_key", "_p_number")
    with_c = with_p.join(c, with_p["sls_cust_id"] == c["_c_id"], "left")
    return with_c.select(*extra_customer_cols,
        F.col("sls_ord_num").alias("order_number"),
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_sales").alias("sales"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"),
        F.col("_p_number").alias("product_number"), "product_name", "category", "subcategory",
        "product_line", F.col("_c_id").alias("customer_id"), "customer_number", "country", "gender")


def build_gold(silver: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The three gold objects from the stamped silver tables."""
    dc = dim_customers(silver["crm_cust_info"], silver["erp_cust_az12"], silver["erp_loc_a101"])
    dp = dim_products(silver["crm_prd_info"], silver["erp_px_cat_g1v2"])
    fs = fact_sales(silver["crm_sales_details"], dp, dc)
    return {"dim_customers": dc, "dim_products": dp, "fact_sales": fs}
