"""Declared schemas of the bronze, silver and gold tables.

Bronze keeps the extracts' own types; silver adds cleaned types and the
``dwh_create_date`` load stamp; gold holds the star schema.  Every field is
nullable: nothing is promised about the delivered data.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S, _L, _I, _D = T.StringType(), T.LongType(), T.IntegerType(), T.DateType()
_TS = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Names of the six extracts, in load order.  Bronze and silver tables carry
# the same names.
EXTRACTS = ("crm_cust_info", "crm_prd_info", "crm_sales_details",
            "erp_cust_az12", "erp_loc_a101", "erp_px_cat_g1v2")

BRONZE: dict[str, T.StructType] = {
    "crm_cust_info": _struct(
        ("cst_id", _L), ("cst_key", _S), ("cst_firstname", _S), ("cst_lastname", _S),
        ("cst_marital_status", _S), ("cst_gndr", _S), ("cst_create_date", _D),
        ("extract_ts", _TS)),
    "crm_prd_info": _struct(
        ("prd_id", _L), ("prd_key", _S), ("prd_nm", _S), ("prd_cost", _I), ("prd_line", _S),
        ("prd_start_dt", _D), ("prd_end_dt", _D)),
    "crm_sales_details": _struct(
        ("sls_ord_num", _S), ("sls_prd_key", _S), ("sls_cust_id", _L),
        ("sls_order_dt", _I), ("sls_ship_dt", _I), ("sls_due_dt", _I),
        ("sls_sales", _I), ("sls_quantity", _I), ("sls_price", _I), ("extract_ts", _TS)),
    "erp_cust_az12": _struct(("cid", _S), ("bdate", _D), ("gen", _S)),
    "erp_loc_a101": _struct(("cid", _S), ("cntry", _S)),
    "erp_px_cat_g1v2": _struct(("id", _S), ("cat", _S), ("subcat", _S), ("maintenance", _S)),
}

SILVER: dict[str, T.StructType] = {
    "crm_cust_info": _struct(
        ("cst_id", _L), ("cst_key", _S), ("cst_firstname", _S), ("cst_lastname", _S),
        ("cst_marital_status", _S), ("cst_gndr", _S), ("cst_create_date", _D),
        ("dwh_create_date", _TS)),
    "crm_prd_info": _struct(
        ("prd_id", _L), ("cat_id", _S), ("prd_key", _S), ("prd_nm", _S), ("prd_cost", _I),
        ("prd_line", _S), ("prd_start_dt", _D), ("prd_end_dt", _D), ("dwh_create_date", _TS)),
    "crm_sales_details": _struct(
        ("sls_ord_num", _S), ("sls_prd_key", _S), ("sls_cust_id", _L),
        ("sls_order_dt", _D), ("sls_ship_dt", _D), ("sls_due_dt", _D),
        ("sls_sales", _I), ("sls_quantity", _I), ("sls_price", _I), ("dwh_create_date", _TS)),
    "erp_cust_az12": _struct(("cid", _S), ("bdate", _D), ("gen", _S), ("dwh_create_date", _TS)),
    "erp_loc_a101": _struct(("cid", _S), ("cntry", _S), ("dwh_create_date", _TS)),
    "erp_px_cat_g1v2": _struct(("id", _S), ("cat", _S), ("subcat", _S), ("maintenance", _S),
                               ("dwh_create_date", _TS)),
}

GOLD: dict[str, T.StructType] = {
    "dim_customers": _struct(
        ("customer_key", _L), ("customer_id", _L), ("customer_number", _S),
        ("first_name", _S), ("last_name", _S), ("marital_status", _S), ("gender", _S),
        ("country", _S), ("birth_date", _D), ("create_date", _D), ("dwh_create_date", _TS)),
    "dim_products": _struct(
        ("product_key", _L), ("product_id", _L), ("product_number", _S), ("product_name", _S),
        ("product_cost", _I), ("category", _S), ("subcategory", _S), ("maintenance", _S),
        ("product_line", _S), ("start_date", _D), ("dwh_create_date", _TS)),
    "fact_sales": _struct(
        ("order_number", _S), ("product_key", _L), ("customer_key", _L), ("order_date", _D),
        ("shipping_date", _D), ("due_date", _D), ("sales", _I), ("quantity", _I), ("price", _I),
        ("dwh_create_date", _TS)),
}

# Customer keys that stay the same from load to load.
CUSTOMER_KEYS = _struct(("cst_id", _L), ("customer_key", _L), ("first_arrival", _D))

GOLD_OBJECTS = ("dim_customers", "dim_products", "fact_sales")

# Columns of the delivered text files of each extract kind, in file order.
# Sales files carry the raw integer dates; customer and ERP files carry
# yyyy-MM-dd dates.  None of them carries the delivery timestamp.
FILE_KINDS: dict[str, tuple[str, T.StructType]] = {
    "cust_info": ("crm_cust_info", _struct(*[(f.name, f.dataType)
                                             for f in BRONZE["crm_cust_info"].fields[:-1]])),
    "sales_details": ("crm_sales_details", _struct(*[(f.name, f.dataType)
                                                     for f in BRONZE["crm_sales_details"].fields[:-1]])),
    "CUST_AZ12": ("erp_cust_az12", BRONZE["erp_cust_az12"]),
    "LOC_A101": ("erp_loc_a101", BRONZE["erp_loc_a101"]),
}
