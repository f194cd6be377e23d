"""The silver and gold layers written as plain SQL (DuckDB dialect) over the
six extracts, registered as views under their table names.

Tests run these statements in DuckDB and compare the results with the Spark
jobs; they are an independent statement of what each job computes.  Text
trimming names the space character explicitly, because DuckDB's default
trim also strips other white space.  Ties are broken exactly as the Spark
jobs break them where the result depends on it.
"""

from __future__ import annotations

SILVER_CUSTOMERS_SQL = """
SELECT cst_id, cst_key,
       trim(cst_firstname, ' ') AS cst_firstname,
       trim(cst_lastname, ' ') AS cst_lastname,
       CASE upper(trim(cst_marital_status, ' ')) WHEN 'S' THEN 'Single' WHEN 'M' THEN 'Married'
            ELSE 'n/a' END AS cst_marital_status,
       CASE upper(trim(cst_gndr, ' ')) WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male'
            ELSE 'n/a' END AS cst_gndr,
       cst_create_date
FROM (
  SELECT *, row_number() OVER (
      PARTITION BY cst_id
      ORDER BY cst_create_date DESC NULLS LAST, extract_ts DESC NULLS LAST,
               cst_key DESC NULLS LAST, cst_firstname DESC NULLS LAST,
               cst_lastname DESC NULLS LAST, cst_marital_status DESC NULLS LAST,
               cst_gndr DESC NULLS LAST) AS rn
  FROM crm_cust_info WHERE cst_id IS NOT NULL)
WHERE rn = 1
"""

SILVER_PRODUCTS_SQL = """
SELECT prd_id,
       replace(substr(prd_key, 1, 5), '-', '_') AS cat_id,
       substr(prd_key, 7) AS prd_key,
       prd_nm,
       coalesce(prd_cost, 0) AS prd_cost,
       CASE upper(trim(prd_line, ' ')) WHEN 'M' THEN 'Mountains' WHEN 'S' THEN 'Other Sales'
            WHEN 'R' THEN 'Road' WHEN 'T' THEN 'Touring' ELSE 'N/A' END AS prd_line,
       prd_start_dt,
       lead(prd_start_dt) OVER (PARTITION BY upper(rtrim(prd_key, ' '))
                                ORDER BY prd_start_dt NULLS FIRST, prd_id NULLS FIRST,
                                         prd_key NULLS FIRST, prd_nm NULLS FIRST,
                                         prd_cost NULLS FIRST, prd_line NULLS FIRST) - 1
         AS prd_end_dt
FROM crm_prd_info
"""


def _int_date(c: str) -> str:
    return (f"CASE WHEN length(CAST({c} AS VARCHAR)) = 8 "
            f"THEN CAST(try_strptime(CAST({c} AS VARCHAR), '%Y%m%d') AS DATE) END")


SILVER_SALES_SQL = f"""
SELECT sls_ord_num, sls_prd_key, sls_cust_id,
       {_int_date('sls_order_dt')} AS sls_order_dt,
       {_int_date('sls_ship_dt')} AS sls_ship_dt,
       {_int_date('sls_due_dt')} AS sls_due_dt,
       CASE WHEN sls_sales IS NULL OR sls_sales <= 0
              OR (sls_quantity * abs(sls_price) IS NOT NULL
                  AND sls_sales <> sls_quantity * abs(sls_price))
            THEN sls_quantity * abs(sls_price) ELSE sls_sales END AS sls_sales,
       sls_quantity,
       CASE WHEN sls_price > 0 THEN sls_price
            ELSE CAST(sls_sales // nullif(sls_quantity, 0) AS INTEGER) END AS sls_price
FROM crm_sales_details
"""

SILVER_DEMOGRAPHICS_SQL = """
SELECT CASE WHEN upper(trim(cid, ' ')) LIKE 'NAS%' THEN substr(cid, 4) ELSE trim(cid, ' ') END AS cid,
       bdate,
       CASE WHEN gen IS NULL OR trim(gen, ' ') = '' THEN 'N/A'
            WHEN upper(trim(gen, ' ')) = 'F' THEN 'Female'
            WHEN upper(trim(gen, ' ')) = 'M' THEN 'Male'
            ELSE trim(gen, ' ') END AS gen
FROM erp_cust_az12
"""

SILVER_LOCATIONS_SQL = """
SELECT replace(cid, '-', '') AS cid,
       CASE WHEN cntry IS NULL OR trim(cntry, ' ') = '' THEN 'N/A'
            WHEN upper(trim(cntry, ' ')) = 'DE' THEN 'GERMANY'
            WHEN upper(trim(cntry, ' ')) IN ('US', 'USA') THEN 'UNITED STATES'
            ELSE upper(trim(cntry, ' ')) END AS cntry
FROM erp_loc_a101
"""

SILVER_CATEGORIES_SQL = "SELECT id, cat, subcat, maintenance FROM erp_px_cat_g1v2"

DIM_CUSTOMERS_SQL = """
SELECT row_number() OVER (ORDER BY c.cst_id NULLS FIRST) AS customer_key,
       c.cst_id AS customer_id, c.cst_key AS customer_number,
       c.cst_firstname AS first_name, c.cst_lastname AS last_name,
       c.cst_marital_status AS marital_status,
       CASE WHEN c.cst_gndr <> 'n/a' THEN c.cst_gndr ELSE a.gen END AS gender,
       l.cntry AS country, a.bdate AS birth_date, c.cst_create_date AS create_date
FROM silver_customers c
LEFT JOIN silver_demographics a ON upper(rtrim(c.cst_key, ' ')) = upper(rtrim(a.cid, ' '))
LEFT JOIN silver_locations l ON upper(rtrim(c.cst_key, ' ')) = upper(rtrim(l.cid, ' '))
"""

DIM_PRODUCTS_SQL = """
SELECT row_number() OVER (ORDER BY p.prd_id NULLS FIRST) AS product_key,
       p.prd_id AS product_id, p.prd_key AS product_number, p.prd_nm AS product_name,
       p.prd_cost AS product_cost, g.cat AS category, g.subcat AS subcategory,
       g.maintenance AS maintenance, p.prd_line AS product_line, p.prd_start_dt AS start_date
FROM silver_products p
LEFT JOIN silver_categories g ON upper(rtrim(p.cat_id, ' ')) = upper(rtrim(g.id, ' '))
WHERE p.prd_end_dt IS NULL
"""

FACT_SALES_SQL = """
SELECT s.sls_ord_num AS order_number, p.product_key, c.customer_key,
       s.sls_order_dt AS order_date, s.sls_ship_dt AS shipping_date, s.sls_due_dt AS due_date,
       s.sls_sales AS sales, s.sls_quantity AS quantity, s.sls_price AS price
FROM silver_sales s
LEFT JOIN dim_products p ON upper(rtrim(p.product_number, ' ')) = upper(rtrim(s.sls_prd_key, ' '))
LEFT JOIN dim_customers c ON c.customer_id = s.sls_cust_id
"""

STAR_JOIN_SALES_SQL = """
SELECT f.order_number, f.order_date, f.sales, f.quantity, f.price,
       p.product_number, p.product_name, p.category, p.subcategory, p.product_line,
       c.customer_id, c.customer_number, c.country, c.gender
FROM fact_sales f
LEFT JOIN dim_products p ON p.product_key = f.product_key
LEFT JOIN dim_customers c ON c.customer_key = f.customer_key
"""

LAYER_CTES = {
    "silver_customers": SILVER_CUSTOMERS_SQL,
    "silver_products": SILVER_PRODUCTS_SQL,
    "silver_sales": SILVER_SALES_SQL,
    "silver_demographics": SILVER_DEMOGRAPHICS_SQL,
    "silver_locations": SILVER_LOCATIONS_SQL,
    "silver_categories": SILVER_CATEGORIES_SQL,
    "dim_customers": DIM_CUSTOMERS_SQL,
    "dim_products": DIM_PRODUCTS_SQL,
    "fact_sales": FACT_SALES_SQL,
    "star_join_sales": STAR_JOIN_SALES_SQL,
}


def over_layers(body: str) -> str:
    """``body`` preceded by the silver and gold layers as named CTEs, so it
    can read ``silver_sales``, ``dim_products``, ``star_join_sales`` and the rest."""
    ctes = ",\n".join(f"{name} AS ({sql})" for name, sql in LAYER_CTES.items())
    return f"WITH {ctes}\n{body}"


def layer_query(name: str) -> str:
    return over_layers(f"SELECT * FROM {name}")


REVENUE_BY_CATEGORY_COUNTRY_SQL = over_layers("""
SELECT category, country, CAST(sum(sales) AS BIGINT) AS total_sales,
       CAST(sum(quantity) AS BIGINT) AS total_quantity, count(*) AS line_count
FROM star_join_sales GROUP BY category, country
""")
