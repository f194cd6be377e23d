"""Reports against their SQL statements in DuckDB."""

from __future__ import annotations

import datetime as dt
import functools

import pytest

from layerhouse.plans import incremental as I
from layerhouse.plans import reports as R
from tests.conftest import assert_same_rows, duck

AS_OF = dt.date(2024, 6, 30)

CASES = {
    "order_summary": (R.order_summary, R.ORDER_SUMMARY_SQL),
    "customer_lifetime_value": (R.customer_lifetime_value, R.CUSTOMER_LIFETIME_VALUE_SQL),
    "cohort_retention": (R.cohort_retention, R.COHORT_RETENTION_SQL),
    "customer_order_gaps": (R.customer_order_gaps, R.CUSTOMER_ORDER_GAPS_SQL),
    "dormant_customers": (functools.partial(R.dormant_customers, as_of=AS_OF),
                          R.dormant_customers_sql(AS_OF)),
    "product_cost_changes": (R.product_cost_changes, R.PRODUCT_COST_CHANGES_SQL),
    "customer_rank_in_country": (R.customer_rank_in_country, R.CUSTOMER_RANK_IN_COUNTRY_SQL),
    "yearly_category_growth": (R.yearly_category_growth, R.YEARLY_CATEGORY_GROWTH_SQL),
    "top_products_by_category": (R.top_products_by_category, R.TOP_PRODUCTS_BY_CATEGORY_SQL),
    "daily_revenue_running_total": (R.daily_revenue_running_total, R.DAILY_REVENUE_RUNNING_TOTAL_SQL),
    "sales_cube": (R.sales_cube, R.SALES_CUBE_SQL),
    "category_share_by_country": (R.category_share_by_country, R.CATEGORY_SHARE_BY_COUNTRY_SQL),
    "revenue_by_age_band": (R.revenue_by_age_band, R.REVENUE_BY_AGE_BAND_SQL),
    "customer_demographic_summary": (functools.partial(R.customer_demographic_summary, as_of=AS_OF),
                                     R.customer_demographic_summary_sql(AS_OF)),
    "monthly_sales_summary": (R.monthly_sales_summary, R.MONTHLY_SALES_SUMMARY_SQL),
    "shipping_performance": (R.shipping_performance, R.SHIPPING_PERFORMANCE_SQL),
    "basket_product_pairs": (R.basket_product_pairs, R.basket_product_pairs_sql()),
    "daily_revenue_moving_average": (R.daily_revenue_moving_average, R.DAILY_REVENUE_MOVING_AVERAGE_SQL),
    "price_outlier_lines": (R.price_outlier_lines, R.PRICE_OUTLIER_LINES_SQL),
    "late_arrival_profile": (R.late_arrival_profile, R.LATE_ARRIVAL_PROFILE_SQL),
    "duplicate_sales_lines": (R.duplicate_sales_lines, R.DUPLICATE_SALES_LINES_SQL),
    "sales_quarantine_split": (R.sales_quarantine_split, R.SALES_QUARANTINE_SPLIT_SQL),
    "crm_erp_reconciliation": (R.crm_erp_reconciliation, R.CRM_ERP_RECONCILIATION_SQL),
    "products_never_sold": (R.products_never_sold, R.PRODUCTS_NEVER_SOLD_SQL),
    "products_missing_category": (R.products_missing_category, R.PRODUCTS_MISSING_CATEGORY_SQL),
    "sales_product_version_asof": (R.sales_product_version_asof, R.SALES_PRODUCT_VERSION_ASOF_SQL),
    "category_margin_by_year": (R.category_margin_by_year, R.CATEGORY_MARGIN_BY_YEAR_SQL),
    "customer_history_scd2": (I.customer_history_scd2, R.CUSTOMER_HISTORY_SCD2_SQL),
    "customer_rfm_scores": (functools.partial(R.customer_rfm_scores, as_of=AS_OF),
                            R.customer_rfm_scores_sql(AS_OF)),
    "cleansing_impact": (R.cleansing_impact, R.CLEANSING_IMPACT_SQL),
    "product_category_changes": (R.product_category_changes, R.PRODUCT_CATEGORY_CHANGES_SQL),
    "fact_fanout_lines": (R.fact_fanout_lines, R.FACT_FANOUT_LINES_SQL),
    "sales_by_product_line": (R.sales_by_product_line, R.SALES_BY_PRODUCT_LINE_SQL),
    "customer_version_asof_sales": (R.customer_version_asof_sales, R.CUSTOMER_VERSION_ASOF_SALES_SQL),
    "customer_concentration_by_month": (R.customer_concentration_by_month,
                                        R.CUSTOMER_CONCENTRATION_BY_MONTH_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql(spark, odd_dir, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, odd_dir), duck(odd_dir), sql)
