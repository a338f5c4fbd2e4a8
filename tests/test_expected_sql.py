"""Every exact query against DuckDB SQL written independently over the same tables."""

from __future__ import annotations

import pytest

from table_compare import assert_same, duck
from tillroll.operators import baskets, cleanse, customers, marts, quality, reports, star_sql, stock
from tillroll.plans import jobs
from tillroll.streaming import enriched_lines

AS_OF = jobs.DEFAULT_AS_OF.strftime("%Y-%m-%d %H:%M:%S")
RUN_ID = jobs.run_id_for_time(jobs.DEFAULT_AS_OF)

CASES = {
    "valid_orders": (jobs.valid_orders, star_sql.VALID_ORDERS_SQL),
    "valid_sales": (jobs.valid_sales, star_sql.VALID_SALES_SQL),
    "valid_purchases": (jobs.valid_purchases, star_sql.VALID_PURCHASES_SQL),
    "rejected_orders_quarantine": (jobs.rejected_orders_quarantine, cleanse.REJECTED_ORDERS_SQL),
    "rejected_sales_quarantine": (jobs.rejected_sales_quarantine, cleanse.REJECTED_SALES_SQL),
    "rejected_purchases_quarantine": (jobs.rejected_purchases_quarantine, cleanse.REJECTED_PURCHASES_SQL),
    "null_checks": (jobs.null_checks, quality.NULL_CHECKS_SQL),
    "range_checks": (jobs.range_checks, quality.RANGE_CHECKS_SQL),
    "future_date_check": (jobs.future_date_check, quality.FUTURE_DATE_CHECK_SQL),
    "allowed_value_checks": (jobs.allowed_value_checks, quality.ALLOWED_VALUE_CHECKS_SQL),
    "duplicate_key_check": (jobs.duplicate_key_check, quality.DUPLICATE_KEY_CHECK_SQL),
    "orphan_reference_check": (jobs.orphan_reference_check, quality.ORPHAN_REFERENCE_CHECK_SQL),
    "quality_audit": (jobs.quality_audit, quality.QUALITY_AUDIT_SQL),
    "quality_status_summary": (jobs.quality_status_summary, quality.QUALITY_STATUS_SUMMARY_SQL),
    "quality_type_status_summary": (jobs.quality_type_status_summary, quality.QUALITY_TYPE_STATUS_SUMMARY_SQL),
    "date_dimension": (jobs.date_dimension, star_sql.star_query("SELECT * FROM dim_date")),
    "customer_dimension": (jobs.customer_dimension, star_sql.star_query("SELECT * FROM dim_customer")),
    "product_dimension": (jobs.product_dimension, star_sql.star_query("SELECT * FROM dim_product")),
    "supplier_dimension": (jobs.supplier_dimension, star_sql.star_query("SELECT * FROM dim_supplier")),
    "store_dimension": (jobs.store_dimension, star_sql.star_query("SELECT * FROM dim_store")),
    "surrogate_key_assign": (jobs.surrogate_key_assign, star_sql.SURROGATE_KEY_ASSIGN_SQL),
    "order_facts": (jobs.order_facts, star_sql.star_query("SELECT * FROM fact_orders")),
    "sale_facts": (jobs.sale_facts, star_sql.star_query("SELECT * FROM fact_sales")),
    "purchase_facts": (jobs.purchase_facts, star_sql.star_query("SELECT * FROM fact_purchases")),
    "star_schema_build": (jobs.star_schema_build, star_sql.STAR_ROW_COUNTS_SQL),
    "daily_sales_summary": (jobs.daily_sales_summary, marts.DAILY_SALES_SUMMARY_SQL),
    "daily_sales_summary_order_grain": (jobs.daily_sales_summary_order_grain,
                                        marts.DAILY_SALES_SUMMARY_ORDER_GRAIN_SQL),
    "monthly_revenue": (jobs.monthly_revenue, marts.MONTHLY_REVENUE_SQL),
    "customer_lifetime_value": (jobs.customer_lifetime_value, marts.CUSTOMER_LIFETIME_VALUE_SQL),
    "product_sales_totals": (jobs.product_sales_totals, marts.PRODUCT_SALES_TOTALS_SQL),
    "store_performance": (jobs.store_performance, marts.STORE_PERFORMANCE_SQL),
    "store_performance_order_grain": (jobs.store_performance_order_grain, marts.STORE_PERFORMANCE_ORDER_GRAIN_SQL),
    "supplier_performance": (jobs.supplier_performance, marts.SUPPLIER_PERFORMANCE_SQL),
    "sales_vs_purchases": (jobs.sales_vs_purchases, marts.SALES_VS_PURCHASES_SQL),
    "marts_refresh": (jobs.marts_refresh, marts.MARTS_ROW_COUNTS_SQL),
    "warehouse_refresh": (jobs.warehouse_refresh, marts.WAREHOUSE_ROW_COUNTS_SQL),
    "duplicate_orders_report": (jobs.duplicate_orders_report, reports.DUPLICATE_ORDERS_REPORT_SQL),
    "orphan_order_ids": (jobs.orphan_order_ids, reports.ORPHAN_ORDER_IDS_SQL),
    "top_products_by_revenue": (jobs.top_products_by_revenue, reports.TOP_PRODUCTS_BY_REVENUE_SQL),
    "ltv_tier_counts": (jobs.ltv_tier_counts, reports.LTV_TIER_COUNTS_SQL),
    "revenue_reconciliation": (jobs.revenue_reconciliation, reports.REVENUE_RECONCILIATION_SQL),
    "facts_outside_calendar": (jobs.facts_outside_calendar, reports.FACTS_OUTSIDE_CALENDAR_SQL),
    "latest_order_versions": (jobs.latest_order_versions, reports.LATEST_ORDER_VERSIONS_SQL),
    "product_attribute_conflicts": (jobs.product_attribute_conflicts, reports.PRODUCT_ATTRIBUTE_CONFLICTS_SQL),
    "net_amount_recompute": (jobs.net_amount_recompute, reports.NET_AMOUNT_RECOMPUTE_SQL),
    "total_cost_recompute": (jobs.total_cost_recompute, reports.TOTAL_COST_RECOMPUTE_SQL),
    "cost_of_goods_sold": (jobs.cost_of_goods_sold, stock.COST_OF_GOODS_SOLD_SQL),
    "daily_stock_levels": (jobs.daily_stock_levels, stock.DAILY_STOCK_LEVELS_SQL),
    "sales_at_last_cost": (jobs.sales_at_last_cost, stock.SALES_AT_LAST_COST_SQL),
    "products_bought_together": (jobs.products_bought_together, baskets.PRODUCTS_BOUGHT_TOGETHER_SQL),
    "revenue_subtotals": (jobs.revenue_subtotals, reports.REVENUE_SUBTOTALS_SQL),
    "order_lines_enriched_stream": (jobs.order_lines_enriched_stream, enriched_lines.ENRICHED_LINES_SQL),
    "customer_tier_history": (jobs.customer_tier_history, customers.CUSTOMER_TIER_HISTORY_SQL),
    "table_row_counts": (jobs.table_row_counts, quality.TABLE_ROW_COUNTS_SQL),
    "raw_layer_generate": (jobs.raw_layer_generate, quality.RAW_ROW_COUNTS_SQL),
    "shop_orders_load": (jobs.shop_orders_load, "SELECT * FROM shop_orders"),
    "order_lines_load": (jobs.order_lines_load, "SELECT * FROM order_lines"),
    "purchase_orders_load": (jobs.purchase_orders_load, "SELECT * FROM purchase_orders"),
    "order_lines_stream_ingest": (jobs.order_lines_stream_ingest,
                                  "SELECT * FROM order_lines WHERE sale_id IS NOT NULL"),
    "order_lines_stream_dedup": (jobs.order_lines_stream_dedup, "SELECT DISTINCT * FROM order_lines"),
    "daily_sales_stream": (jobs.daily_sales_stream, marts.DAILY_SALES_SUMMARY_SQL),
    "order_quality_stream": (jobs.order_quality_stream, quality.ORDER_QUALITY_STREAM_SQL),
    "customer_dimension_merge": (jobs.customer_dimension_merge, star_sql.CUSTOMER_DIMENSION_MERGE_SQL),
    "incremental_warehouse_refresh": (jobs.incremental_warehouse_refresh, marts.STAR_AND_MARTS_ROW_COUNTS_SQL),
}


def _sql(text: str) -> str:
    return text.replace("{as_of}", AS_OF).replace("{run_id}", RUN_ID)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_expected_sql(spark, data_dir, scale, name):
    job, sql = CASES[name]
    root = f"{data_dir}/{scale}"
    assert_same(job(spark, root), duck(root), _sql(sql))
