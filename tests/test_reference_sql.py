"""Every plan that SQL can state is compared with its DuckDB reference SQL
over the same raw tables, on the small data set and on the odd one (nulls,
repeated rows and repeated keys)."""

from __future__ import annotations

import pytest

from shelfline.plans import dated, governance, landing, retail, runlog
from tests.oracle import diff_rows, duckdb_over, rows_of_duckdb, rows_of_spark

CASES = {
    "silver_products": (retail.silver_products, retail.SILVER_PRODUCTS_SQL),
    "parse_order_events": (retail.parse_order_events, retail.PARSE_ORDER_EVENTS_SQL),
    "expect_or_drop": (retail.expect_or_drop, retail.EXPECT_OR_DROP_SQL),
    "standardize_transactions": (retail.standardize_transactions,
                                 retail.STANDARDIZE_TRANSACTIONS_SQL),
    "silver_transactions": (retail.silver_transactions, retail.SILVER_TRANSACTIONS_SQL),
    "silver_stores": (retail.silver_stores, retail.SILVER_STORES_SQL),
    "union_sales_channels": (retail.union_sales_channels, retail.UNION_SALES_CHANNELS_SQL),
    "fact_sales": (retail.fact_sales, retail.FACT_SALES_SQL),
    "fact_inventory": (retail.fact_inventory, retail.FACT_INVENTORY_SQL),
    "fact_inventory_latest": (retail.fact_inventory_latest, retail.FACT_INVENTORY_LATEST_SQL),
    "low_inventory_alerts": (retail.low_inventory_alerts, retail.LOW_INVENTORY_ALERTS_SQL),
    "scd2_stores": (retail.scd2_stores, retail.SCD2_STORES_SQL),
    "dim_stores": (retail.dim_stores, retail.DIM_STORES_SQL),
    "scd2_products": (retail.scd2_products, retail.SCD2_PRODUCTS_SQL),
    "dim_products": (retail.dim_products, retail.DIM_PRODUCTS_SQL),
    "scd2_customers": (retail.scd2_customers, retail.SCD2_CUSTOMERS_SQL),
    "dim_customers": (retail.dim_customers, retail.DIM_CUSTOMERS_SQL),
    "dim_calendar": (retail.dim_calendar, retail.DIM_CALENDAR_SQL),
    "profit_margin": (retail.profit_margin, retail.PROFIT_MARGIN_SQL),
    "yoy_revenue_growth": (retail.yoy_revenue_growth, retail.YOY_REVENUE_GROWTH_SQL),
    "brand_performance": (retail.brand_performance, retail.BRAND_PERFORMANCE_SQL),
    "order_velocity": (retail.order_velocity, retail.ORDER_VELOCITY_SQL),
    "regional_store_sales": (retail.regional_store_sales, retail.REGIONAL_STORE_SALES_SQL),
    "top_stores": (retail.top_stores, retail.TOP_STORES_SQL),
    "unmatched_product_sales": (retail.unmatched_product_sales,
                                retail.UNMATCHED_PRODUCT_SALES_SQL),
    "return_rates": (retail.return_rates, retail.RETURN_RATES_SQL),
    "expectation_metrics": (landing.expectation_metrics, landing.EXPECTATION_METRICS_SQL),
    "table_row_counts": (landing.table_row_counts, landing.TABLE_ROW_COUNTS_SQL),
    "file_record_counts": (landing.file_record_counts, landing.FILE_RECORD_COUNTS_SQL),
    "reference_keys": (landing.reference_keys, landing.REFERENCE_KEYS_SQL),
    "flow_event_summary": (runlog.flow_event_summary, runlog.FLOW_EVENT_SUMMARY_SQL),
    "audit_high_water_mark": (runlog.audit_high_water_mark, runlog.AUDIT_HIGH_WATER_MARK_SQL),
    "audit_event_dedup": (runlog.audit_event_dedup, runlog.AUDIT_EVENT_DEDUP_SQL),
    "run_health_summary": (runlog.run_health_summary, runlog.RUN_HEALTH_SUMMARY_SQL),
    "active_error_tracebacks": (runlog.active_error_tracebacks,
                                runlog.ACTIVE_ERROR_TRACEBACKS_SQL),
    "recent_run_events": (runlog.recent_run_events, runlog.RECENT_RUN_EVENTS_SQL),
    "step_throughput": (runlog.step_throughput, runlog.STEP_THROUGHPUT_SQL),
    "run_success_rates": (runlog.run_success_rates, runlog.RUN_SUCCESS_RATES_SQL),
    "recent_errors": (runlog.recent_errors, runlog.RECENT_ERRORS_SQL),
    "ingestion_stream_metrics": (runlog.ingestion_stream_metrics,
                                 runlog.INGESTION_STREAM_METRICS_SQL),
    "ingestion_volume_timeline": (runlog.ingestion_volume_timeline,
                                  runlog.INGESTION_VOLUME_TIMELINE_SQL),
    "region_row_filter": (governance.region_row_filter, governance.REGION_ROW_FILTER_SQL),
    "governed_regional_sales": (governance.governed_regional_sales,
                                governance.GOVERNED_REGIONAL_SALES_SQL),
    "segment_sales_at_purchase": (dated.segment_sales_at_purchase, dated.SEGMENT_SALES_AT_PURCHASE_SQL),
    "profit_at_sale_cost": (dated.profit_at_sale_cost, dated.PROFIT_AT_SALE_COST_SQL),
    "stock_cover": (dated.stock_cover, dated.STOCK_COVER_SQL),
    "user_scope": (governance.user_scope, governance.USER_SCOPE_SQL),
}


@pytest.mark.parametrize("data", ["small", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_plan_matches_reference_sql(spark, request, name, data):
    root = request.getfixturevalue(data)
    plan, sql = CASES[name]
    df = plan(spark, root)
    columns, want = rows_of_duckdb(duckdb_over(root), sql)
    assert list(df.columns) == list(columns)
    problems = diff_rows(rows_of_spark(df), want)
    assert not problems, "\n".join(problems)
