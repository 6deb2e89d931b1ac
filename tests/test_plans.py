"""Physical plan checks: built-in expressions only, no cartesian products,
size-checked broadcasts of the dimension side, and filters and column
pruning pushed into the Parquet scans."""

from __future__ import annotations

import contextlib
import io

import pytest

from shelfline.plans import governance, landing, retail, runlog

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                "MapInPandas", "PythonUDF")
CROSS_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("plan", [
    retail.fact_sales, retail.profit_margin, retail.regional_store_sales, retail.top_stores,
    retail.low_inventory_alerts, retail.scd2_products, retail.scd2_stores,
    retail.order_velocity, landing.expectation_metrics, runlog.audit_event_dedup,
    runlog.audit_high_water_mark, governance.region_row_filter])
def test_plans_stay_in_the_jvm_without_cross_products(spark, small, plan):
    text = plan_text(plan(spark, small))
    assert not [n for n in PYTHON_NODES + CROSS_NODES if n in text], text


def test_product_catalog_is_broadcast_into_the_sales_join(spark, small):
    text = plan_text(retail.silver_orders(spark, small))
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


def test_status_filter_reaches_the_scan(spark, small):
    text = plan_text(runlog.ingestion_volume_timeline(spark, small))
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,SUCCESS)]" in text


def test_order_parsing_reads_only_the_columns_it_needs(spark, small):
    text = plan_text(retail.parse_order_events(spark, small))
    assert "ReadSchema: struct<value:binary,partition:int,offset:bigint>" in text
