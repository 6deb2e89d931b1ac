"""Batch plans of the reports on dated versions, stock cover and topic health."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from shelfline.operators import dated
from shelfline.plans import retail
from shelfline.sources.raw import read_raw

STOCK_COVER_AS_OF = dt.date(2025, 12, 31)
STOCK_COVER_DAYS = 90


def profit_at_sale_cost(spark: SparkSession, root: str) -> DataFrame:
    """Monthly profit at the product cost on the day of sale and at today's."""
    return dated.profit_at_sale_cost(retail.fact_sales(spark, root), retail.scd2_products(spark, root),
                                     read_raw(spark, root, "product_documents"), retail.dim_products(spark, root))


def segment_sales_at_purchase(spark: SparkSession, root: str) -> DataFrame:
    """Sales per customer segment, as it was on the day of the sale."""
    return dated.segment_sales_at_purchase(retail.fact_sales(spark, root), retail.scd2_customers(spark, root),
                                           read_raw(spark, root, "customer_documents"))


def stock_cover(spark: SparkSession, root: str, as_of: dt.date = STOCK_COVER_AS_OF,
                days: int = STOCK_COVER_DAYS) -> DataFrame:
    """Days that each latest stock reading lasts at the recent rate of sale."""
    return dated.stock_cover(retail.fact_inventory_latest(spark, root), retail.fact_sales(spark, root), as_of, days)


def topic_partition_health(spark: SparkSession, root: str) -> DataFrame:
    """Delivery figures of every partition of the order and inventory topics."""
    topics = [read_raw(spark, root, name) for name in ("order_topic", "inventory_topic")]
    return dated.topic_partition_health(topics[0].unionByName(topics[1]))


_VERSIONS_SQL = """SELECT h.*, s.day AS valid_from, e.day AS valid_to
    FROM ({history}) h
    JOIN (SELECT snapshot_no, min(exported_at)::DATE AS day FROM {exports} GROUP BY 1) s ON s.snapshot_no = h."__START_AT"
    LEFT JOIN (SELECT snapshot_no, min(exported_at)::DATE AS day FROM {exports} GROUP BY 1) e
        ON e.snapshot_no = h."__END_AT\""""

SEGMENT_SALES_AT_PURCHASE_SQL = f"""
WITH f AS ({retail.FACT_SALES_SQL}),
v AS ({_VERSIONS_SQL.format(history=retail.SCD2_CUSTOMERS_SQL, exports="customer_documents")})
SELECT coalesce(v.customer_country, 'Unknown') AS customer_country, coalesce(v.yearly_income, 'Unknown') AS yearly_income,
    sum(f.daily_revenue) AS revenue, sum(f.total_units_sold)::BIGINT AS units_sold,
    count(DISTINCT f.customer_id) AS customers
FROM f LEFT JOIN v ON v.customer_id = f.customer_id AND v.valid_from <= f.order_date
    AND (v.valid_to IS NULL OR v.valid_to > f.order_date)
GROUP BY 1, 2"""

PROFIT_AT_SALE_COST_SQL = f"""
WITH f AS ({retail.FACT_SALES_SQL}),
v AS ({_VERSIONS_SQL.format(history=retail.SCD2_PRODUCTS_SQL, exports="product_documents")}),
d AS ({retail.DIM_PRODUCTS_SQL}),
priced AS (
    SELECT f.*,
        coalesce(CASE WHEN NOT isnan(v.product_cost) THEN v.product_cost END,
                 CASE WHEN NOT isnan(v.product_retail_price) THEN 0.6 * v.product_retail_price END) AS cost_then,
        coalesce(CASE WHEN NOT isnan(d.product_cost) THEN d.product_cost END,
                 CASE WHEN NOT isnan(d.product_retail_price) THEN 0.6 * d.product_retail_price END) AS cost_today
    FROM f LEFT JOIN v ON v.product_id = f.product_id AND v.valid_from <= f.order_date
        AND (v.valid_to IS NULL OR v.valid_to > f.order_date)
    LEFT JOIN d ON d.product_id = f.product_id)
SELECT date_trunc('month', order_date)::DATE AS sales_month, sum(daily_revenue) AS revenue,
    sum(daily_revenue - total_units_sold * cost_then) AS profit_at_sale_cost,
    sum(daily_revenue - total_units_sold * cost_today) AS profit_at_current_cost,
    coalesce(sum(daily_revenue) FILTER (cost_then IS NULL), 0) AS uncosted_revenue
FROM priced GROUP BY 1"""

STOCK_COVER_SQL = f"""
WITH i AS ({retail.FACT_INVENTORY_LATEST_SQL}),
u AS (SELECT store_id, product_id, sum(total_units_sold)::BIGINT AS units FROM ({retail.FACT_SALES_SQL})
    WHERE order_date > DATE '2025-12-31' - 90 AND order_date <= DATE '2025-12-31' GROUP BY 1, 2)
SELECT i.store_id, i.product_id, i.current_stock, i.reorder_threshold, coalesce(u.units, 0)::BIGINT AS units_sold,
    CASE WHEN u.units <> 0 THEN i.current_stock::DOUBLE * 90 / u.units END AS days_of_cover
FROM i LEFT JOIN u ON u.store_id = i.store_id AND u.product_id = i.product_id"""
