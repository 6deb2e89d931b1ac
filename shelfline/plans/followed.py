"""Tables that follow the raw ones as streams: rejected records, low-stock episodes, orders
recovered for late products, orders per minute and daily sales summaries. Each run starts with tables of its own."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.jobs.customer_reach import summarize_sales
from shelfline.jobs.late_orders import recover_orders
from shelfline.jobs.quarantine import quarantine_products, quarantine_stream, read_quarantine
from shelfline.jobs.sales_fact import update_sales_fact
from shelfline.operators import gold, rejects, silver
from shelfline.operators.backfill import late_product_orders
from shelfline.operators.reach import reach_by_period
from shelfline.plans import retail
from shelfline.session import checkpoint_root, work_path
from shelfline.sources.raw import raw_path, read_raw
from shelfline.streaming.episodes import follow_low_stock
from shelfline.streaming.silver import SilverPaths
from shelfline.streaming.sinks import append_stream, table_stream
from shelfline.streaming.velocity import follow_velocity, read_velocity


def _stream(spark: SparkSession, root: str, name: str) -> DataFrame:
    # A pattern that one name fits: a stream takes a plain path for a folder, and a table may be a single file.
    path = raw_path(root, name)
    return table_stream(spark, f"{path[:-1]}[{path[-1]}]", read_raw(spark, root, name).schema)


def rejected_record_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Every source record that no silver table holds, with its text and the reasons."""
    quarantine, products = work_path(spark, "quarantine"), retail.silver_products(spark, root)
    for source, table, judged in (
            ("transactions", "pos_transactions", lambda rows: rejects.rejected_transactions(rows, rejects.line_number_id())),
            ("stores", "store_records", lambda rows: rejects.rejected_stores(rows, rejects.line_number_id())),
            ("orders", "order_topic", lambda rows: rejects.rejected_orders(rows, products)),
            ("inventory", "inventory_topic", rejects.rejected_inventory)):
        quarantine_stream(_stream(spark, root, table), judged, quarantine, source)
    newest = silver.newest_export(read_raw(spark, root, "product_documents"))
    quarantine_products(rejects.rejected_products(newest), quarantine, 1)
    return read_quarantine(spark, quarantine)


def stock_alert_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Every spell of low stock per store and product, from the first low reading to the recovery."""
    path = work_path(spark, "stock-readings")
    readings = silver.silver_inventory(_stream(spark, root, "inventory_topic"), F.col("timestamp"))
    append_stream(readings, path)
    return follow_low_stock(spark, path, readings.schema, work_path(spark, "stock-episodes"))


def late_product_order_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Orders dropped for a product that was not in the catalog yet, after adding them to the sales fact."""
    checkpoint_root(spark)
    messages, products = read_raw(spark, root, "order_topic"), retail.silver_products(spark, root)
    late = late_product_orders(messages, read_raw(spark, root, "product_documents"))
    lake = work_path(spark, "late-orders")
    paths, fact = SilverPaths(*(f"{lake}/{name}" for name in SilverPaths.__dataclass_fields__)), f"{lake}/fact_sales"
    in_time = messages.join(late.select("partition", "offset"), ["partition", "offset"], "left_anti")
    silver.silver_orders(in_time, products, F.col("timestamp")).write.parquet(paths.silver_orders)
    retail.silver_transactions(spark, root).write.parquet(paths.silver_transactions)
    update_sales_fact(spark, paths, products, fact)
    return recover_orders(spark, late, messages, products, paths, fact)


def live_order_velocity(spark: SparkSession, root: str) -> DataFrame:
    """Orders and units per minute, each order once, and whether the minute is final."""
    path = work_path(spark, "velocity")
    follow_velocity(_stream(spark, root, "order_topic"), retail.silver_products(spark, root), path).awaitTermination()
    return read_velocity(spark, path)


def customer_reach_by_period(spark: SparkSession, root: str) -> DataFrame:
    """Distinct customers and quartiles of the sale amount per month, quarter and year."""
    products = retail.silver_products(spark, root)
    sales = gold.union_channels(
        silver.silver_transactions(_stream(spark, root, "pos_transactions"), products, F.col("file_arrived_at")),
        silver.silver_orders(_stream(spark, root, "order_topic"), products, F.col("timestamp")))
    return reach_by_period(summarize_sales(sales, work_path(spark, "daily-summaries")))


#: Rejected records but for their text, whose form is free.
REJECTED_RECORDS_SQL = "WITH " + retail.CLEAN_PRODUCTS_CTE + "," + retail.PARSED_ORDERS_CTE + "," + retail.STANDARDIZED_CTE + "," + \
    retail.INVENTORY_CTE + """,
pos_numbers AS (SELECT source_file || ':' || line_no AS record_id, product_id,
    TRY_CAST(CASE WHEN regexp_full_match(trim(quantity), '[+-]?[0-9]+') THEN trim(quantity) END AS INTEGER) AS quantity
  FROM pos_transactions),
newest AS (SELECT * FROM product_documents WHERE snapshot_no = (SELECT max(snapshot_no) FROM product_documents)),
order_rows AS (SELECT t."partition" || ':' || t."offset" AS record_id, p."offset" IS NOT NULL AS readable, p.quantity,
    p.customer_id, p.product_id IN (SELECT product_id FROM clean_products) AS known
  FROM order_topic t LEFT JOIN parsed_orders p ON t."partition" = p."partition" AND t."offset" = p."offset"),
inventory_rows AS (SELECT o."partition" || ':' || o."offset" AS record_id, o.jv IS NOT NULL AS readable, r.stock_on_hand
  FROM inventory_ok o JOIN readings r ON o."partition" = r."partition" AND o."offset" = r."offset")
SELECT DISTINCT * FROM (
  SELECT 'transactions' AS source, record_id, 'valid_quantity' AS reason FROM pos_numbers WHERE (quantity > 0) IS NOT TRUE
  UNION ALL SELECT 'transactions', record_id, 'valid_product_id' FROM pos_numbers WHERE product_id IS NULL
  UNION ALL SELECT 'stores', source_file || ':' || line_no, 'valid_store_id' FROM store_records WHERE store_id IS NULL
  UNION ALL SELECT 'products', _id, 'valid_product_id' FROM newest WHERE product_id IS NULL
  UNION ALL SELECT 'products', _id, 'valid_price' FROM newest
    WHERE (product_retail_price > 0 AND NOT isnan(product_retail_price)) IS NOT TRUE
  UNION ALL SELECT 'orders', record_id, 'unreadable' FROM order_rows WHERE NOT readable
  UNION ALL SELECT 'orders', record_id, 'valid_quantity' FROM order_rows WHERE readable AND (quantity > 0) IS NOT TRUE
  UNION ALL SELECT 'orders', record_id, 'valid_customer_id' FROM order_rows WHERE readable AND customer_id IS NULL
  UNION ALL SELECT 'orders', record_id, 'unknown_product' FROM order_rows WHERE readable AND known IS NOT TRUE
  UNION ALL SELECT 'inventory', record_id, 'unreadable' FROM inventory_rows WHERE NOT readable
  UNION ALL SELECT 'inventory', record_id, 'valid_stock_count' FROM inventory_rows WHERE readable AND (stock_on_hand >= 0) IS NOT TRUE)
"""

STOCK_ALERT_EPISODES_SQL = "WITH " + retail.INVENTORY_CTE + """,
marked AS (SELECT *, coalesce(restock_flag, false) OR coalesce(stock_on_hand <= reorder_level, false) AS low,
    row_number() OVER pair AS place, lead(last_updated) OVER pair AS next_updated, (lead(1) OVER pair) IS NULL AS last
  FROM silver_inventory WINDOW pair AS (PARTITION BY store_id, product_id
    ORDER BY last_updated NULLS FIRST, event_id NULLS FIRST, "offset", "partition")),
runs AS (SELECT *, place - row_number() OVER (PARTITION BY store_id, product_id, low ORDER BY place) AS run FROM marked)
SELECT store_id, product_id, row_number() OVER (PARTITION BY store_id, product_id ORDER BY min(place)) AS episode_no,
    first(last_updated ORDER BY place) AS started_at, last(next_updated ORDER BY place) AS ended_at, bool_or(last) AS is_open,
    count(*) AS readings, min(stock_on_hand) AS lowest_stock
FROM runs WHERE low GROUP BY store_id, product_id, run
"""

LATE_PRODUCT_ORDERS_SQL = "WITH " + retail.PARSED_ORDERS_CTE + """,
taken AS (SELECT snapshot_no, min(exported_at) AS taken_at FROM product_documents GROUP BY snapshot_no),
clean AS (SELECT DISTINCT snapshot_no, CAST(product_id AS VARCHAR) AS product_id FROM product_documents
  WHERE product_id IS NOT NULL AND product_retail_price > 0 AND NOT isnan(product_retail_price)),
loaded AS (SELECT p.*, (SELECT max(snapshot_no) FROM taken WHERE taken_at <= t."timestamp") AS missed_snapshot_no
  FROM parsed_orders p JOIN order_topic t ON t."partition" = p."partition" AND t."offset" = p."offset")
SELECT "partition", "offset", order_id, product_id, quantity, unit_price, quantity * unit_price AS total_amount, missed_snapshot_no
FROM loaded l WHERE quantity > 0 AND customer_id IS NOT NULL
  AND product_id IN (SELECT product_id FROM clean WHERE snapshot_no = (SELECT max(snapshot_no) FROM product_documents))
  AND NOT EXISTS (SELECT 1 FROM clean c WHERE c.snapshot_no = l.missed_snapshot_no AND c.product_id = l.product_id)
"""

LIVE_ORDER_VELOCITY_SQL = "WITH " + retail.CLEAN_PRODUCTS_CTE + "," + retail.PARSED_ORDERS_CTE + "," + retail.DATED_ORDERS_CTE + """,
messages AS (SELECT d.order_id, coalesce(d.order_date, t."timestamp") AS order_date, d.quantity, t."timestamp", t."partition", t."offset"
  FROM dated_orders d JOIN order_topic t ON t."partition" = d."partition" AND t."offset" = d."offset"
  WHERE d.quantity > 0 AND d.customer_id IS NOT NULL AND d.product_id IN (SELECT product_id FROM clean_products)),
orders AS (SELECT * FROM messages WHERE "timestamp" <= order_date + INTERVAL 24 HOURS
  QUALIFY order_id IS NULL OR row_number() OVER (PARTITION BY order_id, order_date ORDER BY "timestamp", "partition", "offset") = 1)
SELECT date_trunc('minute', order_date) AS streaming_minute, count(*) AS orders_per_minute, sum(quantity)::BIGINT AS units_per_minute,
    date_trunc('minute', order_date) + INTERVAL 1 MINUTE + INTERVAL 24 HOURS <= (SELECT max("timestamp") FROM order_topic) AS is_final
FROM orders GROUP BY 1
"""
