"""Plans over the landed raw tables: counts, profiles, keys, lineage and
the quality metrics of every silver table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.functions.columns import id_text
from shelfline.operators import profiling, silver
from shelfline.plans.retail import (
    CLEAN_PRODUCTS_CTE, INVENTORY_CTE, PARSED_ORDERS_CTE, STANDARDIZED_CTE)
from shelfline.operators.quality import TABLE_RULES, rule_metrics
from shelfline.sources.raw import read_raw

#: Folder that landed point-of-sale files are taken to come from.
DEFAULT_POS_FOLDER = "/raw/transactions"


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row count and latest time of the landed tables."""
    spec = [("pos_transactions", "file_arrived_at"), ("return_records", "file_arrived_at"),
            ("store_records", "file_arrived_at"), ("order_topic", "timestamp"),
            ("inventory_topic", "timestamp"), ("flow_event_log", "timestamp"),
            ("audit_log", "timestamp")]
    return profiling.table_counts([(name, read_raw(spark, root, name), col) for name, col in spec])


def file_record_counts(spark: SparkSession, root: str) -> DataFrame:
    """Lines per POS file and arrival time."""
    return profiling.file_counts(read_raw(spark, root, "pos_transactions"))


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Statistics of the numeric columns of the newest product export."""
    products = silver.newest_export(read_raw(spark, root, "product_documents"))
    return profiling.column_profile(products, ["product_retail_price", "product_cost",
                                               "product_weight"])


def reference_keys(spark: SparkSession, root: str) -> DataFrame:
    """Distinct keys of the store, customer, date and product dimensions."""
    return profiling.reference_keys(
        read_raw(spark, root, "store_records"),
        silver.newest_export(read_raw(spark, root, "customer_documents")),
        read_raw(spark, root, "calendar_records"),
        silver.newest_export(read_raw(spark, root, "product_documents")))


def ingest_lineage(spark: SparkSession, root: str, at=None,
                   folder: str = DEFAULT_POS_FOLDER) -> DataFrame:
    """Point-of-sale rows stamped with load time, file path and file name."""
    at_col = F.lit(at).cast("timestamp") if at is not None else F.current_timestamp()
    pos = read_raw(spark, root, "pos_transactions")
    stamped = profiling.with_lineage(pos, at_col, folder=folder, file_col="source_file")
    return stamped.select("transaction_date", "stock_date", "product_id", "customer_id",
                          "store_id", "quantity", "_ingested_at", "_source_file",
                          "_source_file_name", "_source_system")


def expectation_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Passed and failed rows per rule of each silver table, before any drop."""
    docs = silver.newest_export(read_raw(spark, root, "product_documents"))
    products = silver.product_rows(docs)
    clean = silver.clean_products(docs)
    catalog = silver.catalog_for_join(clean)
    orders = silver.parse_order_events(read_raw(spark, root, "order_topic")).join(
        catalog, "product_id", "inner")
    pos = silver.standardize_transactions(read_raw(spark, root, "pos_transactions")).join(
        catalog, "product_id", "left")
    inventory = silver.parse_inventory_events(read_raw(spark, root, "inventory_topic"))
    stores = read_raw(spark, root, "store_records").select(id_text("store_id").alias("store_id"))
    parts = [rule_metrics(products, "silver_products", TABLE_RULES["silver_products"]),
             rule_metrics(orders, "silver_orders", TABLE_RULES["silver_orders"]),
             rule_metrics(pos, "silver_transactions", TABLE_RULES["silver_transactions"]),
             rule_metrics(inventory, "silver_inventory", TABLE_RULES["silver_inventory"]),
             rule_metrics(stores, "silver_stores", TABLE_RULES["silver_stores"])]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- reference SQL (DuckDB, raw tables registered as views) -----------------

TABLE_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count, max({col}) AS latest_at FROM {name}"
    for name, col in [("pos_transactions", "file_arrived_at"), ("return_records", "file_arrived_at"),
                      ("store_records", "file_arrived_at"), ("order_topic", '"timestamp"'),
                      ("inventory_topic", '"timestamp"'), ("flow_event_log", '"timestamp"'),
                      ("audit_log", '"timestamp"')])

FILE_RECORD_COUNTS_SQL = """
SELECT source_file, file_arrived_at, count(*) AS record_count
FROM pos_transactions GROUP BY source_file, file_arrived_at
"""

REFERENCE_KEYS_SQL = """
WITH newest_customers AS (
  SELECT * FROM customer_documents
  WHERE snapshot_no = (SELECT max(snapshot_no) FROM customer_documents)),
newest_products AS (
  SELECT * FROM product_documents
  WHERE snapshot_no = (SELECT max(snapshot_no) FROM product_documents)),
keys AS (
  SELECT 'store' AS kind, trim(CAST(store_id AS VARCHAR)) AS key_value, NULL::DOUBLE AS p
  FROM store_records
  UNION ALL
  SELECT 'customer', trim(CAST(customer_id AS VARCHAR)), NULL FROM newest_customers
  UNION ALL
  SELECT 'date', trim(date), NULL FROM calendar_records
  UNION ALL
  SELECT 'product', trim(COALESCE(CAST(product_id AS VARCHAR), _id)),
         CASE WHEN product_retail_price IS NULL OR isnan(product_retail_price)
                   OR product_retail_price = 0 THEN 2.50 ELSE product_retail_price END
  FROM newest_products)
SELECT kind, key_value, max(p) AS unit_price FROM keys
WHERE key_value IS NOT NULL AND key_value <> '' GROUP BY kind, key_value
"""

EXPECTATION_METRICS_SQL = ("WITH " + CLEAN_PRODUCTS_CTE + "," + PARSED_ORDERS_CTE + ","
                           + STANDARDIZED_CTE + "," + INVENTORY_CTE + """,
product_rows AS (
  SELECT CAST(product_id AS VARCHAR) AS product_id, product_retail_price FROM newest_products),
order_rows AS (
  SELECT o.* FROM parsed_orders o JOIN clean_products p ON o.product_id = p.product_id),
pos_rows AS (
  SELECT s.* FROM standardized s LEFT JOIN clean_products p ON s.product_id = p.product_id),
counts AS (
  SELECT 'silver_products' AS dataset, 'valid_product_id' AS rule,
         count(*) FILTER (WHERE product_id IS NOT NULL) AS passed_records,
         count(*) FILTER (WHERE product_id IS NULL) AS failed_records FROM product_rows
  UNION ALL
  SELECT 'silver_products', 'valid_price',
         count(*) FILTER (WHERE product_retail_price > 0 AND NOT isnan(product_retail_price)),
         count(*) FILTER (WHERE NOT COALESCE(product_retail_price > 0
                                             AND NOT isnan(product_retail_price), false))
  FROM product_rows
  UNION ALL
  SELECT 'silver_orders', 'valid_quantity', count(*) FILTER (WHERE quantity > 0),
         count(*) FILTER (WHERE NOT COALESCE(quantity > 0, false)) FROM order_rows
  UNION ALL
  SELECT 'silver_orders', 'valid_customer_id', count(*) FILTER (WHERE customer_id IS NOT NULL),
         count(*) FILTER (WHERE customer_id IS NULL) FROM order_rows
  UNION ALL
  SELECT 'silver_transactions', 'valid_quantity', count(*) FILTER (WHERE quantity > 0),
         count(*) FILTER (WHERE NOT COALESCE(quantity > 0, false)) FROM pos_rows
  UNION ALL
  SELECT 'silver_transactions', 'valid_product_id', count(*) FILTER (WHERE product_id IS NOT NULL),
         count(*) FILTER (WHERE product_id IS NULL) FROM pos_rows
  UNION ALL
  SELECT 'silver_inventory', 'valid_stock_count',
         count(*) FILTER (WHERE stock_on_hand IS NOT NULL AND stock_on_hand >= 0),
         count(*) FILTER (WHERE NOT COALESCE(stock_on_hand >= 0, false)) FROM readings
  UNION ALL
  SELECT 'silver_stores', 'valid_store_id', count(*) FILTER (WHERE store_id IS NOT NULL),
         count(*) FILTER (WHERE store_id IS NULL) FROM store_records)
SELECT dataset, rule, passed_records, failed_records,
       CAST(round(CAST(failed_records AS DECIMAL(38,6)) * 100
                  / nullif(passed_records + failed_records, 0), 2) AS DOUBLE) AS drop_rate_pct
FROM counts
""")
