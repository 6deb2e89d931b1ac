"""Batch plans of the medallion tables and the sales and stock dashboards,
computed from the raw tables.

Order and inventory messages get the current time as their load time, and an
order without any usable date takes its broker time; POS lines take their
file's arrival time as their load time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.operators import dashboards, gold, history, silver
from shelfline.operators.history import (
    CUSTOMER_COLUMNS, CUSTOMER_KEY, CUSTOMER_TRACKED, PRODUCT_COLUMNS, PRODUCT_KEY,
    PRODUCT_TRACKED, STORE_COLUMNS, STORE_KEY, STORE_TRACKED)
from shelfline.operators.quality import TABLE_RULES, expect_or_drop as drop_failing
from shelfline.sources.raw import read_raw


def _load_time():
    return F.current_timestamp()


def newest_products(spark: SparkSession, root: str) -> DataFrame:
    """Documents of the newest product export."""
    return silver.newest_export(read_raw(spark, root, "product_documents"))


# --- silver ---------------------------------------------------------------

def silver_products(spark: SparkSession, root: str) -> DataFrame:
    """Newest-export products with an id and a positive price."""
    return silver.clean_products(newest_products(spark, root))


def parse_order_events(spark: SparkSession, root: str) -> DataFrame:
    """Every order message decoded into its typed fields, with partition and offset."""
    return silver.parse_order_events(read_raw(spark, root, "order_topic"))


def resolve_order_date(spark: SparkSession, root: str) -> DataFrame:
    """Each parsed order with its resolved ``order_date``."""
    parsed = silver.parse_order_events(read_raw(spark, root, "order_topic"), keep=("timestamp",))
    return silver.resolve_order_date(parsed, F.col("timestamp")).select(
        "partition", "offset", "transaction_date", "order_date")


def expect_or_drop(spark: SparkSession, root: str) -> DataFrame:
    """Parsed orders that pass both order rules."""
    return drop_failing(parse_order_events(spark, root), TABLE_RULES["silver_orders"])


def silver_orders(spark: SparkSession, root: str) -> DataFrame:
    """Order messages joined to the clean catalog and priced at the message's price."""
    return silver.silver_orders(read_raw(spark, root, "order_topic"),
                                silver_products(spark, root), _load_time())


def standardize_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Every POS line in the order shape, with its order id and channel."""
    return silver.standardize_transactions(read_raw(spark, root, "pos_transactions"))


def silver_transactions(spark: SparkSession, root: str) -> DataFrame:
    """POS lines priced from the clean catalog; a line's file arrival is its load time."""
    return silver.silver_transactions(read_raw(spark, root, "pos_transactions"),
                                      silver_products(spark, root), F.col("file_arrived_at"))


def silver_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Parsed stock readings, dropping NULL or negative stock."""
    return silver.silver_inventory(read_raw(spark, root, "inventory_topic"), _load_time())


def silver_stores(spark: SparkSession, root: str) -> DataFrame:
    """Store lines with a store id, enriched with their sales region."""
    return silver.silver_stores(read_raw(spark, root, "store_records"),
                                read_raw(spark, root, "region_records"))


# --- history and dimensions --------------------------------------------------

def scd2_customers(spark: SparkSession, root: str) -> DataFrame:
    """Type-2 customer history over every customer export."""
    return history.scd2_from_snapshots(read_raw(spark, root, "customer_documents"),
                                       CUSTOMER_KEY, CUSTOMER_TRACKED, CUSTOMER_COLUMNS)


def scd2_products(spark: SparkSession, root: str) -> DataFrame:
    """Type-2 product history over every product export."""
    return history.scd2_from_snapshots(read_raw(spark, root, "product_documents"),
                                       PRODUCT_KEY, PRODUCT_TRACKED, PRODUCT_COLUMNS)


def scd2_stores(spark: SparkSession, root: str) -> DataFrame:
    """Type-2 store history over the store change lines, ordered by arrival."""
    return history.scd2_from_changes(read_raw(spark, root, "store_records"), STORE_KEY,
                                     "file_arrived_at", "line_no", STORE_TRACKED,
                                     STORE_COLUMNS)


def dim_customers(spark: SparkSession, root: str) -> DataFrame:
    """Current version of each customer."""
    return history.current_dimension(scd2_customers(spark, root))


def dim_products(spark: SparkSession, root: str) -> DataFrame:
    """Current version of each product."""
    return history.current_dimension(scd2_products(spark, root))


def dim_stores(spark: SparkSession, root: str) -> DataFrame:
    """Current version of each store."""
    return history.current_dimension(scd2_stores(spark, root))


def dim_calendar(spark: SparkSession, root: str) -> DataFrame:
    """The calendar, unchanged."""
    return gold.dim_calendar(read_raw(spark, root, "calendar_records"))


# --- facts -----------------------------------------------------------------

def union_sales_channels(spark: SparkSession, root: str) -> DataFrame:
    """Store sales and streamed orders on their eight shared columns."""
    products = silver.catalog_for_join(silver_products(spark, root))
    pos = silver.silver_transactions(read_raw(spark, root, "pos_transactions"), products,
                                     F.col("file_arrived_at"))
    orders = silver.silver_orders(read_raw(spark, root, "order_topic"), products, _load_time())
    return gold.union_channels(pos, orders)


def fact_sales(spark: SparkSession, root: str) -> DataFrame:
    """Daily sales per store, product, customer and day."""
    return gold.fact_sales(union_sales_channels(spark, root))


def fact_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Summed stock, highest threshold and low-stock flag per store and product."""
    return gold.fact_inventory(silver_inventory(spark, root))


def fact_inventory_latest(spark: SparkSession, root: str) -> DataFrame:
    """Inventory fact from each store and product's latest reading."""
    return gold.fact_inventory_latest(silver_inventory(spark, root))


# --- dashboards ------------------------------------------------------------

def profit_margin(spark: SparkSession, root: str) -> DataFrame:
    """Total revenue, profit and margin over all sales."""
    return dashboards.profit_margin(fact_sales(spark, root), dim_products(spark, root))


def yoy_revenue_growth(spark: SparkSession, root: str) -> DataFrame:
    """Monthly revenue against the same month a year before."""
    return dashboards.yoy_revenue_growth(fact_sales(spark, root))


def brand_performance(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and units per product brand."""
    return dashboards.brand_performance(fact_sales(spark, root), dim_products(spark, root))


def order_velocity(spark: SparkSession, root: str) -> DataFrame:
    """Distinct orders and units per minute over the last 24 hours of orders."""
    return dashboards.order_velocity(silver_orders(spark, root))


def order_velocity_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct orders and exact units per minute, all history."""
    return dashboards.order_velocity_approx(silver_orders(spark, root))


def low_inventory_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Latest readings that call for a restock."""
    return dashboards.low_inventory_alerts(silver_inventory(spark, root))


def regional_store_sales(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and transactions per sales region and store."""
    return dashboards.regional_store_sales(fact_sales(spark, root), dim_stores(spark, root),
                                           read_raw(spark, root, "region_records"))


def top_stores(spark: SparkSession, root: str) -> DataFrame:
    """The ten best-selling stores with their rank."""
    return dashboards.top_stores(fact_sales(spark, root), dim_stores(spark, root))


def return_rates(spark: SparkSession, root: str) -> DataFrame:
    """Returned against sold units per store and product with returns."""
    return dashboards.return_rates(read_raw(spark, root, "return_records"),
                                   fact_sales(spark, root))


def unmatched_product_sales(spark: SparkSession, root: str) -> DataFrame:
    """Sales whose product is missing from the clean catalog, per channel."""
    catalog = silver_products(spark, root).select("product_id").distinct()
    online = drop_failing(parse_order_events(spark, root), TABLE_RULES["silver_orders"])
    pos = drop_failing(standardize_transactions(spark, root),
                       TABLE_RULES["silver_transactions"])

    def summarize(rows: DataFrame, channel: str) -> DataFrame:
        missing = rows.join(catalog, "product_id", "left_anti")
        return missing.agg(F.lit(channel).alias("channel"),
                           F.count(F.lit(1)).alias("unmatched_rows"),
                           F.sum("quantity").cast("bigint").alias("unmatched_units"),
                           F.count_distinct("product_id").alias("distinct_products"))

    return summarize(online, "ONLINE").unionByName(summarize(pos, "POS_STORE"))



# --- reference SQL (DuckDB, raw tables registered as views) -----------------
# These restate the plans above in SQL so that tests can compare the two.

CLEAN_PRODUCTS_CTE = """
newest_products AS (
  SELECT * FROM product_documents
  WHERE snapshot_no = (SELECT max(snapshot_no) FROM product_documents)),
clean_products AS (
  SELECT _id, CAST(product_id AS VARCHAR) AS product_id, product_sku, product_name,
         product_brand, product_retail_price, product_cost, product_weight, recyclable
  FROM newest_products
  WHERE product_id IS NOT NULL AND product_retail_price > 0 AND NOT isnan(product_retail_price))
"""

PARSED_ORDERS_CTE = """
order_text AS (
  SELECT "partition", "offset", try(decode("value")) AS v FROM order_topic),
parsed_orders AS (
  SELECT
    v ->> '$.order_id' AS order_id,
    v ->> '$.transaction_date' AS transaction_date,
    v ->> '$.stock_date' AS stock_date,
    v ->> '$.product_id' AS product_id,
    v ->> '$.customer_id' AS customer_id,
    v ->> '$.store_id' AS store_id,
    CASE WHEN json_type(v, '$.quantity') IN ('UBIGINT', 'BIGINT')
         THEN TRY_CAST(v ->> '$.quantity' AS INTEGER) END AS quantity,
    CASE WHEN json_type(v, '$.unit_price') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
         THEN TRY_CAST(v ->> '$.unit_price' AS DOUBLE) END AS unit_price,
    CASE WHEN json_type(v, '$.event_timestamp') = 'VARCHAR'
         THEN TRY_CAST(v ->> '$.event_timestamp' AS TIMESTAMPTZ) END AS event_timestamp,
    "partition", "offset"
  FROM order_text
  WHERE v IS NOT NULL AND json_valid(v) AND json_type(v) = 'OBJECT')
"""

DATED_ORDERS_CTE = """
dated_orders AS (
  SELECT *, COALESCE(
      CAST(try_strptime(transaction_date, '%m/%d/%YT%H:%M:%SZ') AS TIMESTAMPTZ),
      CASE WHEN regexp_full_match(transaction_date, '.*[+-][0-9]{2}')
           THEN try_strptime(transaction_date, '%m/%d/%YT%H:%M:%S%z') END,
      CAST(try_strptime(transaction_date, '%Y-%m-%dT%H:%M:%SZ') AS TIMESTAMPTZ),
      CASE WHEN regexp_full_match(transaction_date, '.*[+-][0-9]{2}')
           THEN try_strptime(transaction_date, '%Y-%m-%dT%H:%M:%S%z') END,
      TRY_CAST(transaction_date AS TIMESTAMPTZ),
      event_timestamp) AS order_date
  FROM parsed_orders)
"""

STANDARDIZED_CTE = """
pos_dated AS (
  SELECT *, COALESCE(
      CAST(try_strptime(trim(transaction_date), '%m/%d/%Y') AS TIMESTAMPTZ),
      CASE WHEN regexp_full_match(trim(transaction_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
           THEN CAST(try_strptime(trim(transaction_date), '%Y-%m-%d') AS TIMESTAMPTZ) END
    ) AS order_date_ts
  FROM pos_transactions),
standardized AS (
  SELECT
    'TXN-' || CAST(customer_id AS VARCHAR) || '-' || CAST(product_id AS VARCHAR) || '-'
      || strftime(order_date_ts, '%Y%m%d') AS order_id,
    CAST(customer_id AS VARCHAR) AS customer_id,
    CAST(store_id AS VARCHAR) AS store_id,
    CAST(product_id AS VARCHAR) AS product_id,
    order_date_ts AS order_date,
    stock_date,
    CASE WHEN regexp_full_match(trim(quantity), '[+-]?[0-9]+')
         THEN TRY_CAST(trim(quantity) AS INTEGER) END AS quantity,
    'POS_STORE' AS order_channel,
    file_arrived_at
  FROM pos_dated)
"""

SILVER_ORDERS_CTE = """
silver_orders AS (
  SELECT o.order_id, o.customer_id, o.store_id, o.product_id, o.quantity, o.unit_price,
         o.quantity * o.unit_price AS total_amount, o.order_date, o.stock_date,
         o.event_timestamp, p.product_name, p.product_brand, p.product_retail_price
  FROM dated_orders o JOIN clean_products p ON o.product_id = p.product_id
  WHERE o.quantity > 0 AND o.customer_id IS NOT NULL)
"""

SILVER_TRANSACTIONS_CTE = """
silver_transactions AS (
  SELECT s.order_id, s.customer_id, s.store_id, s.product_id, s.order_date, s.stock_date,
         s.quantity, p.product_retail_price AS unit_price,
         COALESCE(s.quantity * p.product_retail_price, 0.0) AS total_amount,
         s.order_channel, p.product_name, p.product_brand, s.file_arrived_at AS _ingested_at
  FROM standardized s LEFT JOIN clean_products p ON s.product_id = p.product_id
  WHERE s.quantity > 0 AND s.product_id IS NOT NULL)
"""

SALES_CTE = """
sales AS (
  SELECT order_id, customer_id, store_id, product_id, order_date, quantity, unit_price,
         total_amount FROM silver_transactions
  UNION ALL
  SELECT order_id, customer_id, store_id, product_id, order_date, quantity, unit_price,
         total_amount FROM silver_orders),
fact_sales AS (
  SELECT store_id, product_id, customer_id, CAST(order_date AS DATE) AS order_date,
         CAST(sum(CAST(total_amount AS DECIMAL(38,10))) AS DOUBLE) AS daily_revenue,
         CAST(sum(quantity) AS BIGINT) AS total_units_sold,
         count(order_id) AS order_count,
         CAST(avg(CAST(unit_price AS DECIMAL(38,10))) AS DOUBLE) AS avg_unit_price
  FROM sales GROUP BY ALL)
"""

SALES_CHAIN = ("WITH " + CLEAN_PRODUCTS_CTE + "," + PARSED_ORDERS_CTE + "," + DATED_ORDERS_CTE
               + "," + STANDARDIZED_CTE + "," + SILVER_ORDERS_CTE + ","
               + SILVER_TRANSACTIONS_CTE + "," + SALES_CTE)

SILVER_PRODUCTS_SQL = "WITH " + CLEAN_PRODUCTS_CTE + " SELECT * FROM clean_products"

PARSE_ORDER_EVENTS_SQL = "WITH " + PARSED_ORDERS_CTE + " SELECT * FROM parsed_orders"

EXPECT_OR_DROP_SQL = ("WITH " + PARSED_ORDERS_CTE + " SELECT * FROM parsed_orders"
                      " WHERE quantity > 0 AND customer_id IS NOT NULL")

STANDARDIZE_TRANSACTIONS_SQL = ("WITH " + STANDARDIZED_CTE + " SELECT order_id, customer_id,"
                                " store_id, product_id, order_date, stock_date, quantity,"
                                " order_channel FROM standardized")

SILVER_TRANSACTIONS_SQL = ("WITH " + CLEAN_PRODUCTS_CTE + "," + STANDARDIZED_CTE + ","
                           + SILVER_TRANSACTIONS_CTE + " SELECT * FROM silver_transactions")

UNION_SALES_CHANNELS_SQL = SALES_CHAIN + " SELECT * FROM sales"

FACT_SALES_SQL = SALES_CHAIN + " SELECT * FROM fact_sales"

SILVER_STORES_SQL = """
SELECT CAST(s.store_id AS VARCHAR) AS store_id, CAST(s.region_id AS VARCHAR) AS region_id,
       s.store_name, s.store_type, s.store_city, s.store_state, s.store_phone,
       r.sales_region, r.sales_district, s.source_file, s.file_arrived_at, s.line_no
FROM store_records s LEFT JOIN region_records r ON s.region_id = r.region_id
WHERE s.store_id IS NOT NULL
"""

INVENTORY_CTE = """
inventory_text AS (
  SELECT "partition", "offset", try(decode("value")) AS v FROM inventory_topic),
inventory_ok AS (
  SELECT "partition", "offset",
         CASE WHEN v IS NOT NULL AND json_valid(v) AND json_type(v) = 'OBJECT' THEN v END AS jv
  FROM inventory_text),
readings AS (
  SELECT
    jv ->> '$.event_id' AS event_id,
    jv ->> '$.store_id' AS store_id,
    jv ->> '$.product_id' AS product_id,
    CASE WHEN json_type(jv, '$.stock_level') IN ('UBIGINT', 'BIGINT')
         THEN TRY_CAST(jv ->> '$.stock_level' AS INTEGER) END AS stock_on_hand,
    CASE WHEN json_type(jv, '$.reorder_threshold') IN ('UBIGINT', 'BIGINT')
         THEN TRY_CAST(jv ->> '$.reorder_threshold' AS INTEGER) END AS reorder_level,
    CASE WHEN json_type(jv, '$.restock_flag') = 'BOOLEAN'
         THEN CAST(jv ->> '$.restock_flag' AS BOOLEAN) END AS restock_flag,
    CASE WHEN json_type(jv, '$.event_timestamp') = 'VARCHAR'
         THEN TRY_CAST(jv ->> '$.event_timestamp' AS TIMESTAMPTZ) END AS last_updated,
    "partition", "offset"
  FROM inventory_ok),
silver_inventory AS (
  SELECT * FROM readings WHERE stock_on_hand IS NOT NULL AND stock_on_hand >= 0),
latest_readings AS (
  SELECT * FROM silver_inventory
  QUALIFY row_number() OVER (PARTITION BY store_id, product_id
    ORDER BY last_updated DESC NULLS LAST, event_id DESC NULLS LAST, "offset" DESC,
             "partition" DESC) = 1)
"""

FACT_INVENTORY_SQL = "WITH " + INVENTORY_CTE + """
SELECT store_id, product_id, CAST(sum(stock_on_hand) AS BIGINT) AS current_stock,
       max(reorder_level) AS reorder_threshold,
       CAST(sum(stock_on_hand) AS BIGINT) <= max(reorder_level) AS is_low_stock
FROM silver_inventory GROUP BY store_id, product_id
"""

FACT_INVENTORY_LATEST_SQL = "WITH " + INVENTORY_CTE + """
SELECT store_id, product_id, CAST(stock_on_hand AS BIGINT) AS current_stock,
       reorder_level AS reorder_threshold, stock_on_hand <= reorder_level AS is_low_stock
FROM latest_readings
"""

LOW_INVENTORY_ALERTS_SQL = "WITH " + INVENTORY_CTE + """
SELECT store_id, product_id, stock_on_hand, reorder_level, restock_flag, last_updated
FROM latest_readings
WHERE COALESCE(restock_flag, false) OR COALESCE(stock_on_hand <= reorder_level, false)
ORDER BY stock_on_hand, store_id, product_id
"""

STORE_HISTORY_CTE = """
store_lines AS (
  SELECT CAST(store_id AS VARCHAR) AS store_id, CAST(region_id AS VARCHAR) AS region_id,
         store_name, store_type, store_city, store_state, store_phone, file_arrived_at
  FROM store_records WHERE store_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY store_id, file_arrived_at ORDER BY line_no DESC) = 1),
store_flags AS (
  SELECT *, CASE WHEN lag(file_arrived_at) OVER w IS NULL
       OR store_name IS DISTINCT FROM lag(store_name) OVER w
       OR region_id IS DISTINCT FROM lag(region_id) OVER w
       OR store_city IS DISTINCT FROM lag(store_city) OVER w
       OR store_state IS DISTINCT FROM lag(store_state) OVER w
       OR store_phone IS DISTINCT FROM lag(store_phone) OVER w THEN 1 ELSE 0 END AS starts
  FROM store_lines WINDOW w AS (PARTITION BY store_id ORDER BY file_arrived_at)),
store_versions AS (
  SELECT *, sum(starts) OVER (PARTITION BY store_id ORDER BY file_arrived_at
                              ROWS UNBOUNDED PRECEDING) AS version
  FROM store_flags),
store_history AS (
  SELECT store_id,
         arg_max_null(region_id, file_arrived_at) AS region_id,
         arg_max_null(store_name, file_arrived_at) AS store_name,
         arg_max_null(store_type, file_arrived_at) AS store_type,
         arg_max_null(store_city, file_arrived_at) AS store_city,
         arg_max_null(store_state, file_arrived_at) AS store_state,
         arg_max_null(store_phone, file_arrived_at) AS store_phone,
         min(file_arrived_at) AS __START_AT
  FROM store_versions GROUP BY store_id, version),
scd2_stores AS (
  SELECT *, lead(__START_AT) OVER (PARTITION BY store_id ORDER BY __START_AT) AS __END_AT
  FROM store_history),
dim_stores AS (
  SELECT *, __START_AT AS effective_from FROM scd2_stores WHERE __END_AT IS NULL)
"""

SCD2_STORES_SQL = "WITH " + STORE_HISTORY_CTE + " SELECT * FROM scd2_stores"

DIM_STORES_SQL = "WITH " + STORE_HISTORY_CTE + " SELECT * FROM dim_stores"


def _snapshot_history_sql(table: str, key: str, tracked: tuple[str, ...],
                          columns: tuple[str, ...]) -> str:
    """SQL of a type-2 history rebuilt from every export of ``table``."""
    values = ", ".join(f"arg_max_null({c}, _id) AS {c}" for c in columns)
    changed = " OR ".join(f"{c} IS DISTINCT FROM lag({c}) OVER w" for c in tracked)
    latest = ", ".join(f"arg_max_null({c}, snapshot_no) AS {c}" for c in columns)
    return f"""
exports AS (
  SELECT snapshot_no, lag(snapshot_no) OVER (ORDER BY snapshot_no) AS prev_export,
         lead(snapshot_no) OVER (ORDER BY snapshot_no) AS next_export
  FROM (SELECT DISTINCT snapshot_no FROM {table})),
snap_rows AS (
  SELECT CAST({key} AS VARCHAR) AS {key}, snapshot_no, {values}
  FROM {table} WHERE {key} IS NOT NULL GROUP BY {key}, snapshot_no),
flagged AS (
  SELECT r.*, e.next_export,
         CASE WHEN lag(r.snapshot_no) OVER w IS NULL
              OR lag(r.snapshot_no) OVER w IS DISTINCT FROM e.prev_export
              OR {changed} THEN 1 ELSE 0 END AS starts
  FROM snap_rows r JOIN exports e USING (snapshot_no)
  WINDOW w AS (PARTITION BY r.{key} ORDER BY r.snapshot_no)),
versions AS (
  SELECT *, sum(starts) OVER (PARTITION BY {key} ORDER BY snapshot_no
                              ROWS UNBOUNDED PRECEDING) AS version
  FROM flagged),
history AS (
  SELECT {key}, {latest}, CAST(min(snapshot_no) AS BIGINT) AS __START_AT,
         CAST(arg_max_null(next_export, snapshot_no) AS BIGINT) AS __END_AT
  FROM versions GROUP BY {key}, version)
"""


SCD2_PRODUCTS_SQL = ("WITH " + _snapshot_history_sql("product_documents", PRODUCT_KEY,
                                                     PRODUCT_TRACKED, PRODUCT_COLUMNS)
                     + " SELECT * FROM history")
DIM_PRODUCTS_SQL = ("WITH " + _snapshot_history_sql("product_documents", PRODUCT_KEY,
                                                    PRODUCT_TRACKED, PRODUCT_COLUMNS)
                    + " SELECT *, __START_AT AS effective_from FROM history"
                    " WHERE __END_AT IS NULL")
SCD2_CUSTOMERS_SQL = ("WITH " + _snapshot_history_sql("customer_documents", CUSTOMER_KEY,
                                                      CUSTOMER_TRACKED, CUSTOMER_COLUMNS)
                      + " SELECT * FROM history")
DIM_CUSTOMERS_SQL = ("WITH " + _snapshot_history_sql("customer_documents", CUSTOMER_KEY,
                                                     CUSTOMER_TRACKED, CUSTOMER_COLUMNS)
                     + " SELECT *, __START_AT AS effective_from FROM history"
                     " WHERE __END_AT IS NULL")

DIM_CALENDAR_SQL = "SELECT date FROM calendar_records"

_DIM_PRODUCTS_CTE = _snapshot_history_sql("product_documents", PRODUCT_KEY, PRODUCT_TRACKED,
                                          PRODUCT_COLUMNS).replace(
    "exports AS", "p_exports AS").replace("FROM exports", "FROM p_exports").replace(
    "JOIN exports", "JOIN p_exports") + """,
dim_products AS (SELECT * FROM history WHERE __END_AT IS NULL)
"""

PROFIT_MARGIN_SQL = SALES_CHAIN + "," + _DIM_PRODUCTS_CTE + """,
costed AS (
  SELECT CAST(f.daily_revenue AS DECIMAL(38,10)) AS rev,
         CAST(f.daily_revenue AS DECIMAL(38,10)) - CAST(f.total_units_sold AS DECIMAL(20,0))
           * CAST(COALESCE(CASE WHEN isnan(p.product_cost) THEN NULL ELSE p.product_cost END,
                           CASE WHEN isnan(p.product_retail_price) THEN NULL
                                ELSE p.product_retail_price END * 0.6) AS DECIMAL(38,10)) AS prof
  FROM fact_sales f LEFT JOIN dim_products p ON f.product_id = p.product_id)
SELECT CAST(round(sum(rev), 2) AS DOUBLE) AS total_revenue,
       CAST(round(sum(prof), 2) AS DOUBLE) AS total_profit,
       CAST(round(sum(prof) * 100 / nullif(sum(rev), 0), 2) AS DOUBLE) AS profit_margin_pct
FROM costed
"""

YOY_REVENUE_GROWTH_SQL = SALES_CHAIN + """,
monthly AS (
  SELECT year(order_date) AS y, month(order_date) AS m,
         sum(CAST(daily_revenue AS DECIMAL(38,10))) AS rev
  FROM fact_sales GROUP BY ALL)
SELECT c.y AS current_year, strftime(make_date(2000, c.m, 1), '%b') AS month_name,
       CAST(c.rev AS DOUBLE) AS current_year_revenue,
       CAST(p.rev AS DOUBLE) AS prior_year_revenue,
       CAST(round((c.rev - p.rev) * 100 / nullif(p.rev, 0), 2) AS DOUBLE) AS yoy_growth_pct
FROM monthly c LEFT JOIN monthly p ON p.y = c.y - 1 AND p.m = c.m
ORDER BY c.y DESC NULLS LAST, c.m NULLS LAST
"""

BRAND_PERFORMANCE_SQL = SALES_CHAIN + "," + _DIM_PRODUCTS_CTE + """
SELECT COALESCE(p.product_brand, 'Unbranded') AS product_brand,
       CAST(round(sum(CAST(f.daily_revenue AS DECIMAL(38,10))), 2) AS DOUBLE) AS brand_revenue,
       CAST(sum(f.total_units_sold) AS BIGINT) AS total_units_sold
FROM fact_sales f JOIN dim_products p ON f.product_id = p.product_id
GROUP BY 1 ORDER BY brand_revenue DESC, product_brand
"""

ORDER_VELOCITY_SQL = ("WITH " + CLEAN_PRODUCTS_CTE + "," + PARSED_ORDERS_CTE + ","
                      + DATED_ORDERS_CTE + "," + SILVER_ORDERS_CTE + """
SELECT date_trunc('minute', order_date) AS streaming_minute,
       count(DISTINCT order_id) AS orders_per_minute,
       CAST(sum(quantity) AS BIGINT) AS units_per_minute
FROM silver_orders
WHERE order_date >= (SELECT max(order_date) FROM silver_orders) - INTERVAL 24 HOURS
GROUP BY 1 ORDER BY 1
""")

REGIONAL_SALES_TAIL = """
SELECT COALESCE(r.sales_region, d.store_state) AS store_region, d.store_name, d.store_city,
       d.store_state,
       CAST(round(sum(CAST(f.daily_revenue AS DECIMAL(38,10))), 2) AS DOUBLE) AS regional_revenue,
       CAST(sum(f.order_count) AS BIGINT) AS total_transactions
FROM {sales} f JOIN dim_stores d ON f.store_id = d.store_id
LEFT JOIN region_records r ON TRY_CAST(d.region_id AS BIGINT) = r.region_id
GROUP BY ALL ORDER BY regional_revenue DESC
"""

REGIONAL_STORE_SALES_SQL = (SALES_CHAIN + "," + STORE_HISTORY_CTE
                            + REGIONAL_SALES_TAIL.format(sales="fact_sales"))

TOP_STORES_SQL = SALES_CHAIN + "," + STORE_HISTORY_CTE + """,
per_store AS (
  SELECT d.store_name, d.store_city, sum(CAST(f.daily_revenue AS DECIMAL(38,10))) AS rev
  FROM fact_sales f JOIN dim_stores d ON f.store_id = d.store_id GROUP BY ALL)
SELECT store_name, store_city, CAST(round(rev, 2) AS DOUBLE) AS store_revenue,
       CAST(rank() OVER (ORDER BY rev DESC) AS INTEGER) AS regional_rank
FROM per_store
ORDER BY regional_rank, store_name NULLS FIRST, store_city NULLS FIRST
LIMIT 10
"""

UNMATCHED_PRODUCT_SALES_SQL = ("WITH " + CLEAN_PRODUCTS_CTE + "," + PARSED_ORDERS_CTE + ","
                               + STANDARDIZED_CTE + """
SELECT 'ONLINE' AS channel, count(*) AS unmatched_rows,
       CAST(sum(quantity) AS BIGINT) AS unmatched_units,
       count(DISTINCT product_id) AS distinct_products
FROM parsed_orders o
WHERE quantity > 0 AND customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM clean_products p WHERE p.product_id = o.product_id)
UNION ALL
SELECT 'POS_STORE', count(*), CAST(sum(quantity) AS BIGINT), count(DISTINCT product_id)
FROM standardized s
WHERE quantity > 0 AND product_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM clean_products p WHERE p.product_id = s.product_id)
""")

RETURN_RATES_SQL = SALES_CHAIN + """,
returned AS (
  SELECT CAST(store_id AS VARCHAR) AS store_id, CAST(product_id AS VARCHAR) AS product_id,
         CAST(sum(quantity) AS BIGINT) AS returned_units
  FROM return_records
  WHERE product_id IS NOT NULL AND store_id IS NOT NULL AND quantity IS NOT NULL
  GROUP BY ALL),
sold AS (
  SELECT store_id, product_id, CAST(sum(total_units_sold) AS BIGINT) AS units_sold
  FROM fact_sales GROUP BY ALL)
SELECT r.store_id, r.product_id, r.returned_units,
       CAST(COALESCE(s.units_sold, 0) AS BIGINT) AS units_sold,
       CAST(round(CAST(r.returned_units AS DECIMAL(38,6)) * 100
                  / nullif(COALESCE(s.units_sold, 0), 0), 2) AS DOUBLE) AS return_rate_pct
FROM returned r LEFT JOIN sold s ON r.store_id = s.store_id AND r.product_id = s.product_id
"""
