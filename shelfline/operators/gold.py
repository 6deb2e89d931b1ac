"""Gold layer: the star schema.

Facts are hash aggregations, so Spark combines each group map-side before
the shuffle and a hot store or product never sends all its rows to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.functions.columns import money_sum

SALES_COLUMNS = ("order_id", "customer_id", "store_id", "product_id", "order_date",
                 "quantity", "unit_price", "total_amount")


def union_channels(transactions: DataFrame, orders: DataFrame) -> DataFrame:
    """Bag union of store sales and streamed orders on their eight shared columns."""
    return (transactions.select(*SALES_COLUMNS)
            .unionByName(orders.select(*SALES_COLUMNS)))


def fact_sales(sales: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """Daily sales per store, product, customer and UTC order date.

    Revenue is an exact sum returned as a double; the mean price is the
    plain mean of the non-NULL prices. ``order_count`` counts non-NULL order
    ids, not distinct ones. NULL keys form their own groups. ``also`` names
    columns that follow from the keys and are kept.
    """
    return (sales.groupBy("store_id", "product_id", "customer_id",
                          F.to_date("order_date").alias("order_date"), *also)
            .agg(money_sum("total_amount").cast("double").alias("daily_revenue"),
                 F.sum("quantity").cast("bigint").alias("total_units_sold"),
                 F.count("order_id").alias("order_count"),
                 F.avg("unit_price").alias("avg_unit_price")))


def fact_inventory(inventory: DataFrame) -> DataFrame:
    """Per store and product: summed readings, highest threshold, low-stock flag.

    Each reading is a stock level, yet the published figure is their sum.
    """
    agg = (inventory.groupBy("store_id", "product_id")
           .agg(F.sum("stock_on_hand").cast("bigint").alias("current_stock"),
                F.max("reorder_level").alias("reorder_threshold")))
    return agg.withColumn("is_low_stock", F.col("current_stock") <= F.col("reorder_threshold"))


def latest_readings(inventory: DataFrame) -> DataFrame:
    """The latest reading per store and product.

    Latest is the greatest ``last_updated`` (NULL oldest), then the greatest
    ``event_id``, then ``offset`` and ``partition``. A ``max`` over a struct is
    a partial aggregation, so a pair with very many readings stays cheap.
    """
    order_key = F.struct(
        F.col("last_updated").isNotNull().alias("k0"), F.col("last_updated").alias("k1"),
        F.col("event_id").isNotNull().alias("k2"), F.col("event_id").alias("k3"),
        F.col("offset").alias("k4"), F.col("partition").alias("k5"))
    payload = F.struct("stock_on_hand", "reorder_level", "restock_flag", "last_updated",
                       "event_id", "offset", "partition")
    return (inventory.groupBy("store_id", "product_id")
            .agg(F.max_by(payload, order_key).alias("r"))
            .select("store_id", "product_id", "r.*"))


def fact_inventory_latest(inventory: DataFrame) -> DataFrame:
    """Inventory fact taken from each pair's latest reading."""
    latest = latest_readings(inventory)
    return latest.select(
        "store_id", "product_id",
        F.col("stock_on_hand").cast("bigint").alias("current_stock"),
        F.col("reorder_level").alias("reorder_threshold"),
        (F.col("stock_on_hand") <= F.col("reorder_level")).alias("is_low_stock"))


def dim_calendar(calendar: DataFrame) -> DataFrame:
    """The calendar file published unchanged."""
    return calendar.select("date")
