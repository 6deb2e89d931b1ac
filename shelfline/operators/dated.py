"""Reports that value or group sales as things stood on the day of the sale,
and how long stock lasts at the recent rate of sale."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.functions.columns import as_money, money_sum, nan_to_null
from shelfline.functions.messages import event_time, json_object_check
from shelfline.operators.dashboards import DEFAULT_COST_RATIO
from shelfline.operators.history import END, START


def with_version_at_sale(sales: DataFrame, history: DataFrame, key: str, exports: DataFrame,
                         columns: list[str]) -> DataFrame:
    """``sales`` with ``version``: the named columns of the history row in force
    on ``order_date``, NULL if there was none.

    ``exports`` holds ``snapshot_no`` and ``exported_at``; an export takes
    effect on the UTC date of its earliest time.
    """
    effective = exports.groupBy("snapshot_no").agg(F.to_date(F.min("exported_at")).alias("day"))
    starts = effective.select(F.col("snapshot_no").alias(START), F.col("day").alias("valid_from"))
    ends = effective.select(F.col("snapshot_no").alias(END), F.col("day").alias("valid_to"))
    versions = history.join(starts, START).join(ends, END, "left").select(
        F.col(key).alias("version_key"), "valid_from", F.when(F.col(END).isNotNull(), F.col("valid_to")).alias("valid_to"),
        F.struct(*columns).alias("version"))
    in_force = ((F.col("version_key") == F.col(key)) & (F.col("valid_from") <= F.col("order_date"))
                & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("order_date"))))
    return sales.join(versions, in_force, "left").drop("version_key", "valid_from", "valid_to")


def _cost(price_and_cost: str = "") -> Column:
    return F.coalesce(nan_to_null(f"{price_and_cost}product_cost"),
                      nan_to_null(f"{price_and_cost}product_retail_price") * F.lit(DEFAULT_COST_RATIO))


def profit_at_sale_cost(sales: DataFrame, history: DataFrame, exports: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue and profit per month, at the cost on the day of sale and at today's.

    Sales without a cost on their day count in ``uncosted_revenue``.
    """
    today = products.select("product_id", _cost().alias("cost_today"))
    priced = (with_version_at_sale(sales, history, "product_id", exports, ["product_cost", "product_retail_price"])
              .withColumn("cost_then", _cost("version.")).join(today, "product_id", "left"))
    revenue = as_money("daily_revenue")

    def profit(cost: str) -> Column:
        return F.sum(revenue - as_money(F.col("total_units_sold") * F.col(cost))).cast("double")

    uncosted = F.sum(F.when(F.col("cost_then").isNull(), revenue))
    return priced.groupBy(F.to_date(F.date_trunc("month", "order_date")).alias("sales_month")).agg(
        money_sum("daily_revenue").cast("double").alias("revenue"), profit("cost_then").alias("profit_at_sale_cost"),
        profit("cost_today").alias("profit_at_current_cost"),
        F.coalesce(uncosted.cast("double"), F.lit(0.0)).alias("uncosted_revenue"))


def segment_sales_at_purchase(sales: DataFrame, history: DataFrame, exports: DataFrame) -> DataFrame:
    """Sales per customer country and income band, as they were on the day of the sale."""
    segment = ["customer_country", "yearly_income"]
    dated = with_version_at_sale(sales, history, "customer_id", exports, segment)
    return (dated.groupBy(*(F.coalesce(F.col(f"version.{c}"), F.lit("Unknown")).alias(c) for c in segment))
            .agg(money_sum("daily_revenue").cast("double").alias("revenue"),
                 F.sum("total_units_sold").cast("bigint").alias("units_sold"),
                 F.count_distinct("customer_id").alias("customers")))


def stock_cover(inventory: DataFrame, sales: DataFrame, as_of: dt.date, days: int) -> DataFrame:
    """Days that the latest stock of a store and product lasts at the rate of
    sale of the ``days`` up to ``as_of``; NULL without a sale."""
    recent = sales.where((F.col("order_date") > F.lit(as_of - dt.timedelta(days))) & (F.col("order_date") <= F.lit(as_of)))
    units = recent.groupBy("store_id", "product_id").agg(F.sum("total_units_sold").cast("bigint").alias("units"))
    sold = F.coalesce("units", F.lit(0).cast("bigint"))
    return inventory.join(units, ["store_id", "product_id"], "left").select(
        "store_id", "product_id", "current_stock", "reorder_threshold", sold.alias("units_sold"),
        F.try_divide(F.col("current_stock").cast("double") * days, sold).alias("days_of_cover"))


def topic_partition_health(messages: DataFrame) -> DataFrame:
    """Offsets, gaps, unreadable and repeated messages and the longest delay per
    topic partition.

    Equal messages are combined first, so each value is parsed once.
    """
    text = F.col("value").cast("string")
    distinct = messages.groupBy("topic", "partition", "key", "value").agg(
        F.count("*").alias("copies"), F.min("offset").alias("low"), F.max("offset").alias("high"),
        F.max("timestamp").alias("newest"))
    readable = distinct.withColumn("readable", F.coalesce(json_object_check(text), F.lit(False)))
    delay = F.unix_micros("newest") - F.unix_micros(F.when(F.col("readable"), event_time(
        F.get_json_object(text, "$.event_timestamp"))))
    total = F.sum("copies")
    return readable.groupBy("topic", "partition").agg(
        total.alias("messages"), F.min("low").alias("first_offset"), F.max("high").alias("last_offset"),
        (F.max("high") - F.min("low") + 1 - total).alias("missing_offsets"),
        F.sum(F.when(F.col("readable"), 0).otherwise(F.col("copies"))).alias("unreadable_messages"),
        (total - F.count("*")).alias("redelivered_messages"), F.max("newest").alias("newest_message_at"),
        (F.max(delay) / 1_000_000).alias("max_delay_seconds"))
