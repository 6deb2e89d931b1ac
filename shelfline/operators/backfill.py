"""Orders that were dropped because their product reached the catalog only later."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.functions.columns import id_text
from shelfline.operators.quality import TABLE_RULES, expect_or_drop
from shelfline.operators.silver import parse_order_events


def late_product_orders(messages: DataFrame, exports: DataFrame) -> DataFrame:
    """Valid orders whose product the newest export has, but not the one they were loaded against.

    That is the highest export taken by the message's broker time;
    ``missed_snapshot_no`` is null if there was none. One row per message, also if
    two documents hold the product.
    """
    # An entry per export, not per document.
    taken = exports.groupBy("snapshot_no").agg(F.min("exported_at").alias("taken_at"))
    times = taken.agg(F.collect_list(F.struct("snapshot_no", "taken_at"))).scalar()
    loaded = F.array_max(F.transform(F.filter("exports", lambda export: export["taken_at"] <= F.col("timestamp")),
                                     lambda export: export["snapshot_no"]))
    known = (expect_or_drop(exports.select(id_text("product_id").alias("product_id"), "snapshot_no", "product_retail_price"),
                            TABLE_RULES["silver_products"])
             .groupBy("product_id").agg(F.collect_set("snapshot_no").alias("snapshots"))
             .where(F.array_contains("snapshots", exports.select(F.max("snapshot_no")).scalar())))
    orders = expect_or_drop(parse_order_events(messages, keep=("timestamp",)), TABLE_RULES["silver_orders"])
    return (orders.join(known, "product_id").withColumn("exports", times).withColumn("missed_snapshot_no", loaded)
            .where(~F.coalesce(F.array_contains("snapshots", F.col("missed_snapshot_no")), F.lit(False)))
            .select("partition", "offset", "order_id", "product_id", "quantity", "unit_price",
                    (F.col("quantity") * F.col("unit_price")).alias("total_amount"), "missed_snapshot_no"))
