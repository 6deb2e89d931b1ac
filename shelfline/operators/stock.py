"""Stock totals per store and product that new readings can be added to.

Both inventory facts follow from these totals, so neither needs the readings again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAIR = ("store_id", "product_id")
TOTALS_SCHEMA = ("store_id string, product_id string, readings bigint, summed_stock bigint, highest_level int, "
                 "latest struct<last_updated:timestamp,event_id:string,offset:bigint,partition:int,stock_on_hand:int,reorder_level:int>")


def stock_totals(readings: DataFrame) -> DataFrame:
    """Number, sum and latest of the readings of each pair.

    Latest is the greatest ``last_updated``, then ``event_id``, ``offset`` and
    ``partition``, with nulls lowest. Null ids form pairs of their own.
    """
    latest = F.struct("last_updated", "event_id", "offset", "partition", "stock_on_hand", "reorder_level")
    return readings.groupBy(*PAIR).agg(F.count("*").alias("readings"), F.sum("stock_on_hand").alias("summed_stock"),
                                       F.max("reorder_level").alias("highest_level"), F.max(latest).alias("latest"))


def merged_totals(totals: DataFrame) -> DataFrame:
    """One row per pair from totals over separate sets of readings."""
    return totals.groupBy(*PAIR).agg(F.sum("readings").alias("readings"), F.sum("summed_stock").alias("summed_stock"),
                                     F.max("highest_level").alias("highest_level"), F.max("latest").alias("latest"))


def summed_fact(totals: DataFrame) -> DataFrame:
    """The inventory fact with the sum of all readings, as ``gold.fact_inventory`` computes it."""
    return totals.select(*PAIR, F.col("summed_stock").alias("current_stock"), F.col("highest_level").alias("reorder_threshold"),
                         (F.col("summed_stock") <= F.col("highest_level")).alias("is_low_stock"))


def latest_fact(totals: DataFrame) -> DataFrame:
    """The inventory fact with the latest reading, as ``gold.fact_inventory_latest`` computes it."""
    return totals.select(*PAIR, F.col("latest.stock_on_hand").cast("bigint").alias("current_stock"),
                         F.col("latest.reorder_level").alias("reorder_threshold"),
                         (F.col("latest.stock_on_hand") <= F.col("latest.reorder_level")).alias("is_low_stock"))


def moved_stock(before: DataFrame, after: DataFrame) -> DataFrame:
    """The pairs that got readings between two states of the totals, with their stock in both."""
    def state(totals: DataFrame, name: str) -> DataFrame:
        return totals.select(*(F.col(key).alias(f"{key}_{name}") for key in PAIR), F.col("readings").alias(f"readings_{name}"),
                             F.col("latest.stock_on_hand").cast("bigint").alias(f"stock_{name}"),
                             (F.col("latest.stock_on_hand") <= F.col("latest.reorder_level")).alias(f"low_{name}"),
                             F.col("summed_stock").alias(f"summed_stock_{name}"))

    same = [F.col(f"{key}_after").eqNullSafe(F.col(f"{key}_before")) for key in PAIR]
    added = F.col("readings_after") - F.coalesce("readings_before", F.lit(0))
    return (state(after, "after").join(state(before, "before"), same, "left").where(added > 0)
            .select(*(F.col(f"{key}_after").alias(key) for key in PAIR), added.alias("readings_added"),
                    "stock_before", "stock_after", "low_before", "low_after", "summed_stock_after"))
