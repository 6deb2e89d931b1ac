"""Spells of low stock per store and product.

The readings of a pair are first cut into runs within each day, then the runs of
the days are joined. A pair with very many readings is thus spread over its days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PAIR = ("store_id", "product_id")
EPISODE_SCHEMA = ("store_id string, product_id string, episode_no bigint, started_at timestamp, ended_at timestamp, "
                  "is_open boolean, readings bigint, lowest_stock int")


def is_low(restock_flag: str = "restock_flag", stock: str = "stock_on_hand", level: str = "reorder_level") -> Column:
    """Flagged for restock, or at or below the reorder level; unknown levels are not low."""
    return F.coalesce(F.col(restock_flag), F.lit(False)) | F.coalesce(F.col(stock) <= F.col(level), F.lit(False))


def _numbered_runs(rows: DataFrame, *keys: str) -> DataFrame:
    """``rows`` with a number per unbroken run of equal ``low``, in order of ``at``."""
    ordered = Window.partitionBy(*keys).orderBy("at")
    begins = ~F.lag("low").over(ordered).eqNullSafe(F.col("low"))
    return rows.withColumn("begins", begins.cast("int")).withColumn("run", F.sum("begins").over(ordered))


def low_stock_episodes(readings: DataFrame) -> DataFrame:
    """One row per unbroken run of low readings, numbered from 1 within its pair.

    Readings follow each other by ``last_updated``, ``event_id``, ``offset`` and
    ``partition``, nulls first. An episode ends with the first reading that is not
    low; without one it is open.
    """
    rows = readings.select(*PAIR, F.to_date("last_updated").alias("day"), is_low().alias("low"), "stock_on_hand",
                           F.struct("last_updated", "event_id", "offset", "partition").alias("at"))
    daily = (_numbered_runs(rows, *PAIR, "day").groupBy(*PAIR, "day", "run", "low")
             .agg(F.min("at").alias("at"), F.count("*").alias("readings"), F.min("stock_on_hand").alias("lowest_stock"))
             .drop("run"))
    runs = (_numbered_runs(daily, *PAIR).groupBy(*PAIR, "run", "low")
            .agg(F.min("at").alias("at"), F.sum("readings").alias("readings"), F.min("lowest_stock").alias("lowest_stock")))
    ordered = Window.partitionBy(*PAIR).orderBy("run")
    return (runs.withColumn("next", F.lead("at").over(ordered)).where("low")
            .select(*PAIR, F.row_number().over(ordered).cast("long").alias("episode_no"), F.col("at.last_updated").alias("started_at"),
                    F.col("next.last_updated").alias("ended_at"), F.col("next").isNull().alias("is_open"), "readings", "lowest_stock"))
