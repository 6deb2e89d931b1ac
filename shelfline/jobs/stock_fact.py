"""The inventory facts, kept up to date with new stock readings.

A run reads only the readings that came since the last one and adds them to the
stored totals, one row per store and product. A batch that is repeated after a stop
finds its version written and changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfline.operators.stock import TOTALS_SCHEMA, merged_totals, stock_totals
from shelfline.sinks.versions import read_latest, read_version_before, write_version
from shelfline.streaming.sinks import checkpoint_for, table_stream


def update_stock_totals(spark: SparkSession, readings_path: str, schema, totals_path: str) -> DataFrame:
    """Add the new rows of the readings table to the totals and return them."""
    def add(batch: DataFrame, number: int) -> None:
        earlier = read_version_before(spark, totals_path, number, TOTALS_SCHEMA)
        write_version(merged_totals(earlier.unionByName(stock_totals(batch))), totals_path, number)

    query = (table_stream(spark, readings_path, schema).writeStream.foreachBatch(add)
             .option("checkpointLocation", checkpoint_for(totals_path)).trigger(availableNow=True).start())
    query.awaitTermination()
    return read_latest(spark, totals_path, TOTALS_SCHEMA)
