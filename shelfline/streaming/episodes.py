"""Low-stock episodes that follow the stream of stock readings.

A micro-batch names the pairs of store and product with new readings. Their
episodes are rebuilt from all readings of these pairs, so a late reading splits,
joins or ends earlier episodes; the others are carried over. A batch that is
repeated after a stop finds its version written and changes nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from shelfline.operators.episodes import EPISODE_SCHEMA, PAIR, low_stock_episodes
from shelfline.sinks.versions import committed_version, read_latest, versions, write_version
from shelfline.streaming.sinks import checkpoint_for, table_stream


def follow_low_stock(spark: SparkSession, readings_path: str, schema, episodes_path: str) -> DataFrame:
    """Bring the episodes up to date with the readings table and return them."""
    def update(batch: DataFrame, number: int) -> None:
        touched = batch.select(*PAIR).distinct()

        def match(rows: DataFrame, how: str) -> DataFrame:
            same = reduce(lambda a, b: a & b, (rows[name].eqNullSafe(touched[name]) for name in PAIR))
            return rows.join(touched, same, how)

        episodes = low_stock_episodes(match(spark.read.schema(schema).parquet(readings_path), "left_semi"))
        if earlier := [version for version in versions(spark, episodes_path) if version < number]:
            before = spark.read.schema(EPISODE_SCHEMA).parquet(committed_version(spark, episodes_path, earlier[-1]))
            episodes = match(before, "left_anti").unionByName(episodes)
        write_version(episodes, episodes_path, number)

    query = (table_stream(spark, readings_path, schema).writeStream.foreachBatch(update)
             .option("checkpointLocation", checkpoint_for(episodes_path)).trigger(availableNow=True).start())
    query.awaitTermination()
    return read_latest(spark, episodes_path, EPISODE_SCHEMA)
