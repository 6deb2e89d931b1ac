"""The quarantine: every record that a refresh rejected, kept until it can be repaired.

Each source is followed by a stream of its own. The rejects of a micro-batch are
one version of the source's table, so a batch that is repeated after a stop adds
nothing. Products are judged by their newest export alone.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.operators.rejects import REJECT_SCHEMA
from shelfline.sinks.versions import read_latest, read_versions, write_version
from shelfline.streaming.sinks import checkpoint_for

STREAMED = ("transactions", "stores", "orders", "inventory")
PRODUCTS = "products"
QUARANTINE_SCHEMA = f"source string, {REJECT_SCHEMA}"


def quarantine_stream(stream: DataFrame, rejects: Callable[[DataFrame], DataFrame], quarantine: str, source: str) -> None:
    """Add the rejects among the new rows of ``stream`` to the quarantine."""
    path = f"{quarantine}/{source}"
    query = (stream.writeStream.foreachBatch(lambda batch, number: write_version(rejects(batch), path, number) and None)
             .option("checkpointLocation", checkpoint_for(path)).trigger(availableNow=True).start())
    query.awaitTermination()


def quarantine_products(rejects: DataFrame, quarantine: str, export: int) -> None:
    """Replace the rejected products by those of export number ``export``."""
    write_version(rejects, f"{quarantine}/{PRODUCTS}", export)


def read_quarantine(spark: SparkSession, quarantine: str, recovered: DataFrame | None = None) -> DataFrame:
    """``(source, record_id, reason, raw_record)`` of all rejected records.

    Orders among ``recovered(partition, offset)`` have reached the silver table
    since and are left out.
    """
    parts = {source: read_versions(spark, f"{quarantine}/{source}", REJECT_SCHEMA) for source in STREAMED}
    parts[PRODUCTS] = read_latest(spark, f"{quarantine}/{PRODUCTS}", REJECT_SCHEMA)
    if recovered is not None:
        found = recovered.select(F.concat_ws(":", "partition", "offset").alias("record_id")).distinct()
        parts["orders"] = parts["orders"].join(found, "record_id", "left_anti")
    rows = spark.createDataFrame([], QUARANTINE_SCHEMA)
    for source, part in parts.items():
        rows = rows.unionByName(part.withColumn("source", F.lit(source)))
    return rows
