"""Store history maintained from the stream of store change lines.

For every micro-batch of new store lines, the keys it touches are rebuilt
from the whole retained change log (the bronze store table) and replace
those keys in a new version of the history. A late line is therefore put in
sequence, and replaying a micro-batch rewrites the same version with the
same content. Versions are folders ``version=<batch id>``; the current
history is the highest version, and earlier versions are never overwritten
while they may be read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.functions.columns import id_text
from shelfline.sinks.versions import committed_version, read_latest, versions, write_version
from shelfline.operators.history import (
    STORE_COLUMNS, STORE_KEY, STORE_TRACKED, scd2_from_changes)
from shelfline.streaming.landing import bronze_csv_schema
from shelfline.streaming.sinks import StreamRun, table_stream

#: Sequence and tie-break columns of the store change lines in bronze.
STORE_SEQUENCE = "_file_arrived_at"
STORE_TIE_BREAK = "line_no"


def history_versions(spark: SparkSession, root: str) -> list[int]:
    """Committed version numbers of a history folder."""
    return versions(spark, root)


def current_history(spark: SparkSession, root: str) -> DataFrame | None:
    """The newest committed version of a history, or None when there is none yet."""
    return read_latest(spark, root)


def update_store_history(spark: SparkSession, bronze_stores: str, history_root: str,
                         checkpoint: str) -> StreamRun:
    """Apply the store lines that arrived since the last run to the history."""
    root = history_root.rstrip("/")
    schema = bronze_csv_schema("stores")
    counted: dict[int, tuple[int, int]] = {}

    def apply(batch: DataFrame, batch_id: int) -> None:
        counted[batch_id] = batch.agg(F.count("*"), F.count_if(F.col(STORE_KEY).isNull())).first()
        if counted[batch_id][0] == counted[batch_id][1]:
            return
        touched = (batch.where(F.col(STORE_KEY).isNotNull())
                   .select(id_text(STORE_KEY).alias(STORE_KEY)).distinct())
        log = spark.read.schema(schema).parquet(bronze_stores)
        log = log.join(touched, id_text(log[STORE_KEY]) == touched[STORE_KEY], "left_semi")
        rebuilt = scd2_from_changes(log, STORE_KEY, STORE_SEQUENCE, STORE_TIE_BREAK,
                                    STORE_TRACKED, STORE_COLUMNS)
        previous = [v for v in history_versions(spark, root) if v < batch_id]
        if previous:
            kept = spark.read.parquet(committed_version(spark, root, previous[-1])).join(
                touched, STORE_KEY, "left_anti")
            rebuilt = kept.unionByName(rebuilt)
        write_version(rebuilt, root, batch_id)

    stream = table_stream(spark, bronze_stores, schema)
    query = (stream.writeStream.foreachBatch(apply)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    rows, null_keys = (sum(column) for column in zip((0, 0), *counted.values()))
    return StreamRun(rows, len(counted), {"store_null_keys": {"null_key_rows": null_keys}})
