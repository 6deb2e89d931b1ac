"""Exactly-once appends to Parquet tables and incremental reads of them.

A table is a folder written by Spark's file sink: its ``_spark_metadata``
log lists the committed files, so a batch or streaming reader never sees a
half-written batch, and a query restarted from its checkpoint never appends
a batch twice. The checkpoint sits beside the table.
"""

from __future__ import annotations

import threading
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from shelfline.sinks.versions import write_version


@dataclass
class StreamRun:
    """What one run of a stream did."""

    rows: int = 0
    batches: int = 0
    observed: dict = field(default_factory=dict)


class StreamTotals(StreamingQueryListener):
    """Adds up rows, batches with rows and observed metrics per run, as batches finish.

    Register it with ``spark.streams.addListener`` before the query starts. It keeps
    one ``StreamRun`` per run id, however long the stream runs.
    """

    #: Seconds to wait for the last figures of a query that has ended.
    PATIENCE = 300

    def __init__(self) -> None:
        self.runs: dict[str, StreamRun] = {}
        self._ended: dict[str, threading.Event] = {}

    def onQueryStarted(self, event) -> None:
        self.runs.setdefault(str(event.runId), StreamRun())

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        run = self.runs.setdefault(str(progress.runId), StreamRun())
        run.rows += int(progress.numInputRows or 0)
        run.batches += bool(progress.numInputRows)
        for name, row in (progress.observedMetrics or {}).items():
            sums = run.observed.setdefault(name, {})
            for key, value in row.asDict().items():
                sums[key] = sums.get(key, 0) + (value or 0)

    def onQueryIdle(self, event) -> None:
        """An idle stream adds nothing."""

    def onQueryTerminated(self, event) -> None:
        self._ended.setdefault(str(event.runId), threading.Event()).set()

    def of(self, query: StreamingQuery) -> StreamRun:
        """The complete totals of a query that has ended."""
        run_id = str(query.runId)
        if not self._ended.setdefault(run_id, threading.Event()).wait(self.PATIENCE):
            raise RuntimeError(f"the figures of stream run {run_id} did not arrive")
        return self.runs.get(run_id, StreamRun())


def checkpoint_for(table_path: str) -> str:
    """The checkpoint folder kept beside a table."""
    return table_path.rstrip("/") + "_checkpoint"


def start_append(df: DataFrame, table_path: str, checkpoint: str | None = None,
                 available_now: bool = True, processing_time: str | None = None,
                 query_name: str | None = None) -> StreamingQuery:
    """Start appending stream ``df`` to the Parquet table at ``table_path``.

    ``available_now`` drains what is there and stops; otherwise the query
    keeps running on a processing-time trigger.
    """
    writer = (df.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint or checkpoint_for(table_path)))
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=processing_time or "10 seconds")
    return writer.start(table_path)


def append_stream(df: DataFrame, table_path: str, checkpoint: str | None = None,
                  query_name: str | None = None) -> StreamRun:
    """Drain stream ``df`` into the table and stop; a rerun adds nothing new."""
    return _drained(df.sparkSession, [lambda: start_append(df, table_path, checkpoint, query_name=query_name)])[0]


def append_streams(streams: dict[str, tuple[DataFrame, str]]) -> dict[str, StreamRun]:
    """Drain independent streams at the same time, each ``(stream, table path)`` under its name.

    Together they keep the cores busy while each of them plans and commits. If
    one fails, the others are stopped; a rerun resumes all from their checkpoints.
    """
    session = next(iter(streams.values()))[0].sparkSession
    starts = [partial(start_append, df, table_path) for df, table_path in streams.values()]
    return dict(zip(streams, _drained(session, starts)))


def _drained(spark: SparkSession, starts: list[Callable[[], StreamingQuery]]) -> list[StreamRun]:
    totals, queries = StreamTotals(), []
    spark.streams.addListener(totals)
    try:
        for start in starts:
            queries.append(start())
        for query in queries:
            query.awaitTermination()
            if query.exception() is not None:
                raise query.exception()
        return [totals.of(query) for query in queries]
    finally:
        for query in queries:
            query.stop()
        spark.streams.removeListener(totals)


def read_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The whole table, as committed."""
    return spark.read.parquet(table_path)


def table_stream(spark: SparkSession, table_path: str, schema=None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows appended to a table after the reading query's checkpoint position.

    Without ``schema`` the table's own schema is read from its files.
    """
    schema = schema if schema is not None else spark.read.parquet(table_path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(table_path)


def read_new_rows(spark: SparkSession, table_path: str, checkpoint: str,
                  output_path: str) -> DataFrame:
    """Rows appended to ``table_path`` since the previous incremental read.

    The read position lives in ``checkpoint``. Each micro-batch of this read
    is written once to ``output_path/version=<batch id>``; a replayed batch
    finds its folder committed and writes nothing. The rows of the batches
    that this read went through are returned.
    """
    stream = table_stream(spark, table_path)
    written: list[str] = []

    def save(batch: DataFrame, batch_id: int) -> None:
        written.append(write_version(batch, output_path, batch_id))

    query = (stream.writeStream.foreachBatch(save).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    if not written:
        return spark.createDataFrame([], stream.schema)
    return spark.read.schema(stream.schema).parquet(*written)
