"""Daily sales summaries, kept up to date with new sales.

Every micro-batch adds the summaries of its own sales as one version, so a late sale
adds to its day alone, and a batch repeated after a stop adds nothing. Readers
merge what the versions hold of a day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfline.operators.reach import SUMMARY_SCHEMA, daily_summaries
from shelfline.sinks.versions import read_versions, write_version
from shelfline.streaming.sinks import checkpoint_for


def summarize_sales(sales: DataFrame, summaries_path: str) -> DataFrame:
    """Add the new rows of the stream ``sales`` to the summaries and return these."""
    def add(batch: DataFrame, number: int) -> None:
        write_version(daily_summaries(batch), summaries_path, number)

    query = (sales.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint_for(summaries_path))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return read_versions(sales.sparkSession, summaries_path, SUMMARY_SCHEMA)
