"""Document snapshot loads: one whole export replaces a bronze table.

The export is read on the executors (JSON lines), never fetched through the
driver. An empty export is skipped so that a failed export never empties
the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfline.sinks.versions import committed_version, write_version
from shelfline.sources.files import read_documents

#: Source system stamped on document rows.
DOCUMENT_SOURCE = "mongodb"


def bronze_documents(spark: SparkSession, export_path: str, key: str,
                     schema: T.StructType | None = None) -> DataFrame:
    """An export as bronze rows: flattened documents plus source system and load time.

    With ``schema`` every declared field is present even when no document of
    the export holds it; without it the schema is inferred from the export.
    """
    docs = read_documents(spark, export_path, keys=(key,), schema=schema)
    return (docs.withColumn("_source_system", F.lit(DOCUMENT_SOURCE))
            .withColumn("_ingested_at", F.current_timestamp()))


def load_snapshot(spark: SparkSession, export_path: str, table_path: str, key: str,
                  snapshot_no: int, collection: str,
                  schema: T.StructType | None = None) -> DataFrame:
    """Replace the bronze table with one export, unless the export is empty.

    The export becomes version ``snapshot_no`` of the table (the newest
    version is the table's content); loading the same export again changes
    nothing. Returns one row: ``collection, snapshot_no, documents,
    null_keys`` (zero documents when the export was empty and the table was
    left alone).
    """
    documents = null_keys = 0
    if folder := committed_version(spark, table_path, snapshot_no):
        stats = spark.read.parquet(folder).agg(
            F.count(F.lit(1)).alias("documents"),
            F.count_if(F.col(key).isNull()).alias("null_keys")).first()
        documents, null_keys = int(stats["documents"]), int(stats["null_keys"])
    else:
        rows = bronze_documents(spark, export_path, key, schema)
        if not rows.isEmpty():
            obs = Observation()
            write_version(rows.observe(obs, F.count(F.lit(1)).alias("documents"),
                                       F.count_if(F.col(key).isNull()).alias("null_keys")),
                          table_path, snapshot_no)
            documents, null_keys = int(obs.get["documents"]), int(obs.get["null_keys"])
    return spark.createDataFrame(
        [(collection, int(snapshot_no), documents, null_keys)],
        "collection string, snapshot_no int, documents bigint, null_keys bigint")


