"""Landing streams: CSV folders and message topics into bronze tables.

Each source is one streaming query with its own checkpoint, so a restart
resumes where it stopped and no file or message is loaded twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfline.functions.messages import parse_json_object
from shelfline.schemas import (
    CALENDAR_CSV, INVENTORY_PAYLOAD, MESSAGE_ENVELOPE, ORDER_PAYLOAD, POS_CSV, REGIONS_CSV,
    RETURNS_CSV, STORES_CSV)
from shelfline.sinks.versions import write_version
from shelfline.sources.paths import path_exists
from shelfline.sources.files import RESCUE_COLUMN, csv_stream, lineage_columns, message_stream, read_csv_rescued
from shelfline.streaming.sinks import StreamRun, append_stream, append_streams

#: Bronze table of each CSV source.
CSV_BRONZE_TABLES = {
    "transactions": "bronze_transactions",
    "stores": "bronze_stores",
    "regions": "bronze_regions",
    "calendar": "bronze_calendar",
    "returns": "bronze_returns",
}

#: Declared schema of each CSV source.
CSV_SCHEMAS = {
    "transactions": POS_CSV,
    "stores": STORES_CSV,
    "regions": REGIONS_CSV,
    "calendar": CALENDAR_CSV,
    "returns": RETURNS_CSV,
}

#: Lineage columns added to every file-based bronze row.
FILE_LINEAGE = T.StructType([
    T.StructField("_ingested_at", T.TimestampType()),
    T.StructField("_source_file", T.StringType()),
    T.StructField("_source_file_name", T.StringType()),
    T.StructField("_file_arrived_at", T.TimestampType()),
])

#: Schema of a bronze topic table: the envelope and its load time.
BRONZE_MESSAGES = T.StructType(list(MESSAGE_ENVELOPE.fields)
                               + [T.StructField("_ingested_at", T.TimestampType())])


def bronze_csv_schema(source: str) -> T.StructType:
    """Schema of the bronze table of a CSV source: its columns, the text of malformed lines and lineage."""
    return T.StructType([*CSV_SCHEMAS[source].fields, T.StructField(RESCUE_COLUMN, T.StringType()), *FILE_LINEAGE.fields])


def read_bronze(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A bronze table read with its declared schema; empty until it has had input."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


#: Payload fields that are ids and land as numbers in the typed tables.
TYPED_ID_FIELDS = ("product_id", "customer_id", "store_id")


def ingest_csv_folder(spark: SparkSession, folder: str, schema: T.StructType,
                      table_path: str, checkpoint: str | None = None,
                      max_files_per_trigger: int | None = None) -> StreamRun:
    """Append the new CSV files of ``folder`` to a bronze table, with lineage."""
    stream = csv_stream(spark, folder, schema, max_files_per_trigger)
    return append_stream(stream, table_path, checkpoint)


def bronze_messages(messages: DataFrame) -> DataFrame:
    """The raw envelope stamped with its load time."""
    return messages.withColumn("_ingested_at", F.current_timestamp())


def ingest_topic(spark: SparkSession, table_path: str, source: str | None = None,
                 options: dict[str, str] | None = None,
                 checkpoint: str | None = None) -> StreamRun:
    """Append every new message of a topic, envelope unchanged, to a bronze table."""
    return append_stream(bronze_messages(message_stream(spark, source, options)),
                         table_path, checkpoint)


def typed_rows(messages: DataFrame, payload: T.StructType) -> DataFrame:
    """Flat typed rows of the messages whose value is a JSON object.

    Ids travel as text and land as bigint (NULL when not an integer).
    """
    parsed = parse_json_object(messages, "value", payload, "m", keep=("partition", "offset"))
    cols = [F.col(f"m.{f.name}").try_cast("bigint").alias(f.name) if f.name in TYPED_ID_FIELDS
            else F.col(f"m.{f.name}") for f in payload.fields]
    return parsed.where("m_ok").select(*cols, "partition", "offset")


def ingest_typed(spark: SparkSession, kind: str, table_path: str, source: str | None = None,
                 options: dict[str, str] | None = None,
                 checkpoint: str | None = None) -> StreamRun:
    """Parse one topic (``orders`` or ``inventory``) on arrival into a typed table."""
    payload = {"orders": ORDER_PAYLOAD, "inventory": INVENTORY_PAYLOAD}[kind]
    rows = typed_rows(message_stream(spark, source, options), payload)
    return append_stream(rows, table_path, checkpoint, query_name=f"typed_{kind}")


def load_csv_sources(spark: SparkSession, sources: dict[str, tuple[str, T.StructType]],
                     bronze_root: str) -> DataFrame:
    """Drain the new files of each CSV source into its bronze table.

    ``sources`` maps a source name to its landing folder and schema. Returns
    one row per source: the files and rows this run loaded (counted from the
    rows it appended, repeated lines included).
    """
    tables = {name: f"{bronze_root.rstrip('/')}/{CSV_BRONZE_TABLES[name]}" for name in sources}
    started = spark.range(1).select(F.current_timestamp()).first()[0]
    append_streams({name: (csv_stream(spark, folder, schema), tables[name]) for name, (folder, schema) in sources.items()})
    parts = []
    for name, table in tables.items():
        loaded = spark.read.parquet(table).where(F.col("_ingested_at") >= F.lit(started))
        parts.append(loaded.agg(F.lit(name).alias("source"),
                                F.count_distinct("_source_file").alias("files_loaded"),
                                F.count(F.lit(1)).alias("rows_loaded")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def land_with_rescue(spark: SparkSession, folder: str, schema: T.StructType,
                     table_path: str) -> DataFrame:
    """Land every line of a CSV folder against a strict schema, with lineage.

    Lines whose fields do not fit keep their raw text in ``_rescued_data``;
    no line is dropped. Returns the landed table.
    """
    lines = read_csv_rescued(spark, folder, schema)
    return spark.read.parquet(write_version(lines.select("*", *lineage_columns()), table_path))
