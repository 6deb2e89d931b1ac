"""Readers of landed files: CSV folders, document exports and topic streams.

Streaming reads need a declared schema up front; the checkpoint of the query
that consumes them remembers which files (or offsets) were already read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfline.schemas import MESSAGE_ENVELOPE

#: Column that keeps the raw text of a CSV line whose fields do not fit.
RESCUE_COLUMN = "_rescued_data"

#: Reader options for header CSV files as they are landed.
CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "mode": "PERMISSIVE",
}


#: Files are stamped with their arrival time, and late files arrive weeks after
#: their business day, so the stream must not skip files by age.
CSV_MAX_FILE_AGE = "36500d"


def lineage_columns(at: Column | None = None) -> list[Column]:
    """Load time, full file path, file name and arrival (modification) time."""
    return [(at if at is not None else F.current_timestamp()).alias("_ingested_at"),
            F.col("_metadata.file_path").alias("_source_file"),
            F.col("_metadata.file_name").alias("_source_file_name"),
            F.col("_metadata.file_modification_time").alias("_file_arrived_at")]


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             infer: bool = True) -> DataFrame:
    """Batch read of header CSV; types inferred when no schema is given."""
    reader = spark.read.options(**CSV_READ_OPTIONS)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", str(infer).lower())
    return reader.csv(path)


def read_csv_rescued(spark: SparkSession, path: str, schema: T.StructType,
                     streaming: bool = False) -> DataFrame:
    """Header CSV against a strict schema, keeping lines that do not fit.

    Fields are trimmed before they are typed, so ``' 2'`` fits an integer
    while ``'2.0'`` and ``'two'`` do not. A line with a field that does not
    fit keeps its raw text in ``_rescued_data``; no line is dropped.
    """
    with_rescue = T.StructType(list(schema.fields) + [T.StructField(RESCUE_COLUMN, T.StringType())])
    source = spark.readStream if streaming else spark.read
    return (source.schema(with_rescue).options(**CSV_READ_OPTIONS)
            .option("ignoreLeadingWhiteSpace", "true")
            .option("ignoreTrailingWhiteSpace", "true")
            .option("columnNameOfCorruptRecord", RESCUE_COLUMN)
            .csv(path))


def csv_stream(spark: SparkSession, folder: str, schema: T.StructType,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """New header CSV files of ``folder`` as a stream, stamped with lineage.

    A line with a field that does not fit keeps its text in ``_rescued_data``.
    """
    with_rescue = T.StructType([*schema.fields, T.StructField(RESCUE_COLUMN, T.StringType())])
    reader = (spark.readStream.schema(with_rescue).options(**CSV_READ_OPTIONS)
              .option("columnNameOfCorruptRecord", RESCUE_COLUMN)
              .option("maxFileAge", CSV_MAX_FILE_AGE))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    df = reader.csv(folder)
    return df.select(*[F.col(f.name) for f in with_rescue.fields], *lineage_columns())


def message_stream(spark: SparkSession, source: str | None = None,
                   options: dict[str, str] | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """A topic as a stream of broker envelopes, from the earliest offset.

    With ``options`` the topic is read from a broker (``kafka`` format, whose
    connector must be on the class path); otherwise ``source`` is a folder of
    Parquet files holding envelopes, as a topic export lands them.
    """
    if options is not None:
        opts = {"startingOffsets": "earliest", **options}
        return spark.readStream.format("kafka").options(**opts).load().select(
            *[F.col(f.name) for f in MESSAGE_ENVELOPE.fields])
    reader = spark.readStream.schema(MESSAGE_ENVELOPE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def _document_column(field: T.StructField, keys: tuple[str, ...]) -> Column:
    c = F.col(f"`{field.name}`")
    if field.name in keys:
        return c.try_cast("decimal(38,0)").try_cast("bigint").alias(field.name)
    if isinstance(field.dataType, T.NumericType):
        d = c.cast("double")
        return F.when(F.isnan(d), F.lit(None).cast("double")).otherwise(d).alias(field.name)
    if isinstance(field.dataType, (T.StructType, T.ArrayType, T.MapType)):
        return F.to_json(c).alias(field.name)
    if isinstance(field.dataType, (T.StringType, T.BooleanType)):
        return c
    return c.cast("string").alias(field.name)


def read_documents(spark: SparkSession, path: str, keys: tuple[str, ...] = (),
                   schema: T.StructType | None = None) -> DataFrame:
    """One export of a document collection (JSON lines) as flat rows.

    Numbers become doubles (key columns bigint), NaN becomes NULL, nested
    values become JSON text and other values text. Schema inference, when
    no schema is given, is a distributed pass over the export.
    """
    reader = spark.read.option("allowNonNumericNumbers", "true")
    if schema is not None:
        reader = reader.schema(schema)
    docs = reader.json(path)
    return docs.select(*[_document_column(f, keys) for f in docs.schema.fields
                         if f.name != "_corrupt_record"])
