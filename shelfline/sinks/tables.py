"""Table writers.

Tables are Parquet folders registered in the session catalog as external
tables, so that their location is shared storage chosen by the caller and
not a machine-local warehouse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.schemas import AUDIT_LOG, AUDIT_PARTITIONS, AUDIT_REQUIRED
from shelfline.sinks.versions import write_version
from shelfline.sources.paths import path_exists


def quoted(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def write_table(df: DataFrame, name: str, path: str, comment: str | None = None,
                properties: dict[str, str] | None = None) -> DataFrame:
    """Replace table ``name`` (stored under ``path``) whole with ``df``.

    Each replacement is a new committed version folder and the catalog entry
    is pointed at it, so writing twice leaves one copy visible and nothing
    is deleted. The table carries ``comment`` and ``properties``.
    """
    spark = df.sparkSession
    folder = write_version(df, path)
    if spark.catalog.tableExists(name) and spark.table(name).schema != spark.read.parquet(folder).schema:
        _forget_external_table(spark, name)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} USING parquet LOCATION {quoted(folder)}")
    spark.sql(f"ALTER TABLE {name} SET LOCATION {quoted(folder)}")
    props = dict(properties or {})
    if comment is not None:
        spark.sql(f"COMMENT ON TABLE {name} IS {quoted(comment)}")
    if props:
        assigns = ", ".join(f"{quoted(k)} = {quoted(v)}" for k, v in props.items())
        spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ({assigns})")
    spark.sql(f"REFRESH TABLE {name}")
    return spark.table(name)


def _forget_external_table(spark: SparkSession, name: str) -> None:
    """Drop the catalog entry of a table whose columns change; its files stay."""
    if spark.catalog.getTable(name).tableType != "EXTERNAL":
        raise ValueError(f"{name} keeps its own files and cannot take other columns")
    spark.sql(f"DROP TABLE {name}")


def table_properties(spark: SparkSession, name: str) -> dict[str, str]:
    """A table's properties, with its comment under ``comment``."""
    rows = spark.sql(f"SHOW TBLPROPERTIES {name}").collect()
    props = {r["key"]: r["value"] for r in rows}
    description = spark.catalog.getTable(name).description
    if description is not None:
        props["comment"] = description
    return props


def ensure_audit_table(spark: SparkSession, name: str, path: str) -> None:
    """Create the audit table, partitioned by environment and status, if missing.

    Rows that are in its folder already, from a session with another catalog,
    become part of it.
    """
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in AUDIT_LOG.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet "
              f"PARTITIONED BY ({', '.join(AUDIT_PARTITIONS)}) LOCATION {quoted(path)}")
    if path_exists(spark, path):
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")


def append_audit(df: DataFrame, name: str) -> None:
    """Append audit rows; a NULL in a required column fails the whole append.

    The check runs inside the write itself, so a failing batch aborts the
    write job and the commit protocol leaves no file behind.
    """
    required_ok = F.lit(True)
    for c in AUDIT_REQUIRED:
        required_ok = required_ok & F.col(c).isNotNull()
    guarded = df.withColumn(
        "timestamp", F.when(required_ok, F.col("timestamp").cast("timestamp")).otherwise(
            F.raise_error(F.lit("audit append rejected: a required column is NULL"))))
    data_cols = [f.name for f in AUDIT_LOG.fields if f.name not in AUDIT_PARTITIONS]
    ordered = guarded.select(*[F.col(c).cast(AUDIT_LOG[c].dataType).alias(c)
                               for c in data_cols + list(AUDIT_PARTITIONS)])
    ordered.write.insertInto(name)
    df.sparkSession.sql(f"REFRESH TABLE {name}")


def read_audit(spark: SparkSession, name: str) -> DataFrame:
    """The audit table with its columns in declared order (partition columns
    are stored last)."""
    return spark.table(name).select(*[f.name for f in AUDIT_LOG.fields])
