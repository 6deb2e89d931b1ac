"""Plans built on the writers: CSV export with read-back, message encoding,
table replacement with comment and property, and an audited table write.
Their folders live under the session's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfline.plans import retail
from shelfline.session import work_path
from shelfline.sinks.audited import audited_write
from shelfline.sinks.files import export_csv, inventory_messages
from shelfline.sinks.tables import ensure_audit_table, read_audit, write_table
from shelfline.sources.raw import read_raw


def csv_export(spark: SparkSession, root: str) -> DataFrame:
    """All product documents exported as header CSV and read back."""
    return export_csv(read_raw(spark, root, "product_documents"), work_path(spark, "csv-export"))


def message_encode(spark: SparkSession, root: str) -> DataFrame:
    """Silver inventory readings encoded as inventory-topic messages."""
    return inventory_messages(retail.silver_inventory(spark, root))


def table_overwrite_sink(spark: SparkSession, root: str) -> DataFrame:
    """The calendar written twice as the gold calendar table; one copy remains."""
    calendar = retail.dim_calendar(spark, root)
    path = work_path(spark, "gold-dim-calendar")
    for _ in range(2):
        table = write_table(calendar, "gold_dim_calendar", path,
                            comment="Calendar dimension", properties={"quality": "gold"})
    return table


def step_audit_records(spark: SparkSession, root: str, user: str = "system") -> DataFrame:
    """Audit rows of one audited write of the silver products table."""
    audit_path = work_path(spark, "audit-log")
    audit_table = "audit_step_" + audit_path.rsplit("-", 1)[-1]
    ensure_audit_table(spark, audit_table, audit_path)
    target = work_path(spark, "silver-products")

    def write(df: DataFrame) -> None:
        df.write.mode("errorifexists").parquet(target)

    audited_write(retail.silver_products(spark, root), write, audit_table,
                  pipeline="medallion_run", step="write_products", environment="prod",
                  user=user)
    return read_audit(spark, audit_table).orderBy("timestamp")
