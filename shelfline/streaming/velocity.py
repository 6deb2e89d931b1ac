"""Orders and units per minute, followed live.

A minute becomes final once the newest broker time has passed its end by the allowed
lateness. Only the orders of minutes that are not final are remembered, to recognise
repeats, so the state does not grow with the age of the stream. A batch writes the
late messages, then the minutes that became final, and last the open orders. Readers
go by the last of these, and a batch repeated after a stop changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.operators import silver
from shelfline.sinks.versions import committed_version, read_version_before, versions, write_version
from shelfline.streaming.sinks import checkpoint_for

LATENESS = dt.timedelta(hours=24)
MESSAGE_SCHEMA = "order_id string, order_date timestamp, quantity int, timestamp timestamp, partition int, offset bigint"
OPEN_SCHEMA = ("order_id string, order_date timestamp, own string, "
               "first struct<timestamp:timestamp,partition:int,offset:bigint,quantity:int>, messages bigint")
MINUTE_SCHEMA = "streaming_minute timestamp, orders_per_minute bigint, units_per_minute bigint, messages bigint"
NEWEST_SCHEMA = "newest timestamp"


def _orders(messages: DataFrame) -> DataFrame:
    """One row per message, which is its own order if it has no order id."""
    own = F.when(F.col("order_id").isNull(), F.concat_ws(":", "partition", "offset"))
    return messages.select("order_id", "order_date", own.alias("own"), F.struct("timestamp", "partition", "offset", "quantity").alias("first"),
                           F.lit(1).cast("bigint").alias("messages"))


def _minutes(orders: DataFrame) -> DataFrame:
    return orders.groupBy(F.date_trunc("minute", "order_date").alias("streaming_minute")).agg(
        F.count("*").alias("orders_per_minute"), F.sum("first.quantity").alias("units_per_minute"), F.sum("messages").alias("messages"))


def follow_velocity(messages: DataFrame, products: DataFrame, path: str, lateness: dt.timedelta = LATENESS,
                    available_now: bool = True):
    """Start following the stream of order ``messages``; returns the running query.

    Counted are the messages that give a clean order. One is late if it reached the
    broker more than ``lateness`` after its order date, or, out of order, after its minute
    became final. Orders are equal in id and date; the first message counts.
    With ``available_now`` the query stops after what is there.
    """
    spark, allowed = messages.sparkSession, F.lit(lateness)
    catalog = products.dropDuplicates(["product_id"])

    def is_final(newest: dt.datetime | None):
        minute_end = F.date_trunc("minute", "order_date") + F.lit(dt.timedelta(minutes=1))
        return F.coalesce(minute_end + allowed <= F.lit(newest).cast("timestamp"), F.lit(False))

    def update(batch: DataFrame, number: int) -> None:
        before = read_version_before(spark, f"{path}/newest", number, NEWEST_SCHEMA)
        write_version(before.unionByName(batch.select(F.col("timestamp").alias("newest"))).agg(F.max("newest").alias("newest")),
                      f"{path}/newest", number)
        known, = before.agg(F.max("newest")).first()
        newest, = spark.read.schema(NEWEST_SCHEMA).parquet(committed_version(spark, f"{path}/newest", number)).first()
        clean = silver.silver_orders(batch, catalog, F.col("timestamp"), keep=("timestamp", "partition", "offset")).select(
            "order_id", "order_date", "quantity", "timestamp", "partition", "offset").persist()
        late = (F.col("timestamp") > F.col("order_date") + allowed) | is_final(known)
        write_version(clean.where(late), f"{path}/late", number)
        orders = (read_version_before(spark, f"{path}/open", number, OPEN_SCHEMA).unionByName(_orders(clean.where(~late)))
                  .groupBy("order_id", "order_date", "own").agg(F.min("first").alias("first"), F.sum("messages").alias("messages")))
        write_version(_minutes(orders.where(is_final(newest))), f"{path}/minutes", number)
        write_version(orders.where(~is_final(newest)), f"{path}/open", number)
        clean.unpersist()

    writer = messages.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint_for(path))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()


def _committed(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Final minutes, open minutes and late messages as of the last finished batch."""
    done = versions(spark, f"{path}/open")

    def read(name: str, schema: str, numbers: list[int]) -> DataFrame:
        folders = [committed_version(spark, f"{path}/{name}", number) for number in numbers]
        return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)

    return read("minutes", MINUTE_SCHEMA, done), _minutes(read("open", OPEN_SCHEMA, done[-1:])), read("late", MESSAGE_SCHEMA, done)


def read_velocity(spark: SparkSession, path: str) -> DataFrame:
    """Orders and units of every minute that has an order; a final row never changes."""
    final, still_open, _ = _committed(spark, path)
    return final.withColumn("is_final", F.lit(True)).unionByName(still_open.withColumn("is_final", F.lit(False))).drop("messages")


def late_messages(spark: SparkSession, path: str) -> DataFrame:
    """The messages that came too late to count."""
    return _committed(spark, path)[2]


def message_counts(spark: SparkSession, path: str) -> DataFrame:
    """How many clean order messages were read, were late and repeated an order, over all batches."""
    final, still_open, late = _committed(spark, path)
    counted = final.unionByName(still_open).select("messages", (F.col("messages") - F.col("orders_per_minute")).alias("repeated"),
                                                   F.lit(0).alias("late"))
    counted = counted.unionByName(late.select(F.lit(1).alias("messages"), F.lit(0).alias("repeated"), F.lit(1).alias("late")))
    return counted.agg(*(F.coalesce(F.sum(column), F.lit(0)).alias(name) for name, column in
                         (("read", "messages"), ("late", "late"), ("repeated", "repeated"))))
