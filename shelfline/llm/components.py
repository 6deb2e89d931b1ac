"""Connected components of a graph held in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.session import work_path


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``.

    The component is its smallest node. Each round a node takes the smallest
    label among its neighbours and itself, then that label's own label, so the
    rounds grow with the logarithm of the longest chain. Labels are written to
    the shared work folder after every round, which cuts the lineage.
    """
    spark = links.sparkSession
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    edges = _written(both.where("a != b").distinct(), "links")
    labels = _written(edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near"))
                      .select("node", F.least("node", "near").alias("component"), F.lit(True).alias("moved")), "labels")
    while labels.where("moved").limit(1).count():
        near = (edges.join(labels.select(F.col("node").alias("b"), "component"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near")))
        hooked = labels.join(near, "node").select(
            "node", F.col("component").alias("old"), F.least("component", "near").alias("target"))
        hops = labels.select(F.col("node").alias("target"), F.col("component").alias("hop"))
        labels = _written(hooked.join(hops, "target").select(
            "node", F.least("target", "hop").alias("component"),
            (F.least("target", "hop") != F.col("old")).alias("moved")), "labels")
    return labels.select("node", "component")


def _written(df: DataFrame, name: str) -> DataFrame:
    spark, path = df.sparkSession, work_path(df.sparkSession, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
