"""From raw documents to packed training sequences.

Every stage takes ``(spark, docs, sf_dir)``, with ``docs`` the documents that
the stage before kept and ``sf_dir`` the folder of the other tables. Stages
keep the columns of documents; the last returns the packed pieces. A null text
counts as empty, and rows without an id are never taken for copies or leaks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm.decontamination import find_leaks
from shelfline.llm.packing import pack_documents
from shelfline.llm.personal_data import find_personal_data, redact, train_span_classifier
from shelfline.llm.quality_model import THRESHOLD, score_quality, train_quality_model
from shelfline.llm.queries import TOKENIZER, held_out, table
from shelfline.llm.simhash import near_duplicate_classes
from shelfline.llm.tokens import tokenizer_definition
from shelfline.session import work_path


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality model rejects."""
    model, given = train_quality_model(docs, table(spark, sf_dir, "labels").where(~held_out())), docs.columns
    docs = docs.withColumnRenamed("quality_score", "given_quality_score")
    return score_quality(docs, model, docs.columns).where(F.col("quality_score") >= THRESHOLD).drop("quality_score").toDF(*given)


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every near-duplicate class.

    Of rows that repeat both id and text one stays. An id whose rows hold several
    texts goes only if all of them are copies. Rows without an id all stay.
    """
    copies = (near_duplicate_classes(docs).groupBy("doc_id").agg(F.bool_and(F.col("doc_id") != F.col("component_id")).alias("copied"))
              .where("copied").select("doc_id"))
    rows = docs.join(copies, "doc_id", "left_anti")
    alone = F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id())
    return rows.withColumn("_row_without_id", alone).dropDuplicates(["doc_id", "text", "_row_without_id"]).drop("_row_without_id")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    leaks = find_leaks(docs, table(spark, sf_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti")


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    given, classifier = docs.columns, train_span_classifier(docs)
    found = find_personal_data(docs.withColumnRenamed("personal_data", "given_personal_data"), classifier)
    clean = found.withColumn("text", redact(F.col("text"), F.col("personal_data"))).drop("personal_data")
    counted = clean.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in given else clean
    return counted.toDF(*given)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into training sequences."""
    return pack_documents(docs, tokenizer_definition(TOKENIZER))


STAGES = [
    ("quality", keep_good_text),
    ("near_duplicates", keep_one_of_each_class),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each one's result written before the next."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = work_path(spark, f"corpus-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
