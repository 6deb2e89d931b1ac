"""Whole-table runs of the text operators.

Every function takes the session and the folder of the input tables. Texts and
files stay with the operators; these results hold ids, counts and digests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm.decontamination import find_leaks
from shelfline.llm.filter_audit import audit_filters
from shelfline.llm.html_text import extract_articles
from shelfline.llm.licenses import scan_licenses
from shelfline.llm.ngram_quality import bucket_ratios, judge_documents
from shelfline.llm.packing import pack_documents
from shelfline.llm.personal_data import KINDS, find_personal_data, span_list, train_span_classifier
from shelfline.llm.quality_model import THRESHOLD, score_quality, train_quality_model
from shelfline.llm.simhash import near_duplicate_classes
from shelfline.llm.spelling import group_variants
from shelfline.llm.tokens import tokenizer_definition

TOKENIZER = "word_bpe_49k.json"


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def packed_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Every piece of every document with its place in the packed sequences."""
    pieces = pack_documents(table(spark, root, "documents"), tokenizer_definition(TOKENIZER))
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset", "window", "step_group")


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices in all documents, with coverage and spans."""
    return scan_licenses(table(spark, root, "documents"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that contain benchmark items, changed numbers and names included."""
    return find_leaks(table(spark, root, "documents"), table(spark, root, "benchmark"))


def document_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Word statistics and verdict of every document; texts labelled good are trusted."""
    documents = table(spark, root, "documents").select("doc_id", "text")
    ratios = bucket_ratios(documents, table(spark, root, "labels").where("quality = 1"))
    return judge_documents(documents, ratios).drop("text")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate class of every document."""
    classes = near_duplicate_classes(table(spark, root, "documents"))
    return classes.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def held_out(doc_id: str = "doc_id", share: int = 5):
    """Whether a document is kept from training: one id in ``share`` by its checksum."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % share == 0


def document_quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, from a model that never saw the held-out labels."""
    documents = table(spark, root, "documents")
    model = train_quality_model(documents, table(spark, root, "labels").where(~held_out()))
    return score_quality(documents, model).select(
        "doc_id", held_out().alias("held_out"), F.col("quality_score").alias("score"),
        (F.col("quality_score") >= THRESHOLD).cast("int").alias("predicted"))


def page_articles(spark: SparkSession, root: str) -> DataFrame:
    """The article text of every web page."""
    return extract_articles(table(spark, root, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: strict spans counted and digested, all spans listed."""
    documents = table(spark, root, "documents").select("doc_id", "text")
    found = find_personal_data(documents, train_span_classifier(documents))
    strict = F.filter("personal_data", lambda span: span["strict"])

    def count(kind: str):
        return F.size(F.filter("strict", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return (found.select("doc_id", "personal_data", strict.alias("strict"))
            .select("doc_id", *map(count, KINDS), F.sha2(span_list(F.col("strict")), 256).alias("base_sha256"),
                    span_list(F.col("personal_data")).alias("spans")))


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """What five text filters remove per language, in every order."""
    return audit_filters(table(spark, root, "documents"), table(spark, root, "labels"))


def spelling_variants(spark: SparkSession, root: str) -> DataFrame:
    """The words of all documents with the common form of rare spellings."""
    return group_variants(table(spark, root, "documents"))
