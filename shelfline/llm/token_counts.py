"""Token totals kept up to date by signed changes.

Every batch of changes is reduced to signed sums per source, language and
tokenizer version and written once under its batch id; the totals are the sum
over all committed batches. An insert adds a document's counts, a delete takes
them away, a revised count does both. A batch that is committed already is
left alone, so a repeated or retried commit changes nothing; an attempt that
fails halfway leaves files that no reader looks at.
"""

from __future__ import annotations

import uuid
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm.tokens import encoded, encoder_for, rows_of
from shelfline.sources.paths import partition_values, path_exists

KEYS = ["source", "lang", "tokenizer"]
COUNT_SCHEMA = "doc_id long, source string, lang string, tokenizer string, n_tokens long"
TOTAL_SCHEMA = "source string, lang string, tokenizer string, n_documents long, n_tokens long"


def document_token_counts(documents: DataFrame, definition: str, version: str) -> DataFrame:
    """Tokens of every whole text under the tokenizer called ``version``.

    A null text has no tokens; null sources and languages stay null and form
    groups of their own.
    """
    import pyarrow as pa

    schema = pa.schema([("doc_id", pa.int64()), ("source", pa.string()), ("lang", pa.string()),
                        ("tokenizer", pa.string()), ("n_tokens", pa.int64())])

    def count(batches):
        encoder = encoder_for(definition)
        for batch in batches:
            rows = rows_of([batch], "text", "doc_id", "source", "lang")
            counted = [(doc_id, source, lang, version, len(ids) // 4)
                       for ids, doc_id, source, lang in encoded(rows, encoder)]
            yield pa.RecordBatch.from_pydict(
                {name: [row[i] for row in counted] for i, name in enumerate(schema.names)}, schema)

    return documents.select("text", "doc_id", "source", "lang").mapInArrow(count, COUNT_SCHEMA)


def inserted(counts: DataFrame) -> DataFrame:
    """Changes that add every counted document."""
    return counts.select(*KEYS, F.lit(1).cast("long").alias("n_documents"), "n_tokens")


def deleted(counts: DataFrame) -> DataFrame:
    """Changes that take every counted document away."""
    return counts.select(*KEYS, F.lit(-1).cast("long").alias("n_documents"),
                         (-F.col("n_tokens")).alias("n_tokens"))


def changes_between(before: DataFrame, after: DataFrame) -> DataFrame:
    """Changes that turn the counts ``before`` into the counts ``after``.

    What did not change cancels out in the sums, so no join is needed.
    """
    return deleted(before).unionByName(inserted(after))


def commit_changes(spark: SparkSession, ledger: str, batch_id: str, changes: DataFrame) -> bool:
    """Add a batch of changes to the ledger; False if the batch was there already."""
    batch = f"{ledger.rstrip('/')}/batch={quote(batch_id, safe='')}"
    if _committed_attempt(spark, batch):
        return False
    sums = changes.groupBy(*KEYS).agg(F.sum("n_documents").alias("n_documents"),
                                      F.sum("n_tokens").alias("n_tokens"))
    sums.where("n_documents != 0 OR n_tokens != 0").write.parquet(f"{batch}/attempt={uuid.uuid4().hex}")
    return True


def token_totals(spark: SparkSession, ledger: str) -> DataFrame:
    """Documents and tokens per source, language and tokenizer over all committed batches."""
    batches = [f"{ledger.rstrip('/')}/batch={value}" for value in partition_values(spark, ledger, "batch")]
    paths = [path for path in (_committed_attempt(spark, batch) for batch in batches) if path]
    changes = spark.read.schema(TOTAL_SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], TOTAL_SCHEMA)
    sums = changes.groupBy(*KEYS).agg(F.sum("n_documents").alias("n_documents"),
                                      F.sum("n_tokens").alias("n_tokens"))
    return sums.where("n_documents != 0 OR n_tokens != 0")


def _committed_attempt(spark: SparkSession, batch: str) -> str | None:
    """The first finished attempt of a batch; all attempts hold the same sums."""
    for attempt in partition_values(spark, batch, "attempt"):
        if path_exists(spark, f"{batch}/attempt={attempt}/_SUCCESS"):
            return f"{batch}/attempt={attempt}"
    return None
