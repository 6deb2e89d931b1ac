"""Near-duplicate classes of documents by SimHash.

Fingerprints that differ in few bits have similar bit counts in every segment:
the Manhattan distance of their segment counts never exceeds the number of
differing bits. The counts therefore place each fingerprint in a grid, where
two that lie within two steps of each other share a cell at most one step from
both. Fingerprints that meet nobody in the grid are settled. For the rest the
same step is repeated on single bits: two fingerprints differ in at most two
bits exactly when some value lies within one bit of both. At most 65
fingerprints lie within one bit of a value, so neither large groups of copies
nor dense regions produce pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.llm.components import connected_components
from shelfline.llm.tokens import rows_of
from shelfline.session import work_path

SHINGLE_WORDS = 3
BITS = 64
SEGMENT_BITS = 4
#: Both rules of the grid and of the single bits join values up to two apart.
MAX_DISTANCE = 2
HASH_SEED = 42


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, fingerprint)`` of whole texts, the fingerprint as a signed 64-bit number.

    Letters A-Z are lower-cased and words split at blanks. A bit is set if it
    is set in more than half of the shingles' XXH64 values, repeats included.
    A text shorter than a shingle is one shingle; one without words gets 0.
    """
    import pyarrow as pa

    def compute(batches):
        import numpy as np
        from xxhash import xxh64_intdigest

        for batch in batches:
            ids, values = [], []
            for text, doc_id in rows_of([batch], "text", "doc_id"):
                words = (text or "").encode("utf-8", "surrogatepass").lower().split()
                if len(words) > shingle_words:
                    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
                else:
                    shingles = [b" ".join(words)] if words else []
                hashes = np.array([xxh64_intdigest(shingle, HASH_SEED) for shingle in shingles], dtype=">u8")
                ones = sum((np.unpackbits(hashes[i:i + 4096].view(np.uint8)).reshape(-1, BITS).sum(0)
                            for i in range(0, len(hashes), 4096)), np.zeros(BITS, np.int64))
                bits = np.packbits(2 * ones > len(hashes))
                ids.append(doc_id)
                values.append(int(bits.view(">i8")[0]))
            yield pa.RecordBatch.from_pydict({"doc_id": pa.array(ids, pa.int64()),
                                              "fingerprint": pa.array(values, pa.int64())})

    return documents.select("text", "doc_id").mapInArrow(compute, "doc_id long, fingerprint long")


def near_duplicate_classes(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every document.

    Documents whose fingerprints differ in at most two bits are linked; the
    component is the smallest id that links reach, the document's own included.
    """
    spark = documents.sparkSession
    path = work_path(spark, "fingerprints")
    fingerprints(documents, shingle_words).write.parquet(path)
    marked = spark.read.parquet(path)
    values = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    linked = connected_components(fingerprint_links(values.select("fingerprint")))
    classes = values.join(linked, values["fingerprint"] == linked["node"]).select(
        "fingerprint", "component", "first_id")
    firsts = classes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    joined = classes.join(firsts, "component").select("fingerprint", "component_id")
    alone = values.join(joined.select("fingerprint"), "fingerprint", "left_anti").select(
        "fingerprint", F.col("first_id").alias("component_id"))
    return marked.join(joined.unionByName(alone), "fingerprint").select("doc_id", "fingerprint", "component_id")


def fingerprint_links(values: DataFrame) -> DataFrame:
    """Links ``(a, b)`` that join distinct fingerprints up to two bits apart.

    Fingerprints within one bit of the same value are linked to the smallest
    of them, not to each other.
    """
    value = F.col("fingerprint")
    celled = values.select("fingerprint", F.explode(_cells(value)).alias("near")).select("fingerprint", "near.*")
    crowded = (celled.groupBy("cell").agg(F.min("fingerprint").alias("low"), F.max("fingerprint").alias("high"))
               .where("low != high").select("cell"))
    close = celled.join(crowded, "cell").select(
        "fingerprint", F.explode(_centres(value, F.col("segment"), F.col("step"))).alias("centre")).distinct()
    hubs = close.groupBy("centre").agg(F.min("fingerprint").alias("b"), F.count("*").alias("n")).where("n > 1")
    return close.join(hubs, "centre").where("fingerprint != b").select(F.col("fingerprint").alias("a"), "b").distinct()


def _segment_count(value: Column, segment: int) -> Column:
    part = F.shiftrightunsigned(value, SEGMENT_BITS * segment).bitwiseAND(2 ** SEGMENT_BITS - 1)
    return F.bit_count(part).cast("long")


def _cells(value: Column) -> Column:
    """The grid cell of a fingerprint's segment counts and every cell one step away.

    A cell is the counts written as the digits of one number. ``step`` is the
    change of ``segment``'s count that leads to the cell, 0 for its own.
    """
    base, segments = SEGMENT_BITS + 1, range(BITS // SEGMENT_BITS)
    counts = [_segment_count(value, segment) for segment in segments]
    own = sum((counts[s] * F.lit(base ** s) for s in segments[1:]), counts[0])
    cells = [_cell(own, 0, 0)]
    for segment in segments:
        shift = F.lit(base ** segment)
        cells.append(F.when(counts[segment] < SEGMENT_BITS, _cell(own + shift, segment, 1)))
        cells.append(F.when(counts[segment] > 0, _cell(own - shift, segment, -1)))
    return F.array_compact(F.array(*cells))


def _cell(cell: Column, segment: int, step: int) -> Column:
    return F.struct(cell.alias("cell"), F.lit(segment).alias("segment"), F.lit(step).alias("step"))


def _centres(value: Column, segment: Column, step: Column) -> Column:
    """The values within one bit of a fingerprint that lie in a cell's direction."""
    flips = [F.call_function("shiftleft", F.lit(1).cast("long"), segment * SEGMENT_BITS + bit)
             for bit in range(SEGMENT_BITS)]
    fits = [F.when((value.bitwiseAND(flip) == 0) == (step > 0), value.bitwiseXOR(flip)) for flip in flips]
    return F.when(step == 0, F.array(value)).otherwise(F.array_compact(F.array(*fits)))
