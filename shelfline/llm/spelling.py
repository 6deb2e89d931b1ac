"""Spelling variants of the words of a corpus, grouped under their common form.

Two words that differ in one letter have letter multisets that differ in at most
two places. The letters are dealt into parts, so leaving out some two parts makes
the rest of both multisets equal. Every word gets one signature for each two parts
left out; words that share a signature are then compared exactly.
"""

from __future__ import annotations

from collections import Counter
from itertools import combinations
from zlib import crc32

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.llm.stored import stored
from shelfline.llm.tokens import rows_of

MIN_LENGTH = 6
MIN_COUNT = 5
#: How many times more frequent a form is than its variants.
FORM_FACTOR = 5
#: One spelling in so many of a document's is counted with a letter missing.
SLIP = 199
PARTS = 4
#: Letters by frequency; dealt in turn, they make parts of like weight.
LETTERS = "etaoinsrhdlucmfygpwbvkxjqz" + "".join(map(chr, range(0xC0, 0x100)))
#: Latin-1 bytes to lower-case letters, all others to blanks.
LOWERED = bytes(ord(chr(i).lower()) if chr(i).isascii() and chr(i).isalpha() else i if i >= 0xC0 else ord(" ")
                for i in range(256))
#: Different words that a task counts before it passes the counts on.
COUNTED_WORDS = 500_000


def word_counts(documents: DataFrame, min_length: int = MIN_LENGTH, slip: int = SLIP) -> DataFrame:
    """``(word, n)`` over whole texts, with A to Z in lower case.

    A word is a run of the letters A to Z and U+00C0 to U+00FF. If the checksum
    of a document's id and a word is divisible by ``slip``, the word loses the
    letter that the checksum points at, which stands in for typing errors. A null
    text has no words, a null id reads as empty.
    """
    import pyarrow as pa

    def batch_of(counts: Counter) -> pa.RecordBatch:
        words = [word.decode("latin-1") for word, n in counts.items() if n and len(word) >= min_length]
        return pa.RecordBatch.from_arrays(
            [pa.array(words, pa.string()),
             pa.array([n for word, n in counts.items() if n and len(word) >= min_length], pa.int64())], names=["word", "n"])

    def count(batches):
        counts: Counter = Counter()
        for doc_id, text in rows_of(batches, "doc_id", "text"):
            runs = text.encode("latin-1", "replace").translate(LOWERED).split()
            words = [run for run in runs if len(run) >= min_length]
            counts.update(words)
            start = crc32(f"{'' if doc_id is None else doc_id}:".encode())
            for word in set(words):
                checksum = crc32(word if word.isascii() else word.decode("latin-1").encode(), start)
                if checksum % slip == 0:
                    at, n = checksum % len(word), words.count(word)
                    counts[word] -= n
                    counts[word[:at] + word[at + 1:]] += n
            if len(counts) > COUNTED_WORDS:
                yield batch_of(counts)
                counts.clear()
        yield batch_of(counts)

    return (documents.select("doc_id", "text").where("text IS NOT NULL").mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


def signatures(word: Column, min_length: int = MIN_LENGTH) -> Column:
    """Hashes of which any two words that differ in one letter share one at least.

    Each stands for the letters outside two parts. It also holds the first or the
    last letters of the word, as a changed letter leaves one of these ends alone.
    """
    ends = F.substring(word, 1, min_length // 2), F.substring(word, -(min_length // 2), min_length // 2)
    sorted_letters = F.array_join(F.array_sort(F.split(word, "")), "")
    hashes = []
    for pair in combinations(range(PARTS), 2):
        left_out = "".join(letter for at, letter in enumerate(LETTERS) if at % PARTS in pair)
        kept = F.translate(sorted_letters, left_out, "")
        hashes += [F.xxhash64(F.lit(str(pair)), F.lit(side), kept, end) for side, end in enumerate(ends)]
    return F.array(*hashes)


def near_words(words: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """``(word, n, near, near_n)`` for all words that differ in one letter, in both directions.

    ``words`` has one row per word, of ``min_length`` letters at least. The signatures
    are many times larger than Spark expects from the size of ``words``, so they are
    merged and never broadcast.
    """
    signed = words.select("word", "n", F.explode(signatures(F.col("word"), min_length)).alias("signature"))
    others = signed.select(F.col("word").alias("near"), F.col("n").alias("near_n"), "signature")
    pairs = signed.join(others.hint("merge"), "signature").where(
        (F.col("word") < F.col("near")) & (F.levenshtein("word", "near", 1) == 1)).drop("signature").distinct()
    return pairs.select(F.explode(F.array(
        F.struct("word", "n", "near", "near_n"),
        F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    )).alias("pair")).select("pair.*")


def group_variants(documents: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """One row per word that occurs ``min_count`` times, with its common form.

    ``form`` is the most frequent near word (of equally frequent ones the first in
    code-point order) if it is ``FORM_FACTOR`` times as frequent as the word.
    ``root`` is where a chain of forms ends: the word itself if it has no form.
    ``n_near`` counts the near words. Without such words there are no rows.
    """
    words = stored(word_counts(documents).where(F.col("n") >= min_count), "words")
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), F.col("near").alias("form"))).alias("best"))
    common = -F.col("best.order") >= FORM_FACTOR * F.col("n")
    found = stored(words.join(best, "word", "left").select(
        "word", F.when(common, F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(common, -F.col("best.order")).alias("form_n")), "forms")
    return found.join(chain_ends(found.where("form IS NOT NULL").select("word", "form")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def chain_ends(forms: DataFrame) -> DataFrame:
    """``(word, root)`` for links ``(word, form)`` without circles.

    Every round doubles the links that a step skips, so a chain of a thousand
    takes ten rounds.
    """
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                                F.col("next").isNotNull().alias("moved")), "roots")
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return roots
