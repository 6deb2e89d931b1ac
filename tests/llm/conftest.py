"""Documents that every operator on texts has to cope with."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, words: int) -> str:
    """Invented prose with a fixed vocabulary."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("aeioubdklmnrst", k=rng.randint(2, 8))) for _ in range(300)]
    return " ".join(rng.choice(vocabulary) + rng.choice(["", "", "", ",", "."]) for _ in range(words))


def odd_texts() -> list[str | None]:
    """Nulls, empty, blank, long, repeated and many-lined texts, made up for the tests."""
    long = prose(3, 9000)
    return [None, "", " \t\n", "word", "two words", "A a A", prose(1, 120), prose(1, 120), prose(2, 400), long,
            long + " end", "same words here " * 60, "line one\nline one\n\n \nline two\nline one", "é" * 300,
            "\x1f\x85\xa0 x y 𝒳𝒴 İΣ", "# * | <b> & $5 %" * 20, "x" * 20_000, "<|endoftext|> a<|startoftext|>b",
            *(prose(seed, 60) for seed in range(10, 30))]


@pytest.fixture(scope="session")
def documents(spark):
    texts = odd_texts()
    rows = [(i * 7, text, None if i % 5 == 0 else "en", None if i % 7 == 0 else f"src{i % 3}",
             None if text is None else len(text)) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).persist()


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
