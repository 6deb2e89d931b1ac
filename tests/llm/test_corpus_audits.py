"""Filter audits and spelling variants against plain Python versions."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations
from zlib import crc32

from shelfline.llm.filter_audit import audit_filters
from shelfline.llm.spelling import chain_ends, group_variants, near_words


def plain_failures(rows: list[tuple]) -> dict[int, set[str]]:
    failed = {}
    for doc_id, text, _ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        tests = {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text or "")) > 10 * len(text or ""),
                 "D": re.search(r"[#$%&*|]", text or ""),
                 "E": any(other < doc_id and (text or "") == (copy or "") for other, copy, _ in rows)}
        failed[doc_id] = {name for name, fails in tests.items() if fails}
    return failed


def plain_audit(rows: list[tuple], good: set[int], toxic: set[int]) -> set[tuple]:
    failed, found = plain_failures(rows), set()
    for part in {lang or "" for _, _, lang in rows}:
        ids = {doc_id for doc_id, _, lang in rows if (lang or "") == part}
        steps, totals = [], Counter()
        for order in permutations("ABCDE"):
            left = set(ids)
            for step, name in enumerate(order, 1):
                removed = {i for i in left if name in failed[i]}
                fails = {i for i in ids if name in failed[i]}
                left -= removed
                totals[name] += len(removed)
                steps.append((name, part, "".join(order), step, len(left), len(removed), len(fails - left - removed),
                              sum(failed[i] == {name} for i in ids), len(removed & good), len(removed & toxic)))
        found |= {(*row, totals[name]) for name, *row in steps}
    return found


def test_filter_audit(spark, documents, no_documents):
    rows = [(row.doc_id, row.text, row.lang) for row in documents.collect()]
    rows += [(1000 + i, text, "de") for i, text in enumerate(["A B C " * 50, "a b % " * 50, "", "", None, "A B C " * 50])]
    labels = [(row[0], i % 2, i % 3 == 0) for i, row in enumerate(rows) if i % 5]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    marks = spark.createDataFrame([(i, q, int(t)) for i, q, t in labels], "doc_id long, quality int, toxic int")
    found = audit_filters(frame, marks).collect()
    assert {tuple(row) for row in found} == plain_audit(
        rows, {i for i, quality, _ in labels if quality}, {i for i, _, toxic in labels if toxic})
    assert len(found) == 600 * len({lang or "" for _, _, lang in rows})
    assert audit_filters(no_documents, marks).count() == 0
    unlabelled = audit_filters(frame, marks.limit(0)).agg({"good_lost": "max", "toxic_lost": "max"}).first()
    assert tuple(unlabelled) == (0, 0)


def edits(word: str, letters: str) -> set[str]:
    """All spellings with one letter of ``word`` inserted, deleted or replaced."""
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return ({a + b[1:] for a, b in cuts if b} | {a + c + b[1:] for a, b in cuts if b for c in letters}
            | {a + c + b for a, b in cuts for c in letters}) - {word}


def plain_variants(rows: list[tuple]) -> set[tuple]:
    counts: Counter = Counter()
    for doc_id, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = "".join(c.lower() if c.isascii() else c for c in run)
            h = crc32(f"{'' if doc_id is None else doc_id}:{word}".encode())
            counts[word[:h % len(word)] + word[h % len(word) + 1:] if h % 199 == 0 else word] += 1
    words = {word: n for word, n in counts.items() if n >= 5 and len(word) >= 6}
    letters, form, near = "".join(sorted(set("".join(words)))), {}, {}
    for word, n in words.items():
        near[word] = sorted((w for w in edits(word, letters) if w in words), key=lambda w: (-words[w], w))
        form[word] = near[word][0] if near[word] and words[near[word][0]] >= 5 * n else None

    def root(word: str) -> str:
        return root(form[word]) if form[word] else word

    return {(word, form[word], root(word), n, len(near[word]), words[form[word]] if form[word] else None)
            for word, n in words.items()}


def test_spelling_variants(spark, documents, no_documents):
    rng = random.Random(5)
    stems = ["letters", "lettres", "éclairé", "ÿµ×÷àß", "banana", "bananas", "kitten", "sitten", "aaaaaa", "aaaaaaa", "Straße"]
    texts = []
    for _ in range(400):
        words = [rng.choice(stems) for _ in range(30)]
        if rng.random() < 0.3:
            at = rng.randrange(len(words))
            words[at] = rng.choice(sorted(edits(words[at], "ae"))[:6])
        texts.append(rng.choice([" ", ", ", "-", "İ", "漢"]).join(words).replace("b", rng.choice("bB")))
    rows = [*enumerate(texts), *((row.doc_id, row.text) for row in documents.collect()), (None, "lettersx " * 7)]
    found = group_variants(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {tuple(row) for row in found} == plain_variants(rows) and len(found) > 20
    assert any(row.form for row in found)
    assert group_variants(no_documents).count() == 0


def test_every_pair_of_near_words_shares_a_signature(spark):
    words = sorted({"straße", *edits("straße", "aeißzq"), *edits("quizzes", "aeiszq"), "quizzes"})
    words = [word for word in words if len(word) >= 6]
    found = near_words(spark.createDataFrame([(word, 1) for word in words], "word string, n long")).collect()
    known = {(a, b) for a in words for b in edits(a, "aeißzqrtusx") & set(words)}
    assert {(row.word, row.near) for row in found} == known


def test_signatures_are_never_broadcast(spark, capsys):
    near_words(spark.createDataFrame([("letters", 9), ("lettres", 1)], "word string, n long")).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_long_chains_of_forms_end_at_their_root(spark):
    links = spark.createDataFrame([(f"w{i}", f"w{i + 1}") for i in range(40)], "word string, form string")
    assert {row.root for row in chain_ends(links).collect()} == {"w40"}
