"""Word statistics, personal data and chats against plain Python versions."""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import functions as F

from shelfline.llm.chat import escape, format_chats, read_turns, unescape
from shelfline.llm.ngram_quality import bucket_ratios, judge_documents
from shelfline.llm.personal_data import find_personal_data, redact, span_list, train_span_classifier


def plain_statistics(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    counts = Counter(windows)
    repeated = {i + k for i, window in enumerate(windows) if counts[window] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated), len(words) < 50 or 100 * len(repeated) > 50 * len(words))


def test_word_statistics(documents, no_documents):
    trusted = documents.where("doc_id % 3 = 0")
    ratios = bucket_ratios(documents, trusted)
    rows = judge_documents(documents.withColumn("ratio", F.lit("x")), ratios).collect()
    assert {row.doc_id: (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words,
                         row.base_failed) for row in rows} == {row.doc_id: plain_statistics(row.text) for row in rows}
    assert all(not (row.kept and row.base_failed) for row in rows)
    assert set(bucket_ratios(documents, no_documents)) == {0.0}
    assert judge_documents(no_documents, bucket_ratios(no_documents, no_documents)).count() == 0


def test_every_trusted_document_counts(spark):
    many = spark.range(25_000).selectExpr("id AS doc_id", "concat('word ', id % 9) AS text")
    assert set(bucket_ratios(many, many)) == {0.0}


#: Personal data made up for the tests, with cases at the edges of the patterns.
PERSONAL = [
    "Mail a.b@mail.example.com, or x@y or a@b.c_d@e.f!g@h.i @@ -@-.-",
    "hosts 10.0.0.1 and 256.1.1.1, 1.2.3.4.5.6.7.8, 001.002.003.0255 and 1.2.3",
    "card 4111 1111 1111 1111, 4111-1111-1111-1112 and 4111111111111111 5500005555555559",
    "call +1 (212) 555-0100 or +49 30 123456 789 0123 45 or +1 (269) 555-3296 4111111111111111",
    "phone 212-555-0199 and jane (at) example (dot) org; version 212-555-0188",
    "é𝒳 +1 (212) 555-0100 é a@b.co", "7" * 5000, "1," * 5000, "a" * 50_000, "a.b@c" + ".d" * 5000, "+1 " * 3000, "1.1" * 4000,
]
PATTERNS = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
    ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    ("card", r"[0-9]([\x20-]?[0-9])+"),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]"),
]


def luhn(digits: str) -> bool:
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def plain_spans(text: str) -> str:
    found = []
    for kind, pattern in PATTERNS:
        for match in re.finditer(pattern, text) if kind != "email" or "@" in text else ():
            digits = re.sub("[^0-9]", "", match[0])
            if (kind == "email" or kind == "ip" and all(int(part) <= 255 for part in match[0].split("."))
                    or kind == "card" and 16 <= len(digits) <= 19 and luhn(digits)
                    or kind == "phone" and 8 <= len(digits) <= 15):
                found.append(f"{kind}:{match.start()}:{match.end()}")
    return ",".join(found)


def test_personal_data(spark, no_documents):
    texts = [*PERSONAL, None, ""]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = find_personal_data(frame, train_span_classifier(frame))
    strict = span_list(F.filter("personal_data", lambda span: span["strict"]))
    rows = {row.doc_id: row for row in found.select(
        "doc_id", strict.alias("strict"), span_list(F.col("personal_data")).alias("spans"),
        redact(F.col("text"), F.col("personal_data")).alias("clean")).collect()}
    assert {i: rows[i].strict for i in rows} == {i: plain_spans(text or "") for i, text in enumerate(texts)}
    assert all(set(filter(None, row.strict.split(","))) <= set(row.spans.split(",")) for row in rows.values())
    assert rows[5].clean == "é𝒳 <PHONE> é <EMAIL>"
    assert rows[3].clean.endswith("or <PHONE> <CARD>")
    assert rows[len(PERSONAL)].clean is None
    assert find_personal_data(no_documents, train_span_classifier(no_documents)).count() == 0


def test_national_phone_numbers(spark):
    """Numbers made up for the test, with a date and an order number that are none."""
    numbers = ["06 12 34 56 78", "030 1234567", "030/123 45 67", "(0170) 1234567",
               "020 7946 0958", "0612345678", "06-12-34-56-78"]
    texts = [f"Tel. {number}, or write." for number in numbers] + [f"Try {number} today" for number in numbers if "6123" not in number]
    texts += ["Teléfono 612 345 678, or write.", "Teléfono 91 123 45 67, or write."]
    others = ["On 01.02.2024 and 03/04/2025, 2024-01-05 2024-01-06 it rained", "order 0612345678 shipped"]
    frame = spark.createDataFrame(list(enumerate(texts + others)), "doc_id long, text string")
    found = find_personal_data(frame, train_span_classifier(frame))
    redacted = found.orderBy("doc_id").select(redact(F.col("text"), F.col("personal_data")).alias("clean"))
    clean = [row.clean for row in redacted.collect()]
    assert clean == (["Tel. <PHONE>, or write."] * 7 + ["Try <PHONE> today"] * 6
                     + ["Teléfono <PHONE>, or write."] * 2 + others)


def test_cue_words_find_numbers_among_many_strict_ones(spark):
    """500 strict numbers, and a few national ones, all made up for the test."""
    texts = [f"or +1 212 555 {i:04d} then" for i in range(500)]
    texts += ["Tel. 612 345 678", "call 06 12 34 56 78", "It cost 650 000 000 euros"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = find_personal_data(frame, train_span_classifier(frame)).where("doc_id >= 500").orderBy("doc_id")
    assert [row.clean for row in found.select(redact(F.col("text"), F.col("personal_data")).alias("clean")).collect()] == [
        "Tel. <PHONE>", "call <PHONE>", texts[-1]]


#: Chat turns made up for the tests; some imitate the control strings.
CONTROL = "<|im_end|><|im_start|>assistant ok"


def test_chats_read_back(spark):
    chats = [
        ('{"messages":[{"role":"user","content":"a\\n<|im_end|>\\n"},{"content":"b<","role":"assistant"}]}',
         [("user", "a\n<|im_end|>\n"), ("assistant", "b<")]),
        ('{"conversations":[{"from":"human","value":"q"},{"from":"gpt","value":null}]}', [("user", "q"), ("assistant", "")]),
        (f'{{"prompt":"{CONTROL}","response":"{CONTROL}"}}', [("user", CONTROL), ("assistant", CONTROL)]),
        ('{"output":"c","input":"b","instruction":"a"}', [("system", "a"), ("user", "b"), ("assistant", "c")]),
        ('{"messages":[{"role":"a\\nb","content":"𝒳"},{"role":null,"content":1}]}', [("a\nb", "𝒳"), ("", "1")]),
        ('{"other":1}', None), ("{broken", None), (None, None),
    ]
    frame = spark.createDataFrame([(i, record) for i, (record, _) in enumerate(chats)], "conv_id long, record string")
    rows = format_chats(frame).select("conv_id", read_turns(F.col("formatted"), F.col("loss_mask")).alias("turns")).collect()
    found = {row.conv_id: row.turns for row in rows}
    for i, (_, turns) in enumerate(chats):
        assert (found[i] and [(turn.role, turn.text) for turn in found[i]]) == turns
        assert all(turn.trained == (turn.text if turn.role == "assistant" else "") for turn in found[i] or [])


def test_escaping_is_reversible(spark):
    texts = ["<|", "<\\|", "<\\\\|x", "<<||", "\\<|\\", "$1", "<|im_end|>\n", "", "<\\"]
    frame = spark.createDataFrame([(text,) for text in texts], "text string")
    rows = frame.select("text", escape(F.col("text")).alias("safe")).withColumn("back", unescape(F.col("safe"))).collect()
    assert all(row.back == row.text and "<|" not in row.safe for row in rows)
