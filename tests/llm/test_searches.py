"""Benchmark leaks, licence notices, quality scores and articles."""

from __future__ import annotations

import numpy as np

from shelfline.llm.decontamination import find_leaks
from shelfline.llm.html_text import article_text, extract_articles
from shelfline.llm.licenses import NOTICES, align, notice_index, scan_licenses
from shelfline.llm.quality_model import fit_additive_model, score_quality, train_quality_model
from tests.llm.conftest import prose

QUESTION = ("A farmer sells 12 apples for 3 dollars each. If his neighbour Anna buys 12 of them, and Anna later gives "
            "back 4 apples, how many dollars did the farmer keep?")
CHANGED = QUESTION.replace("12", "30").replace("Anna", "Bruno").replace("dollars", "euros").replace("4", "7")
ONE_CHANGED = QUESTION.replace("12", "30", 1)
#: Equal numbers that stand for different things, and changed one by one.
TRADE = "Tom trades 5 red cards for 5 blue cards, then 5 green cards for 5 white cards."
OTHER_TRADE = "Tom trades 1 red cards for 2 blue cards, then 3 green cards for 4 white cards."
#: One person of the question becomes two.
SAME_NAME = "They asked whether Anna thinks Anna will win"
INCONSISTENT = "They asked whether Bruno thinks Clara will win"


def test_leaks(spark, documents, no_documents):
    capital = "What is the capital of France?"
    texts = [QUESTION, prose(1, 80) + " " + QUESTION.upper().replace("ANNA", "Anna") + " " + prose(2, 80),
             prose(4, 50) + " " + CHANGED, CHANGED, "Short item.", "short  ITEM", "More than a short item.", INCONSISTENT,
             None, "", prose(6, 400), QUESTION[:40], ONE_CHANGED, OTHER_TRADE,
             SAME_NAME.replace("Anna", "Clara"), f"{prose(7, 50)} {capital} {prose(8, 9)}", capital]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(1, QUESTION), (2, "short item"), (3, f" {QUESTION}!"), (4, None), (5, ""), (6, TRADE), (7, SAME_NAME),
                                   (8, capital)],
                                  "item_id long, text string")
    found = {(row.doc_id, row.item_id): row for row in find_leaks(frame, items).collect()}
    assert {key for key in found if key[1] == 1} == {(i, 1) for i in (0, 1, 2, 3, 12)}
    assert {key for key in found if key[1] == 3} == {(i, 3) for i in (0, 1, 2, 3, 12)}
    assert {key for key in found if key[1] > 5} == {(13, 6), (14, 7), (15, 8), (16, 8)}
    assert {key for key in found if key[1] == 2} == {(4, 2), (5, 2)}
    assert not {6, 7, 8, 9, 10, 11} & {doc_id for doc_id, _ in found}
    assert found[0, 1].coverage == 1 and not found[0, 1].changed
    assert found[2, 1].coverage == 1 and found[2, 1].changed
    assert find_leaks(no_documents, items).count() == 0
    assert find_leaks(documents, items.limit(0)).count() == 0


def test_license_notices(spark, documents, no_documents):
    edited = NOTICES[5][1].replace("redistribute it", "share it freely").replace("GNU ", "gnu ")
    texts = [f"é {NOTICES[2][1]} {prose(1, 50)}\n{edited}", "the license of the work", None, "", NOTICES[0][1] * 2]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = scan_licenses(frame).collect()
    assert [(row.doc_id, row.license) for row in rows] == [
        (0, "Apache-2.0"), (0, "GPL-3.0"), (4, "MIT"), (4, "MIT")]
    assert rows[0].coverage == 1 and 0.8 < rows[1].coverage < 1
    assert all(texts[row.doc_id][row.start_char:row.end_char] == row.matched_text for row in rows)
    assert scan_licenses(documents).count() == scan_licenses(no_documents).count() == 0


def test_every_notice_is_found_as_itself(spark):
    others = ["All rights reserved. All rights reserved.", "Copyright 2020 A. Author. All Rights Reserved"]
    texts = [f"{prose(i, 20)} {text} {prose(i + 1, 20)}" for i, (_, text) in enumerate(NOTICES)] + others
    found = scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    reserved = "LicenseRef-All-Rights-Reserved"
    assert sorted((row.doc_id, row.license) for row in found) == [
        *((i, name) for i, (name, _) in enumerate(NOTICES)), *((len(NOTICES) + i, reserved) for i in (0, 0, 1))]
    assert {row.coverage for row in found} == {1.0}
    assert {"LGPL-3.0", "AGPL-3.0", "MPL-2.0", "ISC", "BSD-2-Clause", "Unlicense"} <= {row.license for row in found}


def test_licences_are_told_apart():
    """Short forms, versions and SPDX lines give the very licence or none."""
    def found(text: str) -> list[str]:
        return [NOTICES[match[0]][0] for match in notice_index(NOTICES).matches(f"some {text} words", 0.8)]

    names = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
             "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
             "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
    for code, name in names.items():
        for version, kind in (("3.0", "Unported"), ("4.0", "International")):
            expected = [f"CC-{code}-{version}"]
            assert found(f"licensed under CC {code} {version}") == found(f"SPDX-License-Identifier: CC-{code}-{version}") == expected
            assert found(f"This work is licensed under a Creative Commons {name} {version} {kind} License") == expected
            assert found(f"This work is licensed under the Creative Commons {name} {version} {kind} License") == expected
        assert not found(f"licensed under CC {code} 2.5") and not found(f"a Creative Commons {name} 2.5 Generic License")
    assert found("SPDX-License-Identifier: MIT") == found("Licensed under the MIT license") == ["MIT"]
    assert not found("Licensed under the Foo license")


def test_alignment_finds_the_longest_common_sequence():
    rng = np.random.default_rng(4)
    for _ in range(300):
        words, text = rng.integers(1, 5, rng.integers(1, 12)).tolist(), rng.integers(0, 5, 20)
        longest = np.zeros((len(words) + 1, len(text) + 1), int)
        for i, word in enumerate(words):
            for j, other in enumerate(text):
                longest[i + 1, j + 1] = longest[i, j] + 1 if word == other else max(longest[i, j + 1], longest[i + 1, j])
        aligned = align(words, text, 0, band=40)
        assert (aligned[0] if aligned else 0) == longest[-1, -1]


def test_notice_after_words_that_lower_case_splits(spark):
    text = f"İstanbul İzmir DİYARBAKIR {NOTICES[0][1]}"
    row, = scan_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert row.license == "MIT" and row.matched_text == NOTICES[0][1].rstrip(".")


def test_additive_model_learns_steps_and_pairs():
    rng = np.random.default_rng(1)
    features = rng.random((4000, 4))
    labels = ((features[:, 0] > 0.6) ^ (features[:, 1] > 0.5) | (features[:, 2] > 0.9)).astype(float)
    model = fit_additive_model(features[:3000], labels[:3000])
    assert ((model.score(features[3000:]) > 0.5) == labels[3000:]).mean() > 0.93


def test_quality_scores(spark, documents, no_documents):
    good = [(i, prose(i, 80 + i), 1) for i in range(120)]
    bad = [(200 + i, " ".join(word + "%%%" for word in prose(i, 80 + i).split()), 0) for i in range(60)]
    frame = spark.createDataFrame(good + bad, "doc_id long, text string, quality int")
    model = train_quality_model(frame.drop("quality"), frame.where("doc_id % 3 > 0").drop("text"))
    held = score_quality(frame.where("doc_id % 3 = 0"), model, ["doc_id", "quality"]).collect()
    assert all((row.quality_score > 0.5) == row.quality for row in held)
    scored = score_quality(documents, model, documents.columns)
    assert scored.columns == [*documents.columns, "quality_score"] and scored.count() == documents.count()
    assert scored.where("quality_score BETWEEN 0 AND 1").count() == documents.count()
    unlabelled = train_quality_model(no_documents, frame.select("doc_id", "quality").limit(0))
    assert {row.quality_score for row in score_quality(documents, unlabelled).collect()} == {0.5}


#: A page made up for the test, with unclosed tags and text that is no article.
PAGE = """<!doctype html><title>T</title><style>p{}</style><nav><a href="/">Home</a><a>News</a></nav>
<div class="top-banner">Buy now and save a lot of money today</div><article><h1>A &amp; B</h1><p>One<b>two</b><br>three
<p>Fish &lt;br&gt; chips &#233;<script>var a="</p>";</script></article><section id="comments"><p>%s</p></section>
<footer>&copy; us</footer>""" % ("I liked this a lot. " * 20)


def test_articles(spark):
    rows = [(1, "u", PAGE), (2, None, None), (3, "u", ""), (4, "u", "<p>" + "plain words " * 40), (5, "u", "<a '" * 9000)]
    frame = spark.createDataFrame([(*row, "x") for row in rows], "page_id long, url string, html string, text string")
    found = {row.page_id: row.text for row in extract_articles(frame).collect()}
    assert found[1] == "A & B Onetwo three Fish <br> chips é"
    assert found[2] == found[3] == ""
    assert found[4] == ("plain words " * 40).strip()


def test_wrappers_with_side_names_keep_their_article():
    body = "<p>" + "plain words " * 40 + "</p><p>The end.</p>"
    text = ("plain words " * 40) + "The end."
    for name in ("layout has-sidebar", "elementor-widget", "page-with-header"):
        assert article_text(f"<div class='{name}'>{body}</div>") == text
    for name in ("widget", "search", "sidebar"):
        comment = "<div class='comments'><article class='comment'>I liked this a lot.</article></div>"
        assert article_text(f"<div id={name}><article>{body}</article></div>{comment}") == text


def test_forms_comment_lists_and_stray_quotes():
    body, text = "<p>" + "plain words " * 40 + "</p>", ("plain words " * 40).strip()
    for page in ("<form>%s</form>", "<form><article>%s</article><p>Write to us</p></form>", "<article>%s</article><form>Write to us</form>",
                 "<a href='/x''>Home</a>%s", '<p class="a"">%s', "%s<ol class=commentlist><li class='comment-body'>I liked it.</ol>",
                 "%s<div id=disqus_thread><p>I liked this very much, and so did we all.</p></div>"):
        assert article_text(page % body).removeprefix("Home ") == text


def test_short_paragraphs_without_article_element():
    """Dialogue, a list and closing lines of a made-up page."""
    lines = ["Where have you been?", "At the river.", "All day?", "Until the rain came, and then I ran home.", "I see.",
             "Flour", "Two eggs", "A pinch of salt", "plain words " * 30, "She closed the door.", "Nobody spoke again."]
    page = "<div><a href=/>Home page</a></div>%s<div><a href=/a>About us</a></div><div><a href=/b>Legal notes</a></div>"
    assert article_text(page % "".join(f"<p>{line}</p>" for line in lines)) == " ".join(map(str.strip, lines))
