"""Languages, personal data, web pages and licences."""

import random
import time

import numpy as np
import pytest

from stacks.llm import language, licenses, main_text, personal_data
from stacks.llm.queries import _place
from . import brute

SYLLABLES = {"xa": "ka lo mi ne tu ra".split(), "xb": "sch ung ein ver ge lich".split(), "xc": "да не ло ка ми ру".split()}


def invented(lang, rng, n):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(n)).capitalize()


def test_language_of_held_out_texts(spark):
    rng = random.Random(1)
    rows = [(i, invented(lang, rng, rng.randint(3, 80)), lang) for i in range(600) for lang in [list(SYLLABLES)[i % 3]]]
    schema = "doc_id long, text string, lang string"
    train = spark.createDataFrame(rows[:400] + [(1, None, "xa"), (2, "ka", None)], schema)
    model = language.train(train)
    odd = [(900, None, "a"), (901, "", "b"), (902, "12 34 !!", "c"), (903, "дада", "d"), (904, "x" * 3_000_000, "e")]
    got = {r.doc_id: r for r in language.identify(spark.createDataFrame(rows[400:] + odd, schema), model).collect()}
    assert np.mean([got[i].lang_pred == lang for i, _, lang in rows[400:]]) > 0.97
    assert not any(got[i].rejected for i, text, _ in rows[400:] if len(text) > 60)
    assert [(got[i].lang_pred, got[i].score, got[i].rejected) for i in (900, 901, 902)] == [("und", 0, True)] * 3
    assert got[903].lang_pred == "xc" and all(0 <= r.score <= 1 for r in got.values())


def test_unseen_languages_and_junk_are_rejected(spark):
    """Made-up languages: two are learned, the third and random letters are not."""
    rng = random.Random(2)
    rows = [(i, invented(lang, rng, rng.randint(20, 80)), lang) for i in range(900) for lang in [["xa", "xb"][i % 2]]]
    schema = "doc_id long, text string, lang string"
    model = language.train(spark.createDataFrame(rows[:700], schema))
    other = [(1000 + i, invented("xc", rng, 50), None) for i in range(50)] + [(2000 + i, "".join(rng.choices("qxzjkvwpfbdy  ", k=300)), None) for i in range(50)]
    got = {r.doc_id: r.rejected for r in language.identify(spark.createDataFrame(rows[700:] + other, schema), model).collect()}
    assert np.mean([got[i] for i, _, _ in rows[700:]]) <= 0.03
    assert np.mean([got[i] for i, _, _ in other[:50]]) > 0.9 and np.mean([got[i] for i, _, _ in other[50:]]) > 0.9


def test_no_labels_no_language(spark):
    docs = spark.createDataFrame([(1, "abc", None)], "doc_id long, text string, lang string")
    assert language.identify(docs, language.train(docs)).first().lang_pred == "und"


#: Made-up contact data in the shapes that the formats must tell apart.
CONTACTS = ["write a.b+c@mail1.example.com, or x@y@z.example.org.", "a@b.c%d@e.f x@y ..@a-b.c.d.", "1.2.3.4.5.6.7.8 256.1.1.1 300.1.1.1.1 001.02.3.255",
            "4111 1111 1111 1111 and 4111-1111-1111-1112", "4808875255130719 4111111111111111 12", "+1 (443) 555-5793 +1 23 +49 30 1234567 x", "👍 é a@b.cc +1 443 555 5793 9",
            "+1((((--", "1", "", None, "9 " * 3000, "1.1.1.1 " * 700, "a@b.c " * 600]


def test_formats_equal_brute_force(spark):
    rng = random.Random(4)
    texts = CONTACTS + ["".join(rng.choices("0123456789+-(). @a%é\n", k=rng.randint(1, 200))) for _ in range(600)]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, card long")
    found = personal_data.find_personal_data(docs)
    kinds = list(personal_data.FORMATS)
    from pyspark.sql import functions as F

    got = found.select("doc_id", *(F.transform(k, _place(k)).alias(k) for k in kinds)).collect()
    assert len(got) == len(texts)
    for row in got:
        counts, places = brute.personal_data(texts[row.doc_id])
        assert [len(row[k]) for k in kinds] == counts, texts[row.doc_id]
        assert sum((row[k] for k in kinds), []) == places, texts[row.doc_id]


def test_contexts_find_identifiers_that_no_format_covers(spark):
    """Made-up records: most are reached at an address, a few at an identifier of another shape."""
    rows = [f"record {'abcdefghij'[i % 10] * 3} reach me at user{i}@mail.example.com today" for i in range(40)]
    rows += ["please reach me at user7(at)mail today", "the room has number 12b upstairs", None]
    rows += [f"the room has number {i}b upstairs" for i in range(20)]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    assert [r.context for r in personal_data.trusted_contexts(docs).collect()] == ["me at"]
    found = {r.doc_id: [rows[r.doc_id][s.start: s.end] for s in r.found] for r in personal_data.find_personal_data(docs).collect() if r.found}
    assert found == {40: ["user7(at)mail"]}
    clean = {r.doc_id: r.text for r in personal_data.redact(docs).collect()}
    assert clean[0] == "record aaa reach me at [EMAIL] today" and clean[40] == "please reach me at [IDENTIFIER] today"
    assert clean[41] == rows[41] and clean[42] is None


def test_contexts_stay_trusted_in_a_large_corpus(spark):
    """Made-up records: one context before four addresses, among thousands of other numbers."""
    rows = [f"write to u{i}@mail.example.com" for i in range(4)] + ["write to u9(at)mail"]
    rows += [f"item n{i} " * 2 for i in range(9000)]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    assert [r.context for r in personal_data.trusted_contexts(docs).collect()] == ["write to"]


def test_identifiers_and_seeds_without_digits(spark):
    """Made-up addresses without a digit; the word 'noon' also stands after other words."""
    names = "ann bob cleo dan eve fay gus hal ida jon".split()
    rows = [f"reach me at {name}@mail.example.com today" for name in names] + ["reach me at jane(at)mail today", "reach me at noon today"]
    rows += ["we eat by noon", "it rang before noon", "see you around noon"]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    found = {r.doc_id: [s.text for s in r.found] for r in personal_data.find_personal_data(docs).collect() if r.found}
    assert found == {10: ["jane(at)mail"]}


def test_every_reported_span_is_redacted(spark):
    """Made-up records that list several identifiers in a row."""
    rows = [f"card 4111 1111 1111 1111 passport p{i}@mail.example.com" for i in range(9)]
    rows += ["card 4111 1111 1111 1111 passport K1234567", "call +1 (443) 555-5793@mail.example.com é 1.2.3.4", "none", None]
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(rows)], "doc_id long, text string, email string")
    spans = {r.doc_id: [s.text for kind in [*personal_data.FORMATS, "found"] for s in r[kind]] for r in personal_data.find_personal_data(docs).collect()}
    clean = {r.doc_id: r.text for r in personal_data.redact(docs).where("email = 'own'").collect()}
    assert "K1234567" in spans[9] and clean[9] == "card [CARD] passport [IDENTIFIER]"
    assert not any(span in clean[i] for i, found in spans.items() for span in found)
    assert clean[11] == "none" and clean[12] is None


PARAGRAPH = "The first paragraph is long enough, has commas, and reads like prose that somebody wrote for people. "
PAGES = [
    ("<html><head><title>T</title><style>p{}</style><script>var t='</p>';</script></head><body><nav><ul><li><a href=/>Home</a></ul></nav>"
     f"<div class=ad>Buy</div><article><h1>A &amp; B</h1><p>{PARAGRAPH}<b>bold</b>\n text<br>next<p>Second&nbsp;one &lt;3</article><footer>&copy; x</footer>",
     f"A & B\n{PARAGRAPH}bold text next\nSecond one <3"),
    (f"<body><div id=header class='site-header'>Menu</div><div id=main><p>{PARAGRAPH}</p><p>{PARAGRAPH}</p><p>Short.</p></div>"
     f"<div class='sidebar'><p>{PARAGRAPH}</p></div><div id=comments><p>{PARAGRAPH}{PARAGRAPH}</p></div></body>",
     f"{PARAGRAPH.strip()}\n{PARAGRAPH.strip()}\nShort."),
    (f"<article><p>Only this.</p><section class=comments><p>{PARAGRAPH}</p></section><form><p>Name, mail, text</p></form></article>", "Only this."),
    (f"<div class='content no-sidebar'><p>{PARAGRAPH}</p></div>", PARAGRAPH.strip()),
    (f"<form><div class=has-sidebar><article><p>{PARAGRAPH}</p></article></div></form>", PARAGRAPH.strip()),
    ("<div>" + f"<section><div><p>{PARAGRAPH}</p><p>{PARAGRAPH}</p></div></section>" * 3 + "</div>", "\n".join([PARAGRAPH.strip()] * 6)),
    ("<nav><a href=x>Home</a></nav>", ""),
    ("", ""), (None, ""), ("plain text, no markup", "plain text, no markup"),
    ("<p>cut off &am", "cut off &am"), ("</p></div><div><p>closed early</div></p>", "closed early"),
]


@pytest.mark.parametrize("page, want", PAGES)
def test_article_text(page, want):
    assert main_text.article_text(page) == want


@pytest.mark.parametrize("markup, want", [
    ("<p>Before <svg/> and after.</p><p>Next.</p><svg></svg>", "Before and after.\nNext."),
    ("<p>One <svg><path d='M0'/><text>x</text></svg> line.</p>", "One line."),
    ("<svg><path><p>A drawing without an end.</p>", "A drawing without an end."),
    ("<p data-x=it's>Kept.</p><p>It's kept too.</p>", "Kept.\nIt's kept too."),
    ("<p title=\"5\" tall\">Text.</p>", "Text."),
    ("<p title='a > b' class=\"x\">1 < 2 and 3 <4.</p>", "1 < 2 and 3 <4."),
    ("<!--><p>One.</p><!-- <p>no</p> --!><p>Two.</p><?x y?></><p>Three.</p>", "One.\nTwo.\nThree."),
    ("<p data-note='class=ad'>Not an advert.</p>", "Not an advert.")])
def test_odd_markup_costs_no_text(markup, want):
    assert main_text.article_text(f"<article>{markup}</article>") == want


@pytest.mark.parametrize("part", ["<a ", "<p x=\"", "<div ", "<svg>", "<!-", "<x><li>", "<", "</", "<p a='", "<td><x>", "<p =", "<b/ "])
def test_a_megabyte_of_broken_markup_ends_soon(part):
    start = time.process_time()
    main_text.article_text(part * (1_000_000 // len(part)))
    assert time.process_time() - start < 15


def test_pages_with_other_columns_and_without_rows(spark):
    pages = spark.createDataFrame([(1, "u", "<p>Text.</p>", "other"), (1, "u", None, None)], "page_id long, url string, html string, text string")
    assert sorted(tuple(r) for r in main_text.extract_articles(pages).collect()) == [(1, "u", ""), (1, "u", "Text.")]
    assert main_text.extract_articles(pages.limit(0)).count() == 0


def test_deep_and_long_pages_end(spark):
    deep = "<div>" * 20_000 + "<p>inside, at last</p>" + "</b>" * 20_000
    rows = [(1, "u", deep), (1, "u", deep), (2, None, "<p>" + "word " * 200_000)]
    got = main_text.extract_articles(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert [len(r.text) for r in sorted(got, key=lambda r: r.page_id)] == [15, 15, 999_999]


def test_licences_equal_brute_force(spark):
    rng = random.Random(6)
    pieces = ["CC BY", "cc", "by", "GNU General Public License", "general", "public", "license", "All rights reserved.", "Licensed under CC BY-NC 4.0.", "x_y", "é1",
              "Released under the MIT License.", "\n", "-"]
    texts = [" ".join(rng.choices(pieces, k=rng.randint(0, 30))) for _ in range(300)] + ["", None, "cc", "all rights"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, labels string").coalesce(2)
    got = {r.doc_id: r for r in licenses.scan_licenses(docs).collect()}
    for i, text in enumerate(texts):
        n, places, labels = brute.phrase_places(text)
        row = got[i]
        assert (row.n_words, row.n_base, row.base_labels) == (n, len(places), ",".join(labels)), text
        assert (row.first_word, row.last_word) == ((places[0], places[-1]) if places else (None, None))
        assert set(filter(None, row.base_labels.split(","))) <= set(row.labels.split(",")) and 0 <= row.score <= 1
        assert ("mit" in row.labels.split(",")) == ("Released under the MIT License" in (text or ""))
    assert licenses.scan_licenses(docs.limit(0)).count() == 0
