"""Book commands against a sequential model, plus the rules on small rows."""

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest

from stacks import load_library
from stacks.operators import book_batch
from stacks.operators.commands import parse_commands
from tests.conftest import seed_rows

SF = "sf0.01"


@pytest.fixture(scope="module")
def batch(spark, data_root):
    return book_batch.apply_book_commands(load_library(spark, os.path.join(data_root, SF)))


def _sequential(sf_dir, accepted):
    """Apply accepted book commands one at a time to plain dicts."""
    books = {r["id_book"]: r["title"] for r in pq.read_table(os.path.join(sf_dir, "books.parquet")).to_pylist()}
    base = max(books)
    targets = {}
    for c in sorted(accepted, key=lambda c: c["seq"]):
        if c["id_book"] is not None:
            target = c["id_book"]
        else:
            same = [i for i, t in books.items() if t.lower() == c["title"].lower()]
            target = min(same) if same else base + c["seq"]
        books[target] = c["title"]
        targets[c["seq"]] = target
    return targets


def test_targets_match_sequential_model(batch, data_root):
    accepted = [r.asDict() for r in batch.book_rows.select("seq", "title").collect()]
    parsed = parse_commands(batch.library.api_commands)
    given = {r["seq"]: r["id_book"] for r in parsed.select("seq", "id_book").collect()}
    for c in accepted:
        c["id_book"] = given[c["seq"]]
    want = _sequential(os.path.join(data_root, SF), accepted)
    got = {r["seq"]: r["id_book"] for r in batch.book_rows.collect()}
    assert got == want


def test_final_books_hold_each_targets_last_row(batch):
    last = {}
    for r in sorted(batch.book_rows.collect(), key=lambda r: r["seq"]):
        last[r["id_book"]] = r["title"]
    final = {r["id_book"]: r["title"] for r in batch.library.books.collect()}
    for book, title in last.items():
        assert final[book] == title


def test_authors_link_to_lowest_id_of_their_key(batch):
    authors = {r["id_author"]: r["full_name"] for r in batch.library.authors.collect()}
    lowest = {}
    for i, name in sorted(authors.items()):
        lowest.setdefault(name.lower(), name)
    for r in batch.author_rows.collect():
        assert r["linked_name"] == lowest[r["author_name"].lower()]


T = dt.datetime(2026, 8, 1, 10, 0)


def _run(make_library, *payloads):
    base = seed_rows()
    base["api_commands"] = [(i + 1, T, 1, "book", p) for i, p in enumerate(payloads)]
    return book_batch.apply_book_commands(make_library(**base))


def test_zero_then_restock_resets_the_issue_counter(make_library):
    base = seed_rows()
    base["inventory"] = [(1, 1, 1, 9, 5)] + base["inventory"][1:]
    base["api_commands"] = [
        (1, T, 1, "book", '{"id_book": 1, "title": "Чистый код", "branch_faculties": [{"branch_id": 1, "copies_count": 0}]}'),
        (2, T, 1, "book", '{"id_book": 1, "title": "Чистый код", "branch_faculties": [{"branch_id": 1, "copies_count": 5, "faculty_ids": [2, 2]}]}'),
    ]
    out = book_batch.apply_book_commands(make_library(**base))
    rows = sorted((r["seq"], r["copies_count"], r["times_issued"], r["faculty_ids"]) for r in out.holding_rows.collect())
    assert rows == [(1, None, None, []), (2, 5, 0, [2])]


def test_upsert_without_id_matches_title_ignoring_case_and_overwrites_everything(make_library):
    out = _run(make_library, '{"title": "  ЧИСТЫЙ КОД ", "publisher_name": " Новое "}')
    assert [(r["id_book"], r["title"], r["price"], r["publisher_name"]) for r in out.book_rows.collect()] == \
        [(1, "ЧИСТЫЙ КОД", None, "Новое")]
    book = out.library.books.where("id_book = 1").first()
    assert book["publication_year"] is None and book["id_publisher"] > 3


def test_null_authors_keep_links_and_empty_list_clears(make_library):
    out = _run(make_library, '{"id_book": 1, "title": "A", "authors": null}',
               '{"id_book": 2, "title": "B", "authors": []}',
               '{"id_book": 3, "title": "C", "authors": ["  роберт мартин ", "New Person", ""]}')
    links = {(r["id_book"], r["id_author"]) for r in out.library.book_authors.collect()}
    assert (1, 1) in links and not any(b == 2 for b, _ in links)
    rows = {r["author_name"]: (r["linked_name"], r["created"]) for r in out.author_rows.collect()}
    assert rows == {"роберт мартин": ("Роберт Мартин", True), "New Person": ("New Person", True)}
    assert {a for b, a in links if b == 3} == {1, max(r["id_author"] for r in out.library.authors.collect()
                                                       if r["full_name"] == "New Person")}


def test_blank_title_and_unknown_branch_change_nothing(make_library):
    out = _run(make_library, '{"title": "   "}',
               '{"title": "Z", "publisher_name": "Never", "branch_faculties": [{"branch_id": 99, "copies_count": 1}]}')
    assert sorted((r["seq"], r["outcome"]) for r in out.outcomes.collect()) == [(1, "rule_violation"), (2, "fk_violation")]
    assert out.library.publishers.count() == 3 and out.library.books.count() == 6
