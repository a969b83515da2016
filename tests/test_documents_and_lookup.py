"""Document export round trip, title resolution tiers, seed loading and sketch accuracy."""

import json
import os
import random

from pyspark.sql import functions as F

from stacks import load_library
from stacks.model import SCHEMAS
from stacks.operators import activity, lookup
from stacks.sources import export, seed as seeding
from tests.conftest import seed_rows

SF = "sf0.01"


def test_book_documents_round_trip(spark, data_root):
    lib = load_library(spark, os.path.join(data_root, SF))
    docs = export.book_documents(lib, part_size=50)
    parsed = [json.loads(r["document"]) for r in docs.collect()]
    by_book = {}
    for d in parsed:
        by_book.setdefault(d["id_book"], []).append(d)
    counts = {r["id_book"]: r["students_count"] for r in activity.book_student_count(lib).collect()}
    assert set(by_book) == set(counts)
    for book, parts in by_book.items():
        assert sorted(p["part"] for p in parts) == list(range(parts[0]["parts"]))
        borrowers = {b["id_user"] for p in parts for b in p["borrowers"]}
        assert len(borrowers) <= counts[book]
        assert all(len(p["borrowers"]) <= 50 * 3 for p in parts)
    loans = {(r["id_book"], r["id_user"], r["faculty_name"]): r["loans_count"]
             for r in activity.book_student_loans(lib, ordered=False).collect()}
    exported = {(p["id_book"], b["id_user"], b["faculty_name"]): b["loans_count"]
                for parts in by_book.values() for p in parts for b in p["borrowers"]}
    assert exported == loans


def test_prices_lose_trailing_zeros(make_library):
    rows = seed_rows()
    lib = make_library(**rows)
    doc = json.loads(export.book_documents(lib).where("id_book = 1").first()["document"])
    assert doc["price"] == 2200 and "2200.00" not in json.dumps(doc)


def test_resolve_title_tiers(make_library, spark):
    lib = make_library(**seed_rows())
    searches = spark.createDataFrame([
        (1, 1, "  чистый КОД ", None), (2, 1, "код", None), (3, 1, "   ", 2), (4, 3, "nothing", 1),
        (5, 3, "grokking", 6), (6, 2, "", None),
    ], "search_id long, id_branch long, text string, selected_id long")
    got = {r["search_id"]: (r["id_book"], r["matched_by"]) for r in lookup.resolve_title(lib, searches).collect()}
    assert got == {1: (1, "exact"), 2: (1, "substring"), 3: (2, "selected"), 4: (None, None),
                   5: (3, "substring"), 6: (None, None)}


def test_seed_load_builds_the_catalog_and_is_idempotent(make_library, spark):
    full = make_library(**seed_rows())
    empty = make_library()
    names = F.col("name")
    seed = seeding.SeedRows(
        publishers=full.publishers.select(names),
        authors=full.authors.select("full_name"),
        branches=full.branches.select(names),
        faculties=full.faculties.select(names),
        books=full.books.join(full.publishers.select("id_publisher", names.alias("publisher_name")), "id_publisher")
        .select("title", "publication_year", "pages_count", "illustrations_count", "price", "publisher_name"),
        book_authors=full.book_authors.join(full.books, "id_book").join(full.authors, "id_author")
        .select("title", "full_name"),
        inventory=full.inventory.join(full.books, "id_book")
        .join(full.branches.select("id_branch", names.alias("branch_name")), "id_branch")
        .select("title", "branch_name", "copies_count", "times_issued"),
        book_faculty=full.book_faculty.join(full.books, "id_book")
        .join(full.branches.select("id_branch", names.alias("branch_name")), "id_branch")
        .join(full.faculties.select("id_faculty", names.alias("faculty_name")), "id_faculty")
        .select("title", "branch_name", "faculty_name"),
    )
    once = seeding.load_seed(empty, seed)
    twice = seeding.load_seed(once, seed)
    for table in ("publishers", "authors", "branches", "faculties", "books", "book_authors", "inventory",
                  "book_faculty"):
        assert once.table(table).count() == full.table(table).count()
        assert sorted(map(tuple, twice.table(table).collect())) == sorted(map(tuple, once.table(table).collect()))
    titles = {r["title"] for r in once.books.collect()}
    assert titles == {r["title"] for r in full.books.collect()}
    assert set(SCHEMAS["books"].fieldNames()) == set(once.books.columns)


def test_sketch_estimates_within_ten_percent(spark, data_root):
    lib = load_library(spark, os.path.join(data_root, SF))
    exact = {r["id_book"]: r["students_count"] for r in activity.book_student_count(lib).collect()}
    estimate = {r["id_book"]: r["students_estimate"] for r in activity.approx_book_student_count(lib).collect()}
    assert set(exact) == set(estimate)
    close = sum(1 for b in exact if abs(estimate[b] - exact[b]) <= 0.1 * exact[b])
    assert close >= 0.95 * len(exact)
    assert all(estimate[b] == 0 for b in exact if exact[b] == 0)


def test_branch_month_sketch_within_ten_percent(spark, data_root):
    from stacks.functions.time import local_month

    lib = load_library(spark, os.path.join(data_root, SF))
    exact = {(r["id_branch"], r["month"]): r["n"] for r in (
        lib.book_loans.join(lib.branches.select("id_branch"), "id_branch")
        .groupBy("id_branch", local_month(F.col("issued_at")).alias("month"))
        .agg(F.count_distinct("id_user").alias("n")).collect())}
    estimate = {(r["id_branch"], r["month"]): r["borrowers_estimate"]
                for r in activity.approx_branch_borrowers(lib).collect()}
    assert set(exact) == set(estimate)
    assert all(v >= 1 for v in estimate.values())
    close = sum(1 for k in exact if abs(estimate[k] - exact[k]) <= 0.1 * exact[k])
    assert close >= 0.95 * len(exact)


def test_substrings_equal_a_search_through_all_titles(make_library, spark):
    rng = random.Random(4)
    word = lambda most: "".join(rng.choice("abя ") for _ in range(rng.randint(0, most)))
    books = [(i, word(9), None, None, None, None, None) for i in range(1, 121)]
    stock = [(n, rng.randint(1, 120), rng.randint(1, 3), 1, 0) for n in range(1, 300)]
    lib = make_library(books=books, inventory=stock, branches=[(1, "A"), (2, "B")])
    rows = [(n, rng.choice([1, 2, 3, None]), rng.choice([word(5), word(5), None]), None) for n in range(400)]
    got = {r[0]: r[1] for r in lookup.resolve_title(lib, spark.createDataFrame(rows, "search_id long, id_branch long, text string, selected_id long")).collect()}
    titles, matches = {b[0]: b[1] for b in books}, 0
    for n, branch, text, _ in rows:
        text = (text or "").strip()
        held = sorted((titles[b], i, b) for i, b, where, *_ in stock if where == branch and where < 3)
        found = [h for h in held if text and h[0].strip() == text] or [h for h in held if text and text in h[0].strip()]
        assert got[n] == (found[0][2] if found else None), (n, text)
        matches += bool(found)
    assert 50 < matches < 350


def test_titles_are_cut_only_into_pieces_that_their_branch_is_asked_for(make_library, spark):
    lib = make_library(branches=[(1, "A"), (2, "B"), (3, "C")], books=[(1, "Abcdefgh", None, None, None, None, None)],
                       inventory=[(1, 1, 1, 1, 0), (2, 1, 2, 1, 0), (3, 1, 3, 1, 0)])
    asked = spark.createDataFrame([(1, "cde"), (1, "xyz"), (2, "c")], "id_branch long, piece string")
    pieces = lookup._pieces(lookup._stock(lib), asked).groupBy("id_branch").count().collect()
    assert {r["id_branch"]: r["count"] for r in pieces} == {1: 8, 2: 8}
    searches = spark.createDataFrame([(1, 1, "CDE", None), (2, 2, "c", None), (3, 2, "gh", None), (4, 3, "xyz", 1)],
                                     "search_id long, id_branch long, text string, selected_id long")
    got = {r["search_id"]: r["matched_by"] for r in lookup.resolve_title(lib, searches).collect()}
    assert got == {1: "substring", 2: "substring", 3: "substring", 4: "selected"}
