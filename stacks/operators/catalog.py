"""Catalog reports: counts, the book catalog, search and pick lists.

The catalog joins three tables around ``books``.  Author names are folded
into one string per book *before* the join, so the join stays one row per
book, and the author filter of the search runs on that folded string, after
aggregation: a match returns every author of the book and may span the
``", "`` between two names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import like_pattern, python_strip
from ..model import Library

CATALOG_COLUMNS = (
    "id_book", "title", "publication_year", "pages_count", "illustrations_count",
    "price", "publisher_name", "authors",
)


def library_stats(lib: Library) -> DataFrame:
    """Distinct books, branches and faculties in one row (0 for empty tables)."""
    ids = (
        lib.books.select(F.lit("b").alias("t"), F.col("id_book").alias("id"))
        .unionByName(lib.branches.select(F.lit("r").alias("t"), F.col("id_branch").alias("id")))
        .unionByName(lib.faculties.select(F.lit("f").alias("t"), F.col("id_faculty").alias("id")))
        .where(F.col("id").isNotNull())
        .distinct()
    )
    return ids.agg(
        F.count(F.when(F.col("t") == "b", 1)).alias("books"),
        F.count(F.when(F.col("t") == "r", 1)).alias("branches"),
        F.count(F.when(F.col("t") == "f", 1)).alias("faculties"),
    )


def author_names(lib: Library) -> DataFrame:
    """Per linked book: distinct author names, sorted by code point, joined by ', '."""
    linked = lib.book_authors.join(lib.authors, "id_author").select("id_book", "full_name")
    return linked.groupBy("id_book").agg(
        F.array_join(F.array_sort(F.collect_set("full_name")), ", ").alias("authors")
    )


def book_catalog(lib: Library) -> DataFrame:
    """One row per book with publisher name and its joined author names ('' if none)."""
    publishers = lib.publishers.select("id_publisher", F.col("name").alias("publisher_name"))
    return (
        lib.books.join(publishers, "id_publisher", "left")
        .join(author_names(lib), "id_book", "left")
        .select(*CATALOG_COLUMNS[:-1], F.coalesce("authors", F.lit("")).alias("authors"))
    )


def search_books(lib: Library, title: str | None = None, author: str | None = None,
                 publisher: str | None = None, year: int | None = None) -> DataFrame:
    """Catalog rows matching every given filter, ordered by title then id.

    Text filters are trimmed; blank means no filter.  Each is a
    case-insensitive ``%text%`` pattern in which ``%`` and ``_`` stay
    wildcards.  The year must be equal.
    """
    out = book_catalog(lib)
    for column, text in (("title", title), ("authors", author), ("publisher_name", publisher)):
        text = python_strip(text)
        if text:
            out = out.where(F.lower(F.col(column)).like(like_pattern(text)))
    if year is not None:
        out = out.where(F.col("publication_year") == F.lit(int(year)))
    return out.orderBy("title", "id_book")


def quick_search(lib: Library, title: str | None = None, n: int = 20) -> DataFrame:
    """First ``n`` title-search hits, with authors, year and price."""
    return (
        search_books(lib, title=title)
        .select("id_book", "title", "authors", "publication_year", "price")
        .orderBy("title", "id_book")
        .limit(n)
    )


def book_options(lib: Library) -> DataFrame:
    return lib.books.select("id_book", "title").orderBy("title", "id_book")


def branch_options(lib: Library) -> DataFrame:
    return lib.branches.select("id_branch", "name").orderBy("name", "id_branch")


def faculty_options(lib: Library) -> DataFrame:
    return lib.faculties.select("id_faculty", "name").orderBy("name", "id_faculty")


# Reference SQL (DuckDB) over the raw tables, used by the tests.
LIBRARY_STATS_SQL = """
SELECT (SELECT count(DISTINCT id_book) FROM books) AS books,
       (SELECT count(DISTINCT id_branch) FROM branches) AS branches,
       (SELECT count(DISTINCT id_faculty) FROM faculties) AS faculties
"""

BOOK_CATALOG_SQL = """
SELECT b.id_book, b.title, b.publication_year, b.pages_count, b.illustrations_count, b.price,
       p.name AS publisher_name,
       coalesce((SELECT string_agg(n, ', ' ORDER BY n) FROM (
                   SELECT DISTINCT a.full_name AS n FROM book_authors ba
                   JOIN authors a ON a.id_author = ba.id_author
                   WHERE ba.id_book = b.id_book)), '') AS authors
FROM books b LEFT JOIN publishers p ON p.id_publisher = b.id_publisher
"""

SEARCH_BOOKS_SQL = f"""
SELECT * FROM ({BOOK_CATALOG_SQL}) c
WHERE lower(c.title) LIKE '%the%' AND lower(c.authors) LIKE '%ин%'
  AND lower(c.publisher_name) LIKE '%press%'
"""

QUICK_SEARCH_SQL = f"""
SELECT id_book, title, authors, publication_year, price FROM ({BOOK_CATALOG_SQL}) c
WHERE lower(c.title) LIKE '%of%' ORDER BY title, id_book LIMIT 20
"""

BOOK_OPTIONS_SQL = "SELECT id_book, title FROM books"
BRANCH_OPTIONS_SQL = "SELECT id_branch, name FROM branches"
FACULTY_OPTIONS_SQL = "SELECT id_faculty, name FROM faculties"
