"""Idempotent initial loads from name-based seed rows.

Seed rows name things instead of pointing at ids: a book by its title, a
branch by its name.  Loading resolves names to ids with joins, adds only
what is missing, and can be repeated without changing anything:

* ``insert_missing`` adds rows whose exact natural key is absent (one row
  per key), numbering new ids after the table's largest id;
* ``upsert_books_by_title`` matches a title ignoring case (lowest id first)
  and overwrites the book, or adds it;
* ``link_by_name`` adds link rows for every id that carries each exact
  name (a title shared by two books links both) and skips unknown names;
* ``load_inventory`` sets both counters of the (title, branch) stock row,
  adding the row when it is missing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..model import Library
from ..plans.ids import id_base
from ..plans.ranking import consecutive_ids


@dataclass(frozen=True)
class SeedRows:
    publishers: DataFrame     # name
    authors: DataFrame        # full_name
    branches: DataFrame       # name
    faculties: DataFrame      # name
    books: DataFrame          # title, publication_year, pages_count, illustrations_count, price, publisher_name
    book_authors: DataFrame   # title, full_name
    inventory: DataFrame      # title, branch_name, copies_count, times_issued
    book_faculty: DataFrame   # title, branch_name, faculty_name


def insert_missing(table: DataFrame, rows: DataFrame, key: str, id_col: str) -> DataFrame:
    """``table`` plus one new row per ``key`` value of ``rows`` that it lacks."""
    new = rows.where(F.col(key).isNotNull()).select(key).distinct().join(
        table.select(key), key, "left_anti")
    numbered = consecutive_ids(new, [key], id_base(table, id_col), id_col)
    return table.unionByName(numbered.select(*table.columns))


def upsert_books_by_title(books: DataFrame, rows: DataFrame, publishers: DataFrame) -> DataFrame:
    """Overwrite the lowest-id book of each title (ignoring case), or add the book."""
    attrs = ["publication_year", "pages_count", "illustrations_count", "price"]
    publisher_ids = publishers.groupBy(F.col("name").alias("publisher_name")).agg(
        F.min("id_publisher").alias("id_publisher"))
    latest = (
        rows.withColumn("key", F.lower("title")).groupBy("key")
        .agg(F.max(F.struct("title", *attrs, "publisher_name")).alias("r"))
        .select("key", "r.*").join(publisher_ids, "publisher_name", "left")
    )
    targets = books.groupBy(F.lower("title").alias("key")).agg(F.min("id_book").alias("id_book"))
    matched = latest.join(targets, "key")
    added = consecutive_ids(latest.join(targets, "key", "left_anti"), ["key"], id_base(books, "id_book"), "id_book")
    cols = books.columns
    changed = matched.select(*cols).unionByName(added.select(*cols))
    return books.join(changed.select("id_book"), "id_book", "left_anti").unionByName(changed)


def link_by_name(links: DataFrame, pairs: DataFrame) -> DataFrame:
    """``links`` plus the id rows that ``pairs`` of names resolve to, without repeats."""
    return links.unionByName(pairs.select(*links.columns).distinct().join(links, links.columns, "left_anti"))


def load_inventory(inventory: DataFrame, rows: DataFrame) -> DataFrame:
    """Set both counters of each named (book, branch) stock row, adding missing rows."""
    pair = ["id_book", "id_branch"]
    latest = rows.groupBy(*pair).agg(F.max(F.struct("copies_count", "times_issued")).alias("r")).select(
        *pair, "r.copies_count", "r.times_issued")
    existing = inventory.groupBy(*pair).agg(F.min("id_inventory").alias("id_inventory"))
    updated = latest.join(existing, pair)
    added = consecutive_ids(latest.join(existing, pair, "left_anti"), pair, id_base(inventory, "id_inventory"),
                            "id_inventory")
    changed = updated.select(*inventory.columns).unionByName(added.select(*inventory.columns))
    return inventory.join(changed.select("id_inventory"), "id_inventory", "left_anti").unionByName(changed)


def load_seed(lib: Library, seed: SeedRows) -> Library:
    """Load seed rows into the library; loading the same rows again changes nothing."""
    publishers = insert_missing(lib.publishers, seed.publishers.unionByName(
        seed.books.select(F.col("publisher_name").alias("name"))), "name", "id_publisher")
    authors = insert_missing(lib.authors, seed.authors, "full_name", "id_author")
    branches = insert_missing(lib.branches, seed.branches, "name", "id_branch")
    faculties = insert_missing(lib.faculties, seed.faculties, "name", "id_faculty")
    books = upsert_books_by_title(lib.books, seed.books, publishers)
    title_ids = books.select("title", "id_book")
    branch_ids = branches.select(F.col("name").alias("branch_name"), "id_branch")
    book_authors = link_by_name(
        lib.book_authors,
        seed.book_authors.join(title_ids, "title").join(authors.select("full_name", "id_author"), "full_name"))
    book_faculty = link_by_name(
        lib.book_faculty,
        seed.book_faculty.join(title_ids, "title").join(branch_ids, "branch_name")
        .join(faculties.select(F.col("name").alias("faculty_name"), "id_faculty"), "faculty_name"))
    inventory = load_inventory(
        lib.inventory, seed.inventory.join(title_ids, "title").join(branch_ids, "branch_name"))
    return lib.with_tables(publishers=publishers, authors=authors, branches=branches, faculties=faculties,
                           books=books, book_authors=book_authors, book_faculty=book_faculty, inventory=inventory)


def seed_report(before: Library, after: Library) -> DataFrame:
    """Rows per catalog table before and after a load."""
    names = ("publishers", "authors", "branches", "faculties", "books", "book_authors", "inventory", "book_faculty")
    tagged = None
    for n in names:
        for side, lib in (("before", before), ("after", after)):
            part = lib.table(n).select(F.lit(n).alias("table_name"), F.lit(side).alias("side"))
            tagged = part if tagged is None else tagged.unionByName(part)
    return tagged.groupBy("table_name").agg(
        F.count(F.when(F.col("side") == "before", 1)).alias("rows_before"),
        F.count(F.when(F.col("side") == "after", 1)).alias("rows_after"))
