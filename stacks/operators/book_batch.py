"""Book commands: upsert the book row, its publisher, its author list and its holdings.

A book command is accepted or refused on facts the batch itself never
changes (actor, payload, blank title, unknown branch or faculty ids), so
every outcome is known up front.  What depends on command order is only
*which book* an id-less command updates: the lowest id whose lowercased
title equals the command's, among books that exist at that point.  That
is resolved with joins instead of a sequential loop:

* An id-less command never moves a book to another title key (it keeps the
  key it matched).  Only commands with an id do, so each book's key over
  time is a set of intervals ``(key, from_seq, to_seq)``: its stored title
  until its first accepted id command, then each id command's title until
  the next one.
* An id-less command at ``seq`` matches the intervals of its key that are
  open at ``seq``: an equi-join on the key with a range condition.
* A key with no open interval gets a new book from its first id-less
  command; that book keeps the key for good, so later commands of that key
  see it too.  New ids are larger than all stored ids, so taking the
  minimum over both sets gives the lowest id.

Authors and publishers follow the same pattern: a name is created by its
first mention and linked to the lowest id of its key, and created ids
grow with command order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..model import FK_VIOLATION, OK, RULE_VIOLATION, Library
from ..plans.ids import id_base
from ..session import materialize
from .commands import prepare_commands

NEVER = 2 ** 62  # seq bound standing for "until the end of the batch"


@dataclass(frozen=True)
class BookBatch:
    library: Library
    outcomes: DataFrame       # seq, outcome, id_book
    book_rows: DataFrame      # upsert_books: the row each accepted command leaves
    author_rows: DataFrame    # replace_book_authors: one row per (seq, author_name)
    holding_rows: DataFrame   # sync_book_holdings: one row per (seq, id_branch)


def _fk_failures(cmds: DataFrame, lib: Library) -> DataFrame:
    """Seqs with a stocked holding that names a missing branch or faculty."""
    entries = cmds.select("seq", F.explode("branch_faculties").alias("e")).where(F.col("e.copies_count") > 0)
    branches = lib.branches.select(F.col("id_branch").alias("bid")).distinct().withColumn("b_ok", F.lit(True))
    faculties = lib.faculties.select(F.col("id_faculty").alias("fid")).distinct().withColumn("f_ok", F.lit(True))
    bad_branch = (entries.select("seq", F.col("e.branch_id").alias("bid"))
                  .join(branches, "bid", "left").where(F.col("b_ok").isNull()).select("seq"))
    bad_faculty = (entries.select("seq", F.explode("e.faculty_ids").alias("fid"))
                   .join(faculties, "fid", "left").where(F.col("f_ok").isNull()).select("seq"))
    return bad_branch.unionByName(bad_faculty).distinct().withColumn("fk_bad", F.lit(True))


def _outcomes(lib: Library) -> DataFrame:
    cmds = prepare_commands(lib, ("book",), materialized=False)
    cmds = cmds.join(_fk_failures(cmds, lib), "seq", "left")
    outcome = (
        F.when(F.col("pre_outcome").isNotNull(), F.col("pre_outcome"))
        .when(F.col("title") == "", F.lit(RULE_VIOLATION))
        .when(F.coalesce("fk_bad", F.lit(False)), F.lit(FK_VIOLATION))
        .otherwise(F.lit(OK))
    )
    return cmds.withColumn("outcome", outcome)


def _resolve_targets(ok: DataFrame, books: DataFrame, base: int) -> DataFrame:
    """Target book id of every accepted command (seq -> target)."""
    with_id = ok.where(F.col("id_book").isNotNull()).select(
        "seq", F.col("id_book").alias("target"), F.lower("title").alias("key"))
    next_change = Window.partitionBy("target").orderBy("seq")
    changed = with_id.select("target", "key", F.col("seq").alias("start"),
                             F.coalesce(F.lead("seq").over(next_change), F.lit(NEVER)).alias("end"))
    first_change = with_id.groupBy("target").agg(F.min("seq").alias("end"))
    stored = (
        books.select(F.col("id_book").alias("target"), F.lower("title").alias("key"))
        .join(first_change, "target", "left")
        .select("target", "key", F.lit(-1).cast("bigint").alias("start"),
                F.coalesce("end", F.lit(NEVER)).alias("end"))
    )
    intervals = stored.unionByName(changed)

    no_id = ok.where(F.col("id_book").isNull()).select("seq", F.lower("title").alias("key"))
    matched = (
        no_id.alias("c").join(intervals.alias("i"),
                              (F.col("c.key") == F.col("i.key")) & (F.col("i.start") < F.col("c.seq"))
                              & (F.col("c.seq") < F.col("i.end")))
        .groupBy(F.col("c.seq").alias("seq")).agg(F.min("i.target").alias("matched"))
    )
    no_id = no_id.join(matched, "seq", "left")
    created = (
        no_id.where(F.col("matched").isNull()).groupBy("key")
        .agg(F.min("seq").alias("created_seq"))
        .withColumn("created_id", F.lit(base) + F.col("created_seq"))
    )
    no_id_targets = no_id.join(created, "key", "left").select(
        "seq",
        F.least(F.col("matched"),
                F.when(F.col("created_seq") <= F.col("seq"), F.col("created_id"))).alias("target"))
    return with_id.select("seq", "target").unionByName(no_id_targets)


def publisher_ids(ok: DataFrame, lib: Library) -> tuple[DataFrame, DataFrame]:
    """Publisher id per accepted command (exact name), and the extended publishers table."""
    named = ok.where(F.col("publisher_name").isNotNull()).select("seq", "publisher_name")
    stored = lib.publishers.groupBy(F.col("name").alias("publisher_name")).agg(
        F.min("id_publisher").alias("stored_id"))
    base = id_base(lib.publishers, "id_publisher")
    new = (
        named.join(stored, "publisher_name", "left_anti").groupBy("publisher_name")
        .agg((F.lit(base) + F.min("seq")).alias("new_id"))
    )
    ids = (named.join(stored, "publisher_name", "left").join(new, "publisher_name", "left")
           .select("seq", F.coalesce("stored_id", "new_id").alias("id_publisher")))
    table = lib.publishers.unionByName(new.select(F.col("new_id").alias("id_publisher"),
                                                  F.col("publisher_name").alias("name")))
    return ids, table


def all_authors(ok: DataFrame, lib: Library) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Per (seq, name) of the author lists its place; the extended authors table; which command created each new name."""
    lists = ok.where(F.col("authors").isNotNull()).select("seq", "authors")
    names = (
        lists.select("seq", F.posexplode("authors").alias("pos", "author_name"))
        .groupBy("seq", "author_name").agg(F.min("pos").alias("pos"))
    )
    stride = int((lists.agg(F.max(F.size("authors"))).first()[0] or 0) + 1)
    base = id_base(lib.authors, "id_author")
    exact = lib.authors.select(F.col("full_name").alias("author_name")).distinct()
    first_mention = (
        names.join(exact, "author_name", "left_anti").groupBy("author_name")
        .agg(F.min(F.struct("seq", "pos")).alias("first"))
        .select("author_name", F.col("first.seq").alias("created_seq"),
                (F.lit(base) + F.col("first.seq") * F.lit(stride) + F.col("first.pos")).alias("created_id"))
    )
    authors = lib.authors.unionByName(first_mention.select(
        F.col("created_id").alias("id_author"), F.col("author_name").alias("full_name")))
    return names, authors, first_mention


def _authors(ok: DataFrame, targets: DataFrame, lib: Library) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Per (seq, name): linked author; extended authors table; replaced book_authors."""
    lists = ok.where(F.col("authors").isNotNull()).select("seq", "authors")
    names, authors, first_mention = all_authors(ok, lib)
    lowest = authors.groupBy(F.lower("full_name").alias("key")).agg(
        F.min("id_author").alias("id_author"))
    linked = (
        names.withColumn("key", F.lower("author_name")).join(lowest, "key")
        .join(authors.select("id_author", F.col("full_name").alias("linked_name")), "id_author")
        .join(first_mention.select("author_name", "created_seq"), "author_name", "left")
        .select("seq", "author_name", "linked_name", "id_author",
                F.coalesce(F.col("created_seq") == F.col("seq"), F.lit(False)).alias("created"))
    )
    last_list = (lists.join(targets, "seq").groupBy("target").agg(F.max("seq").alias("seq")))
    new_links = (last_list.join(linked, "seq")
                 .select(F.col("target").alias("id_book"), "id_author").distinct())
    links = (lib.book_authors.join(last_list.select(F.col("target").alias("id_book")), "id_book", "left_anti")
             .unionByName(new_links))
    return linked.drop("id_author"), authors, links


def _holdings(ok: DataFrame, targets: DataFrame, lib: Library) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Per (seq, branch) state after the command; new inventory and book_faculty."""
    entries = (
        ok.where(F.col("branch_faculties").isNotNull()).join(targets, "seq")
        .select("seq", F.col("target").alias("id_book"), F.posexplode("branch_faculties").alias("pos", "e"))
        .groupBy("seq", "id_book", F.col("e.branch_id").alias("id_branch"))
        .agg(F.max_by("e", "pos").alias("e"), F.max("pos").alias("pos"), F.min("e.copies_count").alias("lowest"))
        .select("seq", "id_book", "id_branch", "pos", "lowest", F.col("e.copies_count").alias("copies"),
                F.array_sort(F.array_distinct(F.col("e.faculty_ids"))).alias("ids"))
    )
    pair = ["id_book", "id_branch"]
    stored = lib.inventory.groupBy(*pair).agg(
        F.sum("times_issued").cast("int").alias("stored_times"), F.min("id_inventory").alias("stored_inv"))
    # A zero entry deletes the stock row even when a later entry of the same list sets it again.
    first_delete = entries.where(F.col("lowest") <= 0).groupBy(*pair).agg(F.min("seq").alias("deleted_at"))
    kept = F.col("stored_times").isNotNull() & (F.col("deleted_at").isNull() | (F.col("deleted_at") > F.col("seq")))
    state = (
        entries.join(stored, pair, "left").join(first_delete, pair, "left")
        .select("seq", *pair, "pos", "stored_inv",
                F.when(F.col("copies") > 0, F.col("copies")).alias("copies_count"),
                F.when(F.col("copies") > 0, F.when(kept, F.col("stored_times")).otherwise(F.lit(0)))
                .alias("times_issued"),
                F.when(F.col("copies") > 0, F.col("ids")).otherwise(F.array().cast("array<bigint>"))
                .alias("faculty_ids"))
    )
    rows = state.select("seq", "id_branch", "copies_count", "times_issued", "faculty_ids")
    last = state.groupBy(*pair).agg(F.max_by(F.struct("seq", "pos", "stored_inv", "copies_count",
                                                      "times_issued", "faculty_ids"), "seq").alias("s"))
    stride = int((ok.agg(F.max(F.size("branch_faculties"))).first()[0] or 0) + 1)
    base = id_base(lib.inventory, "id_inventory")
    new_stock = last.where(F.col("s.copies_count").isNotNull()).select(
        F.coalesce(F.col("s.stored_inv"), F.lit(base) + F.col("s.seq") * F.lit(stride) + F.col("s.pos"))
        .alias("id_inventory"),
        *pair, F.col("s.copies_count").alias("copies_count"), F.col("s.times_issued").alias("times_issued"))
    touched = last.select(*pair)
    inventory = lib.inventory.join(touched, pair, "left_anti").unionByName(new_stock)
    new_links = last.select(*pair, F.explode("s.faculty_ids").alias("id_faculty"))
    book_faculty = lib.book_faculty.join(touched, pair, "left_anti").unionByName(new_links)
    return rows, inventory, book_faculty


def apply_book_commands(lib: Library) -> BookBatch:
    """Apply all book commands of the log, all or nothing per command."""
    cmds = materialize(_outcomes(lib))
    ok = cmds.where(F.col("outcome") == OK)
    targets = materialize(_resolve_targets(ok, lib.books, id_base(lib.books, "id_book", ok.select("id_book"))))
    publisher_of, publishers = publisher_ids(ok, lib)
    book_rows = (
        ok.join(targets, "seq").join(publisher_of, "seq", "left")
        .select("seq", F.col("target").alias("id_book"), "title", "publication_year", "pages_count",
                "illustrations_count", "price", "publisher_name", "id_publisher")
    )
    last_rows = book_rows.groupBy("id_book").agg(F.max_by(F.struct(*book_rows.columns), "seq").alias("r"))
    books = (
        lib.books.join(last_rows.select("id_book"), "id_book", "left_anti")
        .unionByName(last_rows.select("id_book", "r.title", "r.publication_year", "r.pages_count",
                                      "r.illustrations_count", "r.price", "r.id_publisher"))
    )
    author_rows, authors, book_authors = _authors(ok, targets, lib)
    holding_rows, inventory, book_faculty = _holdings(ok, targets, lib)
    outcomes = cmds.join(targets, "seq", "left").select(
        "seq", "outcome", F.when(F.col("outcome") == OK, F.col("target")).alias("id_book"))
    new = lib.with_tables(books=books, publishers=publishers, authors=authors, book_authors=book_authors,
                          inventory=inventory, book_faculty=book_faculty)
    return BookBatch(new, outcomes, book_rows.drop("id_publisher"), author_rows, holding_rows)
