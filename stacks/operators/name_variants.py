"""Merging branches, authors and accounts that were entered more than once.

Two rows are the same if their names (for accounts, e-mail addresses) are
equal once trimmed and lowercased; blank ones equal nothing.  The row with
the lowest id stays as stored, and whatever named another one names it
afterwards: links that become equal are stored once, and stock rows of the
same book and branch are added up.  Merging the result again changes nothing.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import blank_to_null
from ..model import Library
from ..plans.components import connected_components
from ..plans.sizing import broadcast_if_small
from ..session import materialize
from .cleaning import BROADCAST_IDS, HIGHEST_COUNT

#: Merged tables with their id, the text that tells rows apart, and the columns of other tables that name them.
MERGED = {
    "branches": ("id_branch", "name", {t: ["id_branch"] for t in ("inventory", "book_faculty", "book_loans", "loan_requests")}),
    "authors": ("id_author", "full_name", {"book_authors": ["id_author"]}),
    "app_users": ("id_user", "email", {"book_loans": ["id_user"], "loan_requests": ["id_user", "approved_by"]}),
}
CHANGED = (*MERGED, "book_authors", "inventory", "book_faculty", "book_loans", "loan_requests")
#: Rows of these tables that share their id are copies.
_COPIED = {"book_loans": "id_loan", "loan_requests": "id_request"}


@dataclass(frozen=True)
class Merge:
    library: Library
    dropped: DataFrame  # table_name, old_id, kept_id, references_moved


def merge_name_variants(lib: Library) -> Merge:
    """The library with one row per branch, author and account, and what became of the others."""
    tables = {name: lib.table(name) for name in CHANGED}
    reports = []
    for name, (key, text, references) in MERGED.items():
        moves = materialize(_moves(lib.table(name), key, text))
        small = broadcast_if_small(moves, BROADCAST_IDS)
        tables[name] = tables[name].join(small.select(F.col("old_id").alias(key)), key, "left_anti").select(*tables[name].columns)
        counts = []
        for child, columns in references.items():
            counts.append(_named(lib.table(child), child, columns, small))
            for column in columns:
                tables[child] = _moved(tables[child], column, small)
        total = reduce(DataFrame.unionByName, counts).groupBy("old_id").agg(F.sum("n").alias("n"))
        reports.append(moves.join(total, "old_id", "left").select(
            F.lit(name).alias("table_name"), "old_id", "kept_id", F.coalesce("n", F.lit(0)).alias("references_moved")))
    for links in ("book_authors", "book_faculty"):
        tables[links] = tables[links].distinct()
    tables["inventory"] = _one_stock_row(tables["inventory"])
    return Merge(lib.with_tables(**tables), reduce(DataFrame.unionByName, reports))


def _moves(table: DataFrame, key: str, text: str) -> DataFrame:
    """(old_id, kept_id) of the rows that go."""
    named = table.select(F.col(key).alias("a"), F.lower(blank_to_null(F.col(text))).alias("text")).where("a IS NOT NULL AND text IS NOT NULL")
    links = named.join(named.groupBy("text").agg(F.min("a").alias("b")), "text").select("a", "b")
    return connected_components(links).toDF("old_id", "kept_id")


def _moved(rows: DataFrame, column: str, moves: DataFrame) -> DataFrame:
    target = rows.join(moves, F.col(column) == F.col("old_id"), "left")
    return target.withColumn(column, F.coalesce("kept_id", column)).select(*rows.columns)


def _named(rows: DataFrame, table: str, columns: list[str], moves: DataFrame) -> DataFrame:
    """How many different rows name each id that goes; a row that names it twice counts once."""
    same = [_COPIED[table]] if table in _COPIED else rows.columns
    named = rows.select(F.struct(*same).alias("row"), F.explode(F.array_distinct(F.array(*columns))).alias("old_id"))
    return named.join(moves, "old_id", "left_semi").distinct().groupBy("old_id").agg(F.count(F.lit(1)).alias("n"))


def _one_stock_row(stock: DataFrame) -> DataFrame:
    """Add up the stock rows of each book and branch; rows without either stay apart."""
    placed = F.col("id_book").isNotNull() & F.col("id_branch").isNotNull()
    total = lambda c: F.least(F.sum(c), F.lit(HIGHEST_COUNT)).cast("int").alias(c)
    merged = stock.where(placed).groupBy("id_book", "id_branch").agg(
        F.min("id_inventory").alias("id_inventory"), total("copies_count"), total("times_issued"))
    return merged.unionByName(stock.where(~placed)).select(*stock.columns)
