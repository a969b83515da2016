"""Title resolution within a branch's stock.

A typed search names a book in one branch: the first stock row (in title
order, then stock id) whose title, trimmed and lowercased, equals the
trimmed, lowercased search; else the first whose title contains it; else
the book selected in the pick list, if the branch stocks it.  Blank text
skips both text matches.

The tiers are resolved one after another, and each later tier only sees
the searches the earlier ones left open.  Exact matches and selected ids are
equi-joins on (branch, key).  For substrings, titles are indexed by their
pieces of up to three characters: a search is compared only with the titles
of its branch that share its rarest piece.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import strip_text
from ..model import Library


def _key(text: Column) -> Column:
    return F.lower(strip_text(text))


def _stock(lib: Library) -> DataFrame:
    return (
        lib.inventory.join(lib.branches.select("id_branch"), "id_branch")
        .join(lib.books.select("id_book", "title"), "id_book")
        .select("id_branch", "id_inventory", "id_book", "title", _key(F.col("title")).alias("key"))
    )


def _first(candidates: DataFrame) -> DataFrame:
    return candidates.groupBy("search_id").agg(
        F.min(F.struct("title", "id_inventory", "id_book")).alias("m")
    ).select("search_id", F.col("m.id_book").alias("id_book"), F.col("m.title").alias("title"))


def _pieces(stock: DataFrame, asked: DataFrame) -> DataFrame:
    """Stock rows by the pieces of their titles.

    Titles are cut only into pieces as long as those that their branch is asked
    for: three characters, unless a search is shorter.
    """
    lengths = asked.groupBy("id_branch").agg(F.collect_set(F.length("piece")).alias("lengths"))
    cut = "array_distinct(flatten(transform(lengths, n -> transform(sequence(1, length(key)), i -> substring(key, i, n)))))"
    return stock.join(lengths, "id_branch").select("id_branch", "title", "id_inventory", "id_book", F.explode(F.expr(cut)).alias("piece"))


def _containing(searches: DataFrame, stock: DataFrame) -> DataFrame:
    """(id_branch, query, m): the first title of the branch that contains the search, where there is one."""
    pieces = "array_distinct(transform(sequence(1, greatest(length(query) - 2, 1)), i -> substring(query, i, 3)))"
    asked = searches.select("id_branch", "query").distinct().select("*", F.explode(F.expr(pieces)).alias("piece"))
    place = ["id_branch", "piece"]
    held = _pieces(stock, asked)
    # Counted before the join, most pieces of a branch are added up where they are read.
    counted = held.groupBy(*place).agg(F.count("*").alias("n")).join(asked.select(*place).distinct(), place, "left_semi")
    rarest = asked.join(counted, place, "left").groupBy("id_branch", "query").agg(
        F.min_by("piece", F.coalesce("n", F.lit(0))).alias("piece"), F.min(F.coalesce("n", F.lit(0))).alias("n")).where("n > 0").drop("n")
    found = rarest.join(held, place).where(_key(F.col("title")).contains(F.col("query")))
    return found.groupBy("id_branch", "query").agg(F.min(F.struct("title", "id_inventory", "id_book")).alias("m"))


def resolve_title(lib: Library, searches: DataFrame) -> DataFrame:
    """(search_id, id_branch, text, selected_id) -> (search_id, id_book, title, matched_by)."""
    stock = _stock(lib)
    s = searches.select("search_id", "id_branch", "selected_id",
                        _key(F.col("text")).alias("query"))
    typed = s.where(F.coalesce(F.length("query"), F.lit(0)) > 0)
    exact = _first(typed.join(stock, (typed["id_branch"] == stock["id_branch"]) & (typed["query"] == stock["key"]))
                   .select("search_id", "title", "id_inventory", "id_book"))
    open_typed = typed.join(exact.select("search_id"), "search_id", "left_anti")
    partial = open_typed.join(_containing(open_typed, stock), ["id_branch", "query"]).select("search_id", "m.id_book", "m.title")
    text_hits = exact.withColumn("matched_by", F.lit("exact")).unionByName(
        partial.withColumn("matched_by", F.lit("substring")))
    rest = s.join(text_hits.select("search_id"), "search_id", "left_anti")
    selected = _first(
        rest.join(stock, (rest["id_branch"] == stock["id_branch"]) & (rest["selected_id"] == stock["id_book"]))
        .select("search_id", "title", "id_inventory", "id_book")).withColumn("matched_by", F.lit("selected"))
    hits = text_hits.unionByName(selected)
    return s.select("search_id").join(hits, "search_id", "left").select(
        "search_id", "id_book", "title", "matched_by")
