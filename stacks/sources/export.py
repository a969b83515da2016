"""Nested JSON documents for downstream services.

Two document families: one per book, with its distinct borrower count and
the borrowers (name, email, faculty on the loan, loans), and one per
branch, with its stock rows.  Amounts go through Spark's VARIANT type so
that decimals are written without trailing zeros (10.00 as 10, 10.50 as
10.5).

A document is built from one group of rows, and a book lent to a large
share of all users would make one enormous row.  Documents are therefore
cut into parts of at most ``part_size`` entries: a key with more entries
gets several documents, numbered ``part`` of ``parts``, each built from a
bounded slice of its entries (entries are spread over parts by a hash of
their id, so no ranking window over a hot key is needed).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..model import Library
from ..operators.activity import book_student_count, book_student_loans
from ..operators.holdings import branch_inventory

PART_SIZE = 10_000


def _parted(entries: DataFrame, key: str, spread: str, part_size: int) -> DataFrame:
    sizes = entries.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return (
        entries.join(sizes, key)
        .withColumn("parts", F.greatest(F.lit(1), F.ceil(F.col("n") / F.lit(part_size))).cast("int"))
        .withColumn("part", F.pmod(F.xxhash64(spread), F.col("parts")).cast("int"))
    )


def book_documents(lib: Library, part_size: int = PART_SIZE) -> DataFrame:
    """(id_book, part, parts, document): borrowers per book as JSON."""
    books = book_student_count(lib).join(lib.books.select("id_book", "price"), "id_book")
    borrowers = _parted(book_student_loans(lib, ordered=False), "id_book", "id_user", part_size)
    grouped = borrowers.groupBy("id_book", "part", "parts").agg(
        F.array_sort(F.collect_list(F.struct("full_name", "id_user", "email", "faculty_name", "loans_count")))
        .alias("borrowers"))
    docs = books.join(grouped, "id_book", "left").select(
        "id_book", F.coalesce("part", F.lit(0)).alias("part"), F.coalesce("parts", F.lit(1)).alias("parts"),
        F.struct(
            "id_book", "title", F.col("price").cast("variant").alias("price"), "students_count",
            F.coalesce("part", F.lit(0)).alias("part"), F.coalesce("parts", F.lit(1)).alias("parts"),
            F.coalesce("borrowers", F.array()).alias("borrowers"),
        ).alias("doc"))
    return docs.select("id_book", "part", "parts",
                       F.to_json("doc", {"ignoreNullFields": "false"}).alias("document"))


def branch_documents(lib: Library, part_size: int = PART_SIZE) -> DataFrame:
    """(id_branch, part, parts, document): stock rows per branch as JSON."""
    stock = _parted(branch_inventory(lib, ordered=False), "id_branch", "id_inventory", part_size)
    grouped = stock.groupBy("id_branch", "part", "parts").agg(
        F.array_sort(F.collect_list(F.struct("title", "id_inventory", "id_book", "copies_count", "times_issued")))
        .alias("stock"))
    docs = lib.branches.join(grouped, "id_branch", "left").select(
        "id_branch", F.coalesce("part", F.lit(0)).alias("part"), F.coalesce("parts", F.lit(1)).alias("parts"),
        F.struct("id_branch", "name", F.coalesce("part", F.lit(0)).alias("part"),
                 F.coalesce("parts", F.lit(1)).alias("parts"),
                 F.coalesce("stock", F.array()).alias("stock")).alias("doc"))
    return docs.select("id_branch", "part", "parts",
                       F.to_json("doc", {"ignoreNullFields": "false"}).alias("document"))


def export_documents(documents: DataFrame, target: str) -> None:
    """Write one JSON document per line into the new folder ``target``."""
    documents.select("document").write.mode("errorifexists").text(target)
