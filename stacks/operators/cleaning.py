"""Loading raw tables under the schema's rules.

Parquet keeps whatever it is given; this load does what a database would.
Tables are judged parents before children: a row that breaks a check is
rejected, so is one that refers to a missing or rejected parent, and rows that
share a key are merged into the one with the lowest id.  Children of a merged
row move to the one that stays, before they are compared themselves.

Large child tables are never shuffled against their parents: the few
references that do not lead to an accepted row as they are get collected
first, and only those are joined back.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..model import PRIMARY_KEYS, Library
from ..plans.sizing import broadcast_if_small
from ..session import materialize
from .quality import NOT_NULL, REFERENCES, UNIQUE_KEYS, broken_rules

REJECTED_CHECK = "rejected_check"
REJECTED_REFERENCE = "rejected_reference"
MERGED = "merged"
#: Tables in an order that has parents before children.
LOAD_ORDER = ("faculties", "branches", "publishers", "authors", "app_users", "books", "book_authors", "inventory",
              "book_faculty", "book_loans", "loan_requests")
#: Counters of a merged row that are added to the row that stays.
ADDED_UP = {"inventory": ("copies_count", "times_issued")}
HIGHEST_COUNT = 2 ** 31 - 1
#: References that lead nowhere or elsewhere are broadcast up to this many different ids.
BROADCAST_IDS = 500_000


@dataclass(frozen=True)
class CleanLoad:
    library: Library
    quarantine: DataFrame  # table_name, row_key, outcome, content: the row as JSON


def clean_load(lib: Library) -> CleanLoad:
    """Split all tables into rows that keep every rule and a quarantine for the rest.

    Exact repeats of a row count once.  Rows that share a primary key but
    differ are merged like any others that share a key; the order of their
    content then decides which one stays.
    """
    clean: dict[str, DataFrame] = {}
    moved: dict[str, DataFrame] = {}
    refused = []
    for name in LOAD_ORDER:
        table = lib.table(name)
        judged = _judged(name, table, clean, moved)
        accepted = judged.where("_outcome is null").select(table.columns)
        refused.append(judged.where("_outcome is not null").select(
            F.lit(name).alias("table_name"), F.concat_ws("|", *(F.col("_stored")[k].cast("string") for k in PRIMARY_KEYS[name])).alias("row_key"),
            F.col("_outcome").alias("outcome"), F.to_json("_stored").alias("content")))
        clean[name] = accepted
        if len(PRIMARY_KEYS[name]) == 1:
            key = PRIMARY_KEYS[name][0]
            moved[name] = judged.where(F.col("_outcome") == MERGED).select(F.col("_stored")[key].alias("_old"), F.col("_kept")["key"][key].alias("_new"))
    return CleanLoad(lib.with_tables(**clean), reduce(DataFrame.unionByName, refused))


def _judged(name: str, table: DataFrame, clean: dict[str, DataFrame], moved: dict[str, DataFrame]) -> DataFrame:
    """Each different row once, as stored in ``_stored``, with moved references and its ``_outcome`` (null when accepted)."""
    rows = table.distinct().withColumn("_stored", F.struct(*table.columns))
    outcome: Column = F.lit(None).cast("string")
    if name in NOT_NULL:
        outcome = F.when(F.size(broken_rules(name)) > 0, REJECTED_CHECK)
    rows = rows.withColumn("_outcome", outcome)
    for child, column, parent, key in REFERENCES:
        if child == name:
            rows = _moved(rows, column, clean[parent].select(F.col(key).alias("_old")), moved[parent])
    rows = materialize(rows)
    passed = _merged(rows.where("_outcome is null"), name)
    if name in ADDED_UP:
        same = Window.partitionBy("_kept")
        passed = passed.withColumns({c: F.least(F.sum(c).over(same), F.lit(HIGHEST_COUNT)).cast("int") for c in ADDED_UP[name]})
    return materialize(passed.unionByName(rows.where("_outcome is not null"), allowMissingColumns=True))


def _moved(rows: DataFrame, column: str, accepted: DataFrame, moved: DataFrame) -> DataFrame:
    """Follow references to merged rows, and reject rows whose parent is missing or rejected."""
    used = rows.select(F.col(column).alias("_old")).where("_old is not null").distinct()
    astray = materialize(used.join(accepted, "_old", "left_anti").join(moved.distinct(), "_old", "left"))
    found = rows.join(broadcast_if_small(astray.withColumn("_astray", F.lit(True)), BROADCAST_IDS), rows[column] == F.col("_old"), "left")
    lost = F.col("_astray") & F.col("_new").isNull()
    return found.withColumns({
        "_outcome": F.when(F.col("_outcome").isNull() & lost, REJECTED_REFERENCE).otherwise(F.col("_outcome")),
        column: F.coalesce("_new", column)}).drop("_old", "_new", "_astray")


def _merged(rows: DataFrame, name: str) -> DataFrame:
    """Mark the rows that share a key with an accepted row of lower primary key; ``_kept`` names that row.

    The first row of all its keys is accepted, and all that share one with it
    are merged.  A row may be held back only by one that is itself merged
    through another key; such rows are looked at again without it.
    """
    stored = F.struct(*(F.col("_stored")[k].alias(k) for k in PRIMARY_KEYS[name]))
    waiting = rows.withColumn("_row", F.struct(stored.alias("key"), F.xxhash64("_stored").alias("hash")))
    groups = [Window.partitionBy(*key) for table, key in UNIQUE_KEYS if table == name]
    settled = []
    while True:
        first = reduce(Column.__and__, (F.min("_row").over(g) == F.col("_row") for g in groups))
        marked = waiting.withColumn("_first", F.when(first, F.col("_row")))
        kept = [F.min("_first").over(g) for g in groups]
        marked = materialize(marked.withColumn("_kept", F.least(*kept) if len(kept) > 1 else kept[0]).drop("_first"))
        settled.append(marked.where("_kept is not null"))
        waiting = marked.where("_kept is null").drop("_kept")
        if waiting.isEmpty():
            break
    done = reduce(DataFrame.unionByName, settled)
    return done.withColumn("_outcome", F.when(F.col("_kept") != F.col("_row"), MERGED)).drop("_row")
