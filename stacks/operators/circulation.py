"""Circulation: issues, returns, loan requests and their approval, in command order.

All state that a circulation command reads or writes belongs to one
(book, branch) pair: its stock row (the lowest ``id_inventory`` of the
pair), the loans on it and the requests for it.  A return names a loan and
a decision names a request, and both resolve to that row's pair.  So the
log is partitioned by pair with a shuffle, and within a pair the commands
go by in order in a Python worker: a refused take can make a later return
fail, which no running sum can express.  Pairs are independent, so the fold
runs in parallel across the cluster.

Only the state a pair needs enters the fold: its stock row, its open
loans, its pending requests, and the loans and requests that commands
name.  Closed history stays out, and a row leaves the fold once it is closed
and no later command names it.

Logs of issues, of returns after all issues, or of requests alone need no
order beyond counts and minima: ``circulation_sets`` answers them with joins
and aggregates.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..model import NOT_FOUND, Library
from ..plans.ids import id_base
from ..session import materialize
from .circulation_fold import COMMAND, LOAN, OUT_SCHEMA, REQUEST, STOCK, fold_rows
from .commands import prepare_commands

CIRCULATION_KINDS = ("issue", "return", "request", "decision")
PAIR = ["id_book", "id_branch"]

_CMD_COLUMNS = (
    "seq", "phase", "kind", "ts", "actor_id", "actor_role", "actor_faculty", "request_type", "status",
    "loan_id", "loan_seq", "request_id", "request_seq",
)
#: The tables that circulation changes, with their ids.
STATE_KEYS = {"inventory": "id_inventory", "book_loans": "id_loan", "loan_requests": "id_request"}

#: Outcome of a command that arrives after a later one of the same (book, branch) was applied.
LATE = "late"


@dataclass(frozen=True)
class Circulation:
    library: Library
    outcomes: DataFrame   # seq, kind, outcome, id_new, id_ref
    newest: DataFrame     # id_book, id_branch, last_seq: the highest seq applied per pair
    changed: dict[str, DataFrame]   # the new and changed rows of each table


def named_rows(rows: DataFrame, id_col: str, ids: DataFrame) -> DataFrame:
    """The distinct rows whose id is in ``ids``: filtered first, so only they are de-duplicated."""
    return rows.join(ids.select(F.col(ids.columns[0]).alias(id_col)).distinct(), id_col, "left_semi").distinct()


def stock_rows(lib: Library, keys: DataFrame) -> DataFrame:
    """The stock row that circulation uses for each (book, branch) of ``keys``: the one with the lowest id."""
    return (lib.inventory.join(keys, PAIR, "left_semi").groupBy(*PAIR)
            .agg(F.min_by(F.struct("id_inventory", "copies_count", "times_issued"), "id_inventory").alias("s"))
            .select(*PAIR, "s.id_inventory", "s.copies_count", "s.times_issued"))


def _times_named(cmds: DataFrame, column: str) -> DataFrame:
    return cmds.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("uses"))


def _resolve_pairs(cmds: DataFrame, loans: DataFrame, requests: DataFrame) -> DataFrame:
    """(book, branch) of each command; commands whose loan or request is unknown get no row."""
    direct = cmds.where(F.col("kind").isin("issue", "request")).select(
        "seq", F.col("book_id").alias("id_book"), F.col("branch_id").alias("id_branch"))
    request_cmds = direct.join(cmds.where(F.col("kind") == "request").select("seq"), "seq", "left_semi")
    decisions = cmds.where(F.col("kind") == "decision")
    by_id_cmds = decisions.where(F.col("request_id").isNotNull())
    by_id = by_id_cmds.join(
        named_rows(requests, "id_request", by_id_cmds.select("request_id"))
        .select(F.col("id_request").alias("request_id"), *PAIR), "request_id").select("seq", *PAIR)
    by_seq = decisions.where(F.col("request_id").isNull()).select("seq", "request_seq").join(
        request_cmds.withColumnRenamed("seq", "request_seq"), "request_seq").select("seq", *PAIR)
    decision_pairs = by_id.unionByName(by_seq)
    creators = direct.join(cmds.where(F.col("kind") == "issue").select("seq"), "seq", "left_semi") \
        .unionByName(decision_pairs)
    returns = cmds.where(F.col("kind") == "return")
    ret_id_cmds = returns.where(F.col("loan_id").isNotNull())
    ret_by_id = ret_id_cmds.join(
        named_rows(loans, "id_loan", ret_id_cmds.select("loan_id"))
        .select(F.col("id_loan").alias("loan_id"), *PAIR), "loan_id").select("seq", *PAIR)
    ret_by_seq = returns.where(F.col("loan_id").isNull()).select("seq", "loan_seq").join(
        creators.withColumnRenamed("seq", "loan_seq"), "loan_seq").select("seq", *PAIR)
    return direct.unionByName(decision_pairs).unionByName(ret_by_id).unionByName(ret_by_seq)


def run_circulation(lib: Library, kinds: tuple[str, ...] = CIRCULATION_KINDS,
                    phases: dict[str, int] | None = None, prior: DataFrame | None = None,
                    bases: tuple[int, int] | None = None, newest: DataFrame | None = None) -> Circulation:
    """Apply circulation commands of ``kinds`` in (phase, seq) order against the library.

    ``phases`` orders kinds before seq: {"issue": 0, "return": 1} applies
    every issue of the log before any return.  ``prior`` holds the outcomes
    (seq, kind, id_new) of commands applied in earlier runs over the same
    log: their seqs are skipped, and ``loan_seq`` / ``request_seq`` naming
    them resolve to the rows they created.  ``bases`` fixes the id bases of
    new loans and requests, so runs over consecutive slices of a log give
    the ids a single run would.  ``newest`` holds the highest seq applied
    earlier per (book, branch): a command at or below it isn't applied and
    gets the outcome ``late``; commands of other pairs don't matter to it.
    """
    phases = phases or {}
    phase = F.lit(0)
    for kind, p in phases.items():
        phase = F.when(F.col("kind") == kind, F.lit(p)).otherwise(phase)
    cmds = prepare_commands(lib, kinds).select(
        "pre_outcome", "book_id", "branch_id", *[c for c in _CMD_COLUMNS if c != "phase"]
    ).withColumn("phase", phase)
    if prior is not None:
        cmds = cmds.join(prior.select("seq"), "seq", "left_anti")
        made_loans = prior.where(F.col("kind").isin("issue", "decision") & F.col("id_new").isNotNull()).select(
            F.col("seq").alias("loan_seq"), F.col("id_new").alias("prior_loan"))
        made_requests = prior.where((F.col("kind") == "request") & F.col("id_new").isNotNull()).select(
            F.col("seq").alias("request_seq"), F.col("id_new").alias("prior_request"))
        cmds = (cmds.join(made_loans, "loan_seq", "left")
                .join(made_requests, "request_seq", "left")
                .withColumn("loan_id", F.coalesce("loan_id", "prior_loan"))
                .withColumn("request_id", F.coalesce("request_id", "prior_request"))
                .drop("prior_loan", "prior_request"))
    loans = lib.book_loans
    requests = lib.loan_requests

    ready = cmds.where(F.col("pre_outcome").isNull())
    pairs = _resolve_pairs(ready, loans, requests)
    if newest is not None:
        pairs = materialize(pairs)
        late = pairs.join(newest, PAIR).where(F.col("seq") <= F.col("last_seq")).select("seq").distinct()
        cmds = (cmds.join(late.withColumn("is_late", F.lit(True)), "seq", "left")
                .withColumn("pre_outcome", F.coalesce("pre_outcome", F.when(F.col("is_late"), F.lit(LATE)))).drop("is_late"))
        ready = cmds.where(F.col("pre_outcome").isNull())
    placed = materialize(ready.join(pairs, "seq"))
    keys = placed.select(*PAIR).distinct()

    stock = stock_rows(lib, keys)
    # Only open loans and pending requests of the touched pairs, plus the rows
    # commands name, enter the fold; filters run before de-duplication.
    named_loans = placed.where(F.col("loan_id").isNotNull()).select("loan_id")
    open_loans = loans.where(F.col("returned_at").isNull()).join(keys, PAIR, "left_semi")
    pair_loans = open_loans.unionByName(named_rows(loans, "id_loan", named_loans)).distinct()
    named_requests = placed.where(F.col("request_id").isNotNull()).select("request_id")
    pending = requests.where(F.col("status") == "pending").join(keys, PAIR, "left_semi")
    requesters = lib.app_users.select("id_user", F.col("id_faculty").alias("requester_faculty"))
    pair_requests = (
        pending.unionByName(named_rows(requests, "id_request", named_requests))
        .distinct().join(requesters, "id_user", "left")
    )

    if bases is None:
        bases = (id_base(lib.book_loans, "id_loan"), id_base(lib.loan_requests, "id_request"))
    # How many commands name each row, so that the fold can let go of it after the last one.
    pair_loans = pair_loans.join(_times_named(placed, "loan_id").withColumnRenamed("loan_id", "id_loan"), "id_loan", "left")
    pair_requests = pair_requests.join(
        _times_named(placed, "request_id").withColumnRenamed("request_id", "id_request"), "id_request", "left")
    made = _times_named(placed.select(F.when(F.col("kind") == "return", F.when(F.col("loan_id").isNull(), F.col("loan_seq")))
                                      .when(F.col("request_id").isNull(), F.col("request_seq")).alias("seq")), "seq")
    command_rows = placed.join(made, "seq", "left").select(*PAIR, *_CMD_COLUMNS, "uses", F.lit(COMMAND).alias("source"))
    both = _pair_state(stock, pair_loans, pair_requests).unionByName(command_rows, allowMissingColumns=True)

    # Cluster by pair with one shuffle, sort state before commands, and fold
    # many pairs per Python call.  The fold feeds outcomes and three tables, so
    # its output is written once.
    changes = materialize(
        both.repartition(*PAIR).sortWithinPartitions(*PAIR, "source", "phase", "seq")
        .mapInArrow(lambda batches: fold_rows(batches, *bases), OUT_SCHEMA))
    reached = placed.groupBy(*PAIR).agg(F.max("seq").alias("last_seq"))
    rows = lambda kind, table: changes.where(F.col("row_kind") == kind).select(*lib.table(table).columns)
    changed = {"inventory": rows("stock", "inventory"), "book_loans": rows("loan", "book_loans"),
               "loan_requests": rows("request", "loan_requests")}
    return assemble(lib, cmds, changes.where(F.col("row_kind") == "outcome"), changed, reached)


def _pair_state(stock: DataFrame, loans: DataFrame, requests: DataFrame) -> DataFrame:
    s = stock.select(*PAIR, "id_inventory", "copies_count", "times_issued", F.lit(STOCK).alias("source"))
    lo = loans.select(*PAIR, "id_loan", "id_user", "id_faculty", "issued_at", "returned_at",
                      "uses", F.lit(LOAN).alias("source"))
    r = requests.select(*PAIR, "id_request", "id_user", "id_faculty", "request_type", "status", "created_at",
                        "approved_at", "approved_by", "requester_faculty", "uses", F.lit(REQUEST).alias("source"))
    return s.unionByName(lo, allowMissingColumns=True).unionByName(r, allowMissingColumns=True)


def assemble(lib: Library, cmds: DataFrame, decided: DataFrame, changed: dict[str, DataFrame], newest: DataFrame) -> Circulation:
    """The library after ``changed``, and one outcome per command; commands nothing was decided on name no known row."""
    outcomes = (
        cmds.select("seq", "kind", "pre_outcome").join(decided.select("seq", "outcome", "id_new", "id_ref"), "seq", "left")
        .select("seq", "kind", F.coalesce("pre_outcome", "outcome", F.lit(NOT_FOUND)).alias("outcome"), "id_new", "id_ref"))
    return Circulation(with_changes(lib, changed), outcomes, newest, changed)


def with_changes(lib: Library, changed: dict[str, DataFrame]) -> Library:
    """``lib`` with new and changed rows in place of the stored ones; re-delivered loans and requests become one row."""
    tables = {}
    for name, rows in changed.items():
        key, table = STATE_KEYS[name], lib.table(name)
        kept = (table if name == "inventory" else table.distinct()).join(rows.select(key), key, "left_anti")
        tables[name] = kept.select(*table.columns).unionByName(rows.select(*table.columns))
    return lib.with_tables(**tables)


def decide_requests(lib: Library) -> Circulation:
    """Decision commands, applied after every request command of the log."""
    return run_circulation(lib, ("request", "decision"), {"request": 0, "decision": 1})


def replay_circulation(lib: Library) -> Circulation:
    """Issues, returns, requests and decisions of the log in one seq order."""
    return run_circulation(lib, CIRCULATION_KINDS)
