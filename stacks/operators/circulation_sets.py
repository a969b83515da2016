"""Circulation commands of one kind, answered by counts and minima instead of in turn.

* Of the issues for a (book, branch), as many succeed as it has copies: a
  running count over ``seq``, taken in two levels so that many tasks share a
  busy pair.
* When all returns follow all issues, the first allowed return of a loan
  closes it and later ones find it returned.
* When stock and loans stand still, the first request of a user for a pair
  and type is accepted and later ones repeat it.

Each job gives the outcomes and tables that applying its commands one by
one would.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..model import (ALREADY_RETURNED, DUPLICATE_PENDING, FORBIDDEN, NO_ACTIVE_LOAN, NO_COPIES, NOT_FOUND,
                     NOT_STOCKED, OK, Library)
from ..plans.ids import id_base
from ..plans.ranking import running_count
from ..session import materialize
from .circulation import PAIR, Circulation, assemble, named_rows, stock_rows
from .commands import prepare_commands


def _no_id(name: str) -> Column:
    return F.lit(None).cast("bigint").alias(name)


def issue_loans(lib: Library) -> Circulation:
    """Issue commands only: check stock, add loans, take copies off the shelf."""
    cmds = prepare_commands(lib, ("issue",))
    issued = _issued(lib, cmds)
    changed = {"inventory": _stock_after(lib, _moves(issued, -1, 1)), "book_loans": _new_loans(issued)}
    return assemble(lib, cmds, issued, changed, _reached(issued))


def return_loans(lib: Library) -> Circulation:
    """Return commands, applied after every issue command of the log."""
    cmds = prepare_commands(lib, ("issue", "return"))
    issued = _issued(lib, cmds)
    returns = _ready(cmds, "return").withColumn(
        "id_loan", F.coalesce("loan_id", F.lit(id_base(lib.book_loans, "id_loan")) + F.col("loan_seq")))
    stored = named_rows(lib.book_loans, "id_loan", returns.where("id_loan IS NOT NULL").select("id_loan"))
    new = _new_loans(issued)
    loans = stored.unionByName(new)
    found = returns.select("seq", "ts", "actor_id", "actor_role", "id_loan").join(loans, "id_loan", "left")
    refusal = (F.when(F.col("id_book").isNull(), NOT_FOUND)
               .when(~F.col("actor_id").eqNullSafe(F.col("id_user")) & ~F.col("actor_role").eqNullSafe("admin"), FORBIDDEN)
               .when(F.col("returned_at").isNotNull(), ALREADY_RETURNED))
    found = materialize(found.withColumn("refusal", refusal))
    closing = found.where("refusal IS NULL").groupBy("id_loan").agg(F.min_by(F.struct("seq", "ts"), "seq").alias("first"))
    closing = closing.select("id_loan", F.col("first.seq").alias("closing_seq"), F.col("first.ts").alias("closed_at"))
    judged = materialize(found.join(closing, "id_loan", "left").withColumn(
        "outcome", F.coalesce("refusal", F.when(F.col("seq") == F.col("closing_seq"), OK).otherwise(ALREADY_RETURNED))))
    decided = issued.select("seq", "outcome", "id_new", "id_ref").unionByName(
        judged.select("seq", "outcome", _no_id("id_new"), F.when(F.col("id_book").isNotNull(), F.col("id_loan")).alias("id_ref")))

    closed = judged.where(F.col("outcome") == OK).select(
        "id_loan", "id_user", *PAIR, "id_faculty", "issued_at", F.col("closed_at").alias("returned_at"))
    changed_loans = closed.unionByName(new.join(closed.select("id_loan"), "id_loan", "left_anti"))
    moves = _moves(issued, -1, 1).unionByName(_moves(judged, 1, 0))
    changed = {"inventory": _stock_after(lib, moves), "book_loans": changed_loans}
    reached = issued.select(*PAIR, "seq").unionByName(judged.where("id_book IS NOT NULL").select(*PAIR, "seq"))
    return assemble(lib, cmds, decided, changed, _reached(reached))


def submit_requests(lib: Library) -> Circulation:
    """Request commands only; stock and loans are as stored."""
    cmds = prepare_commands(lib, ("request",))
    asked = _ready(cmds, "request").select(
        "seq", "ts", "request_type", F.col("actor_id").alias("id_user"), F.col("actor_faculty").alias("id_faculty"),
        F.col("book_id").alias("id_book"), F.col("branch_id").alias("id_branch"))
    keys, user = asked.select(*PAIR).distinct(), ["id_user", *PAIR]
    # Only users and pairs of the log are looked up among loans and requests.
    askers = asked.select(*user).distinct()
    holders = lib.book_loans.where("returned_at IS NULL").select(*user).join(askers, user, "left_semi").distinct()
    waiting = (lib.loan_requests.where(F.col("status") == "pending").select(*user, "request_type")
               .join(askers, user, "left_semi").distinct())
    take = F.col("request_type") == "take"
    refusal = (F.when(take & F.col("id_inventory").isNull(), NOT_STOCKED)
               .when(take & (F.col("copies_count") <= 0), NO_COPIES)
               .when((F.col("request_type") == "return") & F.col("holds").isNull(), NO_ACTIVE_LOAN)
               .when(F.col("waits").isNotNull(), DUPLICATE_PENDING))
    seen = materialize(
        asked.join(stock_rows(lib, keys), PAIR, "left")
        .join(holders.withColumn("holds", F.lit(True)), user, "left")
        .join(waiting.withColumn("waits", F.lit(True)), [*user, "request_type"], "left")
        .select(*asked.columns, refusal.alias("refusal")))
    first = seen.where("refusal IS NULL").groupBy(*user, "request_type").agg(F.min("seq").alias("seq")).select(
        "seq", F.lit(True).alias("is_first"))
    base = id_base(lib.loan_requests, "id_request")
    judged = materialize(seen.join(first, "seq", "left").withColumn(
        "outcome", F.coalesce("refusal", F.when(F.col("is_first"), OK).otherwise(DUPLICATE_PENDING)))
        .withColumn("id_new", F.when(F.col("outcome") == OK, F.lit(base) + F.col("seq"))).withColumn("id_ref", _no_id("id_ref")))
    new = judged.where(F.col("outcome") == OK).select(
        F.col("id_new").alias("id_request"), *user, "id_faculty", "request_type", F.lit("pending").alias("status"),
        F.col("ts").alias("created_at"), F.lit(None).cast("timestamp_ntz").alias("approved_at"), _no_id("approved_by"))
    return assemble(lib, cmds, judged, {"loan_requests": new}, _reached(judged))


def _ready(cmds: DataFrame, kind: str) -> DataFrame:
    return cmds.where((F.col("kind") == kind) & F.col("pre_outcome").isNull())


def _issued(lib: Library, cmds: DataFrame) -> DataFrame:
    """Issue commands with their outcome and new loan."""
    asked = _ready(cmds, "issue").select(
        "seq", "ts", F.col("actor_id").alias("id_user"), F.col("actor_faculty").alias("id_faculty"),
        F.col("book_id").alias("id_book"), F.col("branch_id").alias("id_branch"))
    counted = running_count(asked, PAIR, "seq", "turn").join(stock_rows(lib, asked.select(*PAIR).distinct()), PAIR, "left")
    outcome = (F.when(F.col("id_inventory").isNull(), NOT_STOCKED)
               .when(F.col("turn") <= F.col("copies_count"), OK).otherwise(NO_COPIES))
    base = id_base(lib.book_loans, "id_loan")
    return materialize(counted.select(
        *asked.columns, outcome.alias("outcome"), F.when(outcome == OK, F.lit(base) + F.col("seq")).alias("id_new"),
        _no_id("id_ref")))


def _new_loans(issued: DataFrame) -> DataFrame:
    return issued.where(F.col("outcome") == OK).select(
        F.col("id_new").alias("id_loan"), "id_user", *PAIR, "id_faculty", F.col("ts").alias("issued_at"),
        F.lit(None).cast("timestamp_ntz").alias("returned_at"))


def _moves(judged: DataFrame, copies: int, times: int) -> DataFrame:
    """What each successful command adds to its stock row."""
    return judged.where(F.col("outcome") == OK).select(*PAIR, F.lit(copies).alias("copies"), F.lit(times).alias("times"))


def _stock_after(lib: Library, moves: DataFrame) -> DataFrame:
    sums = moves.groupBy(*PAIR).agg(F.sum("copies").alias("copies"), F.sum("times").alias("times"))
    return stock_rows(lib, sums.select(*PAIR)).join(sums, PAIR).select(
        "id_inventory", *PAIR, (F.col("copies_count") + F.col("copies")).cast("int").alias("copies_count"),
        (F.col("times_issued") + F.col("times")).cast("int").alias("times_issued"))


def _reached(judged: DataFrame) -> DataFrame:
    return judged.groupBy(*PAIR).agg(F.max("seq").alias("last_seq"))
