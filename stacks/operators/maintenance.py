"""Bulk maintenance: guarded deletes, user registration and profile updates.

Each job takes the command log, keeps its own kind, and returns the new
tables together with one outcome per command.  Commands apply in ``seq``
order, each seeing the effects of earlier ones; the jobs here reach that
result without a sequential loop:

* A delete can only change the outcome of a later delete of the *same*
  id (it becomes ``not_found``).  Blocking references come from other
  tables that deletes of this kind never change.  So per id, the first
  command that passes its static checks succeeds and later ones find
  nothing: a grouped ``min(seq)`` and a join back.
* A registration collides with stored emails (static) and with earlier
  successful registrations of the same email: the first command per email
  that passes the remaining checks registers, again a grouped ``min``.
* A profile change never fails because of another one; the last accepted
  name and the last accepted password per user win (``max_by`` on seq).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..model import (FK_VIOLATION, NOT_FOUND, OK, PASSWORD_MISMATCH, RULE_VIOLATION,
                     UNIQUE_VIOLATION, Library)
from ..plans.ids import id_base
from .commands import prepare_commands


def _flag(keys: DataFrame, key: str, name: str) -> DataFrame:
    return keys.where(F.col(key).isNotNull()).select(key).distinct().withColumn(name, F.lit(True))


def _first_ok(cmds: DataFrame, key: str, passes: Column) -> DataFrame:
    """Per target id, the seq of the first command that passes ``passes``."""
    return cmds.where(passes).groupBy(key).agg(F.min("seq").alias("first_seq"))


def _delete_outcomes(cmds: DataFrame, target: str, blockers: list[tuple[str, DataFrame]]) -> DataFrame:
    """Outcomes of delete commands on ``target`` ids given ordered blocking checks.

    ``cmds`` holds ``seq``, ``pre_outcome``, ``target`` and ``exists``;
    ``blockers`` is a list of (outcome, frame of blocked ids) in check order.
    """
    out = cmds
    checks = [F.col("pre_outcome").isNotNull(), ~F.col("exists")]
    codes = [F.col("pre_outcome"), F.lit(NOT_FOUND)]
    for i, (code, ids) in enumerate(blockers):
        flag = f"_blocked{i}"
        blocked = _flag(ids.withColumnRenamed(ids.columns[0], target), target, flag)
        out = out.join(blocked, target, "left")
        checks.append(F.coalesce(F.col(flag), F.lit(False)))
        codes.append(F.lit(code))
    passes = F.lit(True)
    for c in checks:
        passes = passes & ~c
    first = _first_ok(out, target, passes)
    out = out.join(first, target, "left")
    outcome = None
    for c, code in zip(checks, codes):
        outcome = F.when(c, code) if outcome is None else outcome.when(c, code)
    outcome = outcome.when(F.col("seq") == F.col("first_seq"), F.lit(OK)).otherwise(F.lit(NOT_FOUND))
    return out.select("seq", target, outcome.alias("outcome"))


def _with_exists(cmds: DataFrame, target: str, table: DataFrame, table_key: str) -> DataFrame:
    existing = _flag(table.select(F.col(table_key).alias(target)), target, "exists")
    return cmds.join(existing, target, "left").withColumn("exists", F.coalesce("exists", F.lit(False)))


def _named(cmds: DataFrame, key: str, *tables: DataFrame) -> DataFrame:
    """The ids that both a command and one of ``tables`` name."""
    wanted = cmds.select(key).distinct()
    found = [t.select(key).join(wanted, key, "left_semi") for t in tables]
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out


def delete_books(lib: Library) -> tuple[Library, DataFrame]:
    """Apply delete_book commands; any loan or request history cancels a delete."""
    cmds = prepare_commands(lib, ("delete_book",)).select("seq", "pre_outcome", F.col("book_id").alias("id_book"))
    cmds = _with_exists(cmds, "id_book", lib.books, "id_book")
    history = _named(cmds, "id_book", lib.book_loans, lib.loan_requests)
    outcomes = _delete_outcomes(cmds, "id_book", [(FK_VIOLATION, history)])
    deleted = outcomes.where(F.col("outcome") == OK).select("id_book")
    new = lib.with_tables(
        books=lib.books.join(deleted, "id_book", "left_anti"),
        inventory=lib.inventory.join(deleted, "id_book", "left_anti"),
        book_authors=lib.book_authors.join(deleted, "id_book", "left_anti"),
        book_faculty=lib.book_faculty.join(deleted, "id_book", "left_anti"),
    )
    return new, outcomes.select("seq", "outcome")


def delete_branches(lib: Library) -> tuple[Library, DataFrame]:
    """Apply delete_branch commands: stock or faculty links block first, then history."""
    cmds = prepare_commands(lib, ("delete_branch",)).select(
        "seq", "pre_outcome", F.col("branch_id").alias("id_branch"))
    cmds = _with_exists(cmds, "id_branch", lib.branches, "id_branch")
    links = _named(cmds, "id_branch", lib.inventory, lib.book_faculty)
    history = _named(cmds, "id_branch", lib.book_loans, lib.loan_requests)
    outcomes = _delete_outcomes(cmds, "id_branch", [(RULE_VIOLATION, links), (FK_VIOLATION, history)])
    deleted = outcomes.where(F.col("outcome") == OK).select("id_branch")
    return (lib.with_tables(branches=lib.branches.join(deleted, "id_branch", "left_anti")),
            outcomes.select("seq", "outcome"))


def delete_faculties(lib: Library) -> tuple[Library, DataFrame]:
    """Apply delete_faculty commands; any user, link, loan or request blocks."""
    cmds = prepare_commands(lib, ("delete_faculty",)).select(
        "seq", "pre_outcome", F.col("faculty_id").alias("id_faculty"))
    cmds = _with_exists(cmds, "id_faculty", lib.faculties, "id_faculty")
    refs = _named(cmds, "id_faculty", lib.app_users, lib.book_faculty, lib.book_loans, lib.loan_requests)
    outcomes = _delete_outcomes(cmds, "id_faculty", [(FK_VIOLATION, refs)])
    deleted = outcomes.where(F.col("outcome") == OK).select("id_faculty")
    return (lib.with_tables(faculties=lib.faculties.join(deleted, "id_faculty", "left_anti")),
            outcomes.select("seq", "outcome"))


def register_users(lib: Library) -> tuple[Library, DataFrame]:
    """Bulk registration: normalised email, client role, salted hash; one outcome per command."""
    cmds = prepare_commands(lib, ("register",)).select(
        "seq", "ts", "pre_outcome", "email", "password_salt", "password_hash", "full_name", "faculty_id")
    stored = _flag(lib.app_users.select("email"), "email", "stored")
    faculties = _flag(lib.faculties.select(F.col("id_faculty").alias("faculty_id")), "faculty_id", "faculty_ok")
    cmds = (cmds.join(stored, "email", "left").join(faculties, "faculty_id", "left")
            .withColumn("stored", F.coalesce("stored", F.lit(False)))
            .withColumn("faculty_ok", F.col("faculty_id").isNull() | F.coalesce("faculty_ok", F.lit(False))))
    candidate = F.col("pre_outcome").isNull() & ~F.col("stored")
    first = _first_ok(cmds, "email", candidate & F.col("faculty_ok"))
    cmds = cmds.join(first, "email", "left")
    outcome = (
        F.when(F.col("pre_outcome").isNotNull(), F.col("pre_outcome"))
        .when(F.col("stored"), F.lit(UNIQUE_VIOLATION))
        .when(F.col("first_seq") < F.col("seq"), F.lit(UNIQUE_VIOLATION))
        .when(~F.col("faculty_ok"), F.lit(FK_VIOLATION))
        .otherwise(F.lit(OK))
    )
    cmds = cmds.withColumn("outcome", outcome)
    base = id_base(lib.app_users, "id_user")
    new_users = cmds.where(F.col("outcome") == OK).select(
        (F.lit(base) + F.col("seq")).alias("id_user"), "full_name", "email",
        "password_salt", "password_hash",
        F.lit("client").alias("role"), F.col("faculty_id").alias("id_faculty"), F.col("ts").alias("created_at"),
    )
    is_ok = F.col("outcome") == OK
    outcomes = cmds.select("seq", "outcome", F.when(is_ok, F.col("email")).alias("email"),
                           F.when(is_ok, F.col("faculty_id")).alias("id_faculty"))
    return lib.with_tables(app_users=lib.app_users.unionByName(new_users)), outcomes


def with_profiles(users: DataFrame, ok: DataFrame) -> DataFrame:
    """``users`` with the last name and the last password that accepted profile commands gave them."""
    names = ok.groupBy("id_user").agg(F.max_by("full_name", "seq").alias("new_name"))
    passwords = (
        ok.where(F.col("password_hash").isNotNull())
        .groupBy("id_user").agg(F.max_by(F.struct("password_salt", "password_hash"), "seq").alias("pw"))
    )
    return (
        users.join(names, "id_user", "left").join(passwords, "id_user", "left")
        .select(
            "id_user", F.coalesce("new_name", "full_name").alias("full_name"), "email",
            F.coalesce("pw.password_salt", "password_salt").alias("password_salt"),
            F.coalesce("pw.password_hash", "password_hash").alias("password_hash"),
            "role", "id_faculty", "created_at",
        )
    )


def update_profiles(lib: Library) -> tuple[Library, DataFrame]:
    """Set the acting user's name and, with a confirmed new password, a new salt and hash."""
    cmds = prepare_commands(lib, ("profile",)).select(
        "seq", "pre_outcome", F.col("actor_id").alias("id_user"), "full_name",
        "password_salt", "password_hash", "passwords_differ")
    outcome = (F.when(F.col("pre_outcome").isNotNull(), F.col("pre_outcome"))
               .when(F.col("passwords_differ"), F.lit(PASSWORD_MISMATCH)).otherwise(F.lit(OK)))
    cmds = cmds.withColumn("outcome", outcome)
    ok = cmds.where(F.col("outcome") == OK)
    users = with_profiles(lib.app_users, ok)
    outcomes = cmds.select("seq", "outcome", "id_user",
                           F.when(F.col("outcome") == OK, F.col("full_name")).alias("full_name"))
    return lib.with_tables(app_users=users), outcomes
