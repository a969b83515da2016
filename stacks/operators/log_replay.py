"""The whole command log, all kinds mixed, applied in one order.

Two commands depend on each other only if they share a book, a title, a loan,
a branch or another thing that one of them may change.  Commands and what they
touch form a graph; its connected components do not affect each other, so they
are folded in parallel, each in ``seq`` order (``log_fold``).

Branches and faculties are named by most commands, yet hardly any can come or
go: one that is in use stays.  They join commands only where a command in the
log could really create or remove them, which keeps the components small.

A title leads to the lowest book that has it, so of the books with one title
only those join that can be that lowest one.  A branch command that sets stock
needs a book only where the book itself may come or go.  So components with
branch commands are folded first; the stock they set in other books is handed
to those books' components, which are folded second.

What no outcome depends on is worked out afterwards, for all components at
once: publishers, authors, and the last version of each book, branch, faculty
and user.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..model import OK, SCHEMAS, Library
from ..plans.components import connected_components
from ..plans.ids import id_base
from ..session import materialize
from ..sources.tables import distinct_loans, distinct_requests
from .book_batch import all_authors, publisher_ids
from .commands import prepare_commands
from .log_fold import fold_components
from .maintenance import with_profiles

#: Tables that the log changes.
CHANGED = ("faculties", "branches", "publishers", "authors", "app_users", "books", "book_authors", "inventory", "book_faculty",
           "book_loans", "loan_requests")
PAIR = ["id_book", "id_branch"]
_TOUCH = "array<struct<type:string,id:bigint,text:string,certain:boolean>>"


@dataclass(frozen=True)
class LogReplay:
    library: Library
    outcomes: DataFrame  # seq, kind, outcome, id_row: the row that the command made or changed


def replay_log(lib: Library) -> LogReplay:
    """Apply every command against the state that all earlier ones left."""
    cmds = prepare_commands(lib).withColumn("key", F.lower(F.when(F.col("kind") == "book", F.col("title")).otherwise(F.col("name"))))
    cmds = materialize(cmds)
    able = cmds.where("pre_outcome is null")
    touches = materialize(able.select("seq", "kind", F.explode(_touched()).alias("t")).select("seq", "kind", "t.*").distinct())
    facts = _Facts(lib, able, touches)
    groups = connected_components(facts.links())
    groups = materialize(groups.unionByName(groups.select(F.col("component").alias("node"), "component").distinct()))
    first, second, elsewhere = _split(touches, groups)
    sized = able.agg(F.max(F.greatest(F.size("branch_faculties"), F.size("inventory")))).first()[0]
    bases = _bases(lib, touches)
    stride = max(int(sized or 0), 0) + 1
    state, bodies = facts.state(), _bodies(able, facts, elsewhere)

    def fold(groups: DataFrame, commands: DataFrame) -> DataFrame:
        rows = state.select("node", F.lit(0).alias("is_command"), F.lit(0).cast("long").alias("seq"), F.lit(0).alias("place"), "kind", "body")
        rows = rows.unionByName(commands.select("node", F.lit(1).alias("is_command"), "seq", "place", "kind", "body")).join(groups, "node")
        ordered = rows.repartition("component").sortWithinPartitions("component", "is_command", "seq", "place")
        ordered = ordered.select("component", "is_command", "seq", "kind", "body")
        return materialize(ordered.mapInArrow(lambda b: fold_components(b, bases, stride), "kind string, seq long, outcome string, id long, body string"))

    leading = fold(first, bodies)
    results = leading.unionByName(fold(second, bodies.unionByName(_restocked(able, leading, elsewhere))))
    done = results.where("kind = 'outcome'").select("seq", F.col("outcome").alias("folded"), F.col("id").alias("id_row"))
    judged = materialize(cmds.join(done, "seq", "left").withColumn("outcome", F.coalesce("pre_outcome", "folded")).drop("folded"))
    return LogReplay(_final(lib, judged.where(F.col("outcome") == OK), results, bases), judged.select("seq", "kind", "outcome", "id_row"))


def _node(kind: Column, value: Column) -> Column:
    """A number for a thing; should two share one, their commands are merely folded together."""
    return F.xxhash64(kind, value.cast("string"))


def _touched() -> Column:
    """What a command reads or changes.

    References to branches and faculties are uncertain: they matter only if the
    thing can come or go.
    """
    c = F.col

    def touch(kind: str, value: Column, certain: bool = True) -> Column:
        text = value.cast("string")
        number = value if kind not in ("title", "branch_name", "faculty_name", "email") else F.lit(None)
        return F.struct(F.lit(kind).alias("type"), number.cast("long").alias("id"), text.alias("text"), F.lit(certain).alias("certain"))

    def of(kinds: tuple[str, ...], *touches: Column) -> Column:
        return F.when(c("kind").isin(*kinds), F.array(*touches)).otherwise(F.array().cast(_TOUCH))

    holdings, stock = F.coalesce("branch_faculties", F.array()), F.coalesce("inventory", F.array())
    lists = [F.when(c("kind") == "book", F.transform(holdings, lambda e: touch("branch", e["branch_id"], False))),
             F.when(c("kind") == "book", F.transform(F.flatten(F.transform(holdings, lambda e: e["faculty_ids"])), lambda f: touch("faculty", f, False))),
             F.when(c("kind") == "branch", F.transform(stock, lambda e: touch("book", e["book_id"])))]
    everything = F.concat(
        of(("issue", "request"), touch("book", c("book_id")), touch("branch", c("branch_id"), False)),
        of(("return",), touch("loan", c("loan_id")), touch("command", c("loan_seq"))),
        of(("decision",), touch("request", c("request_id")), touch("command", c("request_seq"))),
        of(("book",), touch("title", F.when(c("id_book").isNull(), c("key"))), touch("book", c("id_book"))),
        of(("branch",), touch("branch_name", c("key")), touch("branch", c("id_branch"))),
        of(("faculty",), touch("faculty_name", c("name")), touch("faculty", c("id_faculty"))),
        of(("register",), touch("email", c("email")), touch("faculty", c("faculty_id"), False)),
        of(("profile",), touch("user", c("actor_id"))),
        of(("delete_book",), touch("book", c("book_id"))),
        of(("delete_branch",), touch("branch", c("branch_id"))),
        of(("delete_faculty",), touch("faculty", c("faculty_id"))),
        *(F.coalesce(found.cast(_TOUCH), F.array().cast(_TOUCH)) for found in lists))
    return F.filter(everything, lambda t: t["text"].isNotNull())


class _Facts:
    """The rows of the tables that commands touch, and what may come or go."""

    def __init__(self, lib: Library, able: DataFrame, touches: DataFrame) -> None:
        self.lib, self.touches = lib, touches
        named = lambda kind: touches.where(F.col("type") == kind)
        ids = lambda kind, column: named(kind).select(F.col("id").alias(column)).distinct()
        self.books = lib.books.select("id_book", F.lower("title").alias("key")).where("key is not null")
        loans = distinct_loans(lib).join(ids("loan", "id_loan").withColumn("_named", F.lit(True)), "id_loan", "left")
        self.loans = loans.where("_named or returned_at is null")
        requests = distinct_requests(lib).join(ids("request", "id_request").withColumn("_named", F.lit(True)), "id_request", "left")
        self.requests = requests.where("_named or status = 'pending'")

        def used(kind: str, column: str, *tables: DataFrame) -> DataFrame:
            """Things named in history, which can't be removed; only those that a command may remove are looked for."""
            wanted = named(kind).where("certain and kind not in ('issue', 'request')").select(F.col("id").alias(column)).distinct()
            return reduce(DataFrame.unionByName, (t.select(column).distinct() for t in tables)).distinct().join(wanted, column, "left_semi")

        history = (lib.book_loans, lib.loan_requests)
        used_books = materialize(used("book", "id_book", *history))
        by = lambda kind: named("book").where(F.col("kind") == kind).select(F.col("id").alias("id_book")).distinct()
        removable = by("delete_book").join(used_books, "id_book", "left_anti")
        self.unsteady = materialize(removable.unionByName(by("book").join(self.books, "id_book", "left_anti")).distinct())
        self.titled = materialize(self._titled(able, removable.unionByName(by("book")).distinct()))
        changing = named("book").where("kind not in ('issue', 'request')").select(F.col("id").alias("id_book")).unionByName(
            self.titled.select("id_book")).distinct()
        quiet_stock = lib.inventory.join(changing, "id_book", "left_anti")
        quiet_links = lib.book_faculty.join(changing, "id_book", "left_anti")
        self.used = {"book": used_books, "branch": used("branch", "id_branch", *history),
                     "faculty": materialize(used("faculty", "id_faculty", lib.app_users, quiet_links, *history))}
        self.stocked = materialize(used("branch", "id_branch", quiet_stock, quiet_links))
        loose = lambda kind, column, fast: materialize(named(kind).where("certain").select(F.col("id").alias(column)).distinct().join(fast, column, "left_anti"))
        self.loose = {"branch": loose("branch", "id_branch", self.stocked), "faculty": loose("faculty", "id_faculty", self.used["faculty"])}

    def _titled(self, able: DataFrame, fickle: DataFrame) -> DataFrame:
        """(key, id_book): the books that a command naming only a title may find.

        That is the lowest book that keeps the title for good, and each lower
        one that has it or may get it.  ``fickle`` books may lose theirs.
        """
        upserts = able.where("kind = 'book'").select("key", "id_book")
        asked = upserts.where("id_book is null").select("key").distinct()
        held = self.books.join(asked, "key", "left_semi").select("key", "id_book")
        lasting = held.join(fickle, "id_book", "left_anti").groupBy("key").agg(F.min("id_book").alias("lasting"))
        passing = held.join(fickle, "id_book", "left_semi").select("key", "id_book").unionByName(
            upserts.where("id_book is not null").join(asked, "key", "left_semi")).distinct()
        lower = passing.join(lasting, "key", "left").where("lasting is null or id_book < lasting").select("key", "id_book")
        return lower.unionByName(lasting.select("key", F.col("lasting").alias("id_book")))

    def links(self) -> DataFrame:
        """Pairs of things, or commands and things, that must be folded together."""
        lib, lit = self.lib, F.lit
        listed = self.touches.where("kind = 'branch' and type = 'book'")
        firm = self.touches.where("certain and not (kind = 'branch' and type = 'book')").unionByName(
            listed.join(self.unsteady.toDF("id"), "id", "left_semi").select(*self.touches.columns))
        open_to_change = [self.touches.where(f"not certain and type = '{kind}'").join(ids.toDF("id"), "id", "left_semi").select(*self.touches.columns)
                          for kind, ids in self.loose.items()]
        pair = lambda df, a, b: df.select(a.alias("a"), b.alias("b"))
        book = _node(lit("book"), F.col("id_book"))
        ties = [pair(t, _node(lit("command"), F.col("seq")), _node(F.col("type"), F.col("text"))) for t in (firm, *open_to_change)]
        ties += [pair(self.loans.where("_named"), _node(lit("loan"), F.col("id_loan")), book),
                 pair(self.requests.where("_named"), _node(lit("request"), F.col("id_request")), book),
                 pair(self.titled, _node(lit("title"), F.col("key")), book),
                 pair(listed, _node(lit("listed book"), F.col("id")), _node(lit("book"), F.col("id"))),
                 pair(lib.branches, _node(lit("branch"), F.col("id_branch")), _node(lit("branch_name"), F.lower("name"))),
                 pair(lib.faculties, _node(lit("faculty"), F.col("id_faculty")), _node(lit("faculty_name"), F.col("name")))]
        for kind, tables in (("branch", (lib.inventory, lib.book_faculty)), ("faculty", (lib.book_faculty,))):
            column = f"id_{kind}"
            ties += [pair(t.join(self.loose[kind], column, "left_semi"), _node(lit(kind), F.col(column)), book) for t in tables]
        return reduce(DataFrame.unionByName, ties).distinct()

    def state(self) -> DataFrame:
        """Table rows as (node, kind, body)."""
        lib, book = self.lib, ("book", "id_book")
        time = lambda *columns: {c: F.col(c).cast("string") for c in columns}
        asker = lib.app_users.select("id_user", F.col("id_faculty").alias("user_faculty"))
        name = lambda t, kind, key: t.select(F.col(f"id_{kind}").alias("id"), "name", key.alias("key"))
        parts = [
            _rows("book", self.books, *book),
            _rows("stock", lib.inventory, *book),
            _rows("link", lib.book_faculty.distinct(), *book),
            _rows("loan", self.loans.drop("_named").withColumns(time("issued_at", "returned_at")), *book),
            _rows("request", self.requests.drop("_named").join(asker, "id_user", "left").withColumns(time("created_at", "approved_at")), *book),
            _rows("branch", name(lib.branches, "branch", F.lower("name")), "branch", "id"),
            _rows("faculty", name(lib.faculties, "faculty", F.col("name")), "faculty", "id"),
            _rows("email", lib.app_users.select("email").distinct(), "email", "email"),
            _rows("stocked", self.stocked.toDF("id"), "branch", "id"),
            *(_rows("used", ids.select(F.lit(kind).alias("type"), F.col(f"id_{kind}").alias("id")), kind, "id") for kind, ids in self.used.items()),
        ]
        return reduce(DataFrame.unionByName, parts)

    def absent(self) -> DataFrame:
        """(seq, absent): the branches, faculties and books a command names that the tables don't have."""
        known = [t.select(F.lit(kind).alias("type"), F.col(f"id_{kind}").alias("id"))
                 for kind, t in (("branch", self.lib.branches), ("faculty", self.lib.faculties), ("book", self.books))]
        named = self.touches.where("not certain and kind in ('book', 'register') or kind = 'branch' and type = 'book'").join(
            reduce(DataFrame.unionByName, known), ["type", "id"], "left_anti")
        return named.groupBy("seq").agg(F.collect_set(F.struct("type", "id")).alias("absent"))


def _rows(kind: str, table: DataFrame, node: str, column: str) -> DataFrame:
    return table.select(_node(F.lit(node), F.col(column)).alias("node"), F.lit(None).cast("long").alias("seq"), F.lit(kind).alias("kind"),
                        F.to_json(F.struct(*table.columns)).alias("body"))


def _split(touches: DataFrame, groups: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Components with branch commands, all others, and (seq, id_book): books that branch commands list from the others."""
    command = _node(F.lit("command"), F.col("seq")).alias("node")
    leading = touches.where("kind in ('branch', 'delete_branch')").select(command).distinct().join(groups, "node").select("component").distinct()
    leading = materialize(leading.withColumn("leads", F.lit(True)))
    listed = touches.where("kind = 'branch' and type = 'book'").select("seq", F.col("id").alias("id_book"), command)
    listed = listed.join(groups.withColumnRenamed("component", "a"), "node").withColumn("node", _node(F.lit("book"), F.col("id_book")))
    listed = materialize(listed.join(groups, "node").join(leading, "component", "left").select("seq", "id_book", "a", F.col("component").alias("b"), "leads"))
    joined = connected_components(listed.where("leads").select("a", "b")).toDF("component", "whole")
    first = groups.join(leading, "component", "left_semi").join(joined, "component", "left").select("node", F.coalesce("whole", "component").alias("component"))
    return first, groups.join(leading, "component", "left_anti"), listed.where("leads is null").select("seq", "id_book")


def _bodies(able: DataFrame, facts: _Facts, elsewhere: DataFrame) -> DataFrame:
    """Commands as (node, seq, place, kind, body)."""
    fields = ("id_book", "id_branch", "id_faculty", "faculty_id", "book_id", "branch_id", "loan_id", "loan_seq", "request_id", "request_seq",
              "title", "name", "key", "email", "branch_faculties", "inventory", "request_type", "status", "passwords_differ",
              "actor_id", "actor_role", "actor_faculty", "seq", "absent", "elsewhere")
    others = elsewhere.groupBy("seq").agg(F.collect_set("id_book").alias("elsewhere"))
    whole = able.join(facts.absent(), "seq", "left").join(others, "seq", "left")
    return whole.select(_node(F.lit("command"), F.col("seq")).alias("node"), "seq", F.lit(0).alias("place"), "kind",
                        F.to_json(F.struct(*fields, F.col("ts").cast("string").alias("ts"))).alias("body"))


def _restocked(able: DataFrame, leading: DataFrame, elsewhere: DataFrame) -> DataFrame:
    """The stock that accepted branch commands set in books of other components, as (node, seq, place, kind, body)."""
    accepted = leading.where((F.col("kind") == "outcome") & (F.col("outcome") == OK)).select("seq", F.col("id").alias("id_branch"))
    entries = able.where("kind = 'branch'").select("seq", F.posexplode("inventory").alias("place", "e")).select(
        "seq", "place", F.col("e.book_id").alias("id_book"), "e.copies_count")
    stock = entries.join(elsewhere, ["seq", "id_book"], "left_semi").join(accepted, "seq")
    return stock.select(_node(F.lit("book"), F.col("id_book")).alias("node"), "seq", "place", F.lit("restock").alias("kind"),
                        F.to_json(F.struct("id_book", "id_branch", "copies_count", "seq", "place")).alias("body"))


def _bases(lib: Library, touches: DataFrame) -> dict[str, int]:
    """By table, the highest id that a row or a command has."""
    named = {"books": "book", "branches": "branch", "faculties": "faculty", "app_users": "user", "book_loans": "loan", "loan_requests": "request"}
    ids = {table: touches.where(F.col("type") == kind).select("id") for table, kind in named.items()}
    return {table: id_base(lib.table(table), SCHEMAS[table].names[0], ids.get(table)) for table in (*named, "inventory")}


def _last(events: DataFrame, column: str) -> DataFrame:
    """The last command on each row, with its fields."""
    return events.groupBy(F.col("id_row").alias(column)).agg(F.max_by(F.struct(*events.columns), "seq").alias("last"))


def _replaced(table: DataFrame, new: DataFrame, keys: list[str], rows: DataFrame) -> DataFrame:
    """``table`` with all rows that share ``keys`` with ``new`` replaced by ``rows``."""
    return table.join(new.select(*keys).distinct(), keys, "left_anti").select(*table.columns).unionByName(rows.select(*table.columns))


def _final(lib: Library, ok: DataFrame, results: DataFrame, bases: dict[str, int]) -> Library:
    """All tables after the log; ``ok`` holds the accepted commands."""

    def changed(kind: str, table: str) -> DataFrame:
        row = T.StructType([f for f in SCHEMAS[table].fields])
        return results.where(F.col("kind") == kind).select(F.from_json("body", row).alias("r")).select("r.*")

    new: dict[str, DataFrame] = {}
    for kind, table in (("branch", "branches"), ("faculty", "faculties")):
        key = f"id_{kind}"
        last = materialize(_last(ok.where(F.col("kind").isin(kind, f"delete_{kind}")).select("seq", "kind", "id_row", "name"), key))
        new[table] = _replaced(lib.table(table), last, [key], last.where(F.col("last.kind") == kind).select(key, "last.name"))

    upserts = ok.where("kind = 'book'")
    publishers, new["publishers"] = publisher_ids(upserts, lib)
    books = ok.where("kind in ('book', 'delete_book')").join(publishers, "seq", "left")
    fields = ("title", "publication_year", "pages_count", "illustrations_count", "price", "id_publisher")
    last = materialize(_last(books.select("seq", "kind", "id_row", *fields), "id_book"))
    new["books"] = _replaced(lib.books, last, ["id_book"], last.where("last.kind = 'book'").select("id_book", *(f"last.{f}" for f in fields)))

    new["authors"] = all_authors(upserts, lib)[1]
    lists = books.where("kind = 'delete_book' or authors is not null").select("seq", "kind", "id_row", "authors")
    last = materialize(_last(lists, "id_book"))
    lowest = new["authors"].groupBy(F.lower("full_name").alias("key")).agg(F.min("id_author").alias("id_author"))
    written = last.where("last.kind = 'book'").select("id_book", F.explode("last.authors").alias("name")).withColumn("key", F.lower("name"))
    new["book_authors"] = _replaced(lib.book_authors, last, ["id_book"], written.join(lowest, "key").select("id_book", "id_author").distinct())

    users = ok.where("kind = 'register'").select(
        F.col("id_row").alias("id_user"), "full_name", "email", "password_salt", "password_hash", F.lit("client").alias("role"),
        F.col("faculty_id").alias("id_faculty"), F.col("ts").alias("created_at"))
    new["app_users"] = with_profiles(lib.app_users, ok.where("kind = 'profile'").withColumn("id_user", F.col("actor_id"))).unionByName(users)

    new["inventory"] = _replaced(lib.inventory, changed("stock_pair", "inventory"), PAIR, changed("stock", "inventory"))
    new["book_faculty"] = _replaced(lib.book_faculty, changed("link_pair", "book_faculty"), PAIR, changed("link", "book_faculty"))
    loans, requests = changed("loan", "book_loans"), changed("request", "loan_requests")
    new["book_loans"] = _replaced(distinct_loans(lib), loans, ["id_loan"], loans)
    new["loan_requests"] = _replaced(distinct_requests(lib), requests, ["id_request"], requests)
    return lib.with_tables(**new)
