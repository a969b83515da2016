"""The replay of the whole log against a plain service that holds one library and takes one command after the other."""

import datetime as dt
import json
import os
import random
from collections import Counter

import pytest

from stacks import load_library
from stacks.operators import log_replay
from stacks.operators.commands import prepare_commands
from stacks.sources.tables import distinct_loans, distinct_requests


class PlainLibrary:
    """All tables as lists of dicts, searched from end to end by every command."""

    def __init__(self, lib):
        self.t = {name: [r.asDict() for r in lib.table(name).collect()] for name in log_replay.CHANGED}
        self.t["book_loans"] = [r.asDict() for r in distinct_loans(lib).collect()]
        self.t["loan_requests"] = [r.asDict() for r in distinct_requests(lib).collect()]
        self.new = 10 ** 12
        self.made = {}

    def rows(self, table, **where):
        return [r for r in self.t[table] if all(r[k] == v for k, v in where.items())]

    def drop(self, table, **where):
        gone = {id(r) for r in self.rows(table, **where)}
        self.t[table] = [r for r in self.t[table] if id(r) not in gone]

    def put(self, table, **row):
        self.t[table].append(row)
        return row

    def fresh(self):
        self.new += 1
        return self.new

    def set_stock(self, book, branch, copies):
        old = self.rows("inventory", id_book=book, id_branch=branch)
        self.drop("inventory", id_book=book, id_branch=branch)
        if copies > 0:
            self.put("inventory", id_inventory=min((r["id_inventory"] for r in old), default=None) or self.fresh(), id_book=book,
                     id_branch=branch, copies_count=copies, times_issued=sum(r["times_issued"] for r in old))
        else:
            self.drop("book_faculty", id_book=book, id_branch=branch)

    def used(self, **where):
        return self.rows("book_loans", **where) or self.rows("loan_requests", **where)

    def book(self, c):
        if c["title"] == "":
            return "rule_violation"
        entries = c["branch_faculties"] or []
        for e in entries:
            if e["copies_count"] > 0 and not (self.rows("branches", id_branch=e["branch_id"])
                                              and all(self.rows("faculties", id_faculty=f) for f in e["faculty_ids"])):
                return "fk_violation"
        publisher = None
        if c["publisher_name"] is not None:
            found = self.rows("publishers", name=c["publisher_name"]) or [self.put("publishers", id_publisher=self.fresh(), name=c["publisher_name"])]
            publisher = min(r["id_publisher"] for r in found)
        same = [r["id_book"] for r in self.t["books"] if r["title"].lower() == c["title"].lower()]
        book = c["id_book"] if c["id_book"] is not None else min(same, default=None) or self.fresh()
        self.drop("books", id_book=book)
        self.put("books", id_book=book, id_publisher=publisher,
                 **{k: c[k] for k in ("title", "publication_year", "pages_count", "illustrations_count", "price")})
        if c["authors"] is not None:
            self.drop("book_authors", id_book=book)
            for name in dict.fromkeys(c["authors"]):
                if not self.rows("authors", full_name=name):
                    self.put("authors", id_author=self.fresh(), full_name=name)
                author = min(r["id_author"] for r in self.t["authors"] if r["full_name"].lower() == name.lower())
                if not self.rows("book_authors", id_book=book, id_author=author):
                    self.put("book_authors", id_book=book, id_author=author)
        for e in entries:
            self.set_stock(book, e["branch_id"], e["copies_count"])
            if e["copies_count"] > 0:
                self.drop("book_faculty", id_book=book, id_branch=e["branch_id"])
                for f in set(e["faculty_ids"]):
                    self.put("book_faculty", id_book=book, id_branch=e["branch_id"], id_faculty=f)
        return "ok"

    def delete_book(self, c):
        book = {"id_book": c["book_id"]}
        if not self.rows("books", **book):
            return "not_found"
        if self.used(**book):
            return "fk_violation"
        for table in ("books", "book_authors", "inventory", "book_faculty"):
            self.drop(table, **book)
        return "ok"

    def branch(self, c):
        if c["name"] == "":
            return "rule_violation"
        same = [r["id_branch"] for r in self.t["branches"] if r["name"].lower() == c["name"].lower()]
        branch = c["id_branch"] if c["id_branch"] is not None else min(same, default=None) or self.fresh()
        if any(r["id_branch"] != branch for r in self.rows("branches", name=c["name"])):
            return "unique_violation"
        entries = c["inventory"] or []
        if any(e["copies_count"] > 0 and not self.rows("books", id_book=e["book_id"]) for e in entries):
            return "fk_violation"
        self.drop("branches", id_branch=branch)
        self.put("branches", id_branch=branch, name=c["name"])
        for e in entries:
            self.set_stock(e["book_id"], branch, e["copies_count"])
        return "ok"

    def delete_branch(self, c):
        branch = {"id_branch": c["branch_id"]}
        if not self.rows("branches", **branch):
            return "not_found"
        if self.rows("inventory", **branch) or self.rows("book_faculty", **branch):
            return "rule_violation"
        if self.used(**branch):
            return "fk_violation"
        self.drop("branches", **branch)
        return "ok"

    def faculty(self, c):
        same = [r["id_faculty"] for r in self.rows("faculties", name=c["name"])]
        if c["id_faculty"] is None:
            if not same:
                self.put("faculties", id_faculty=self.fresh(), name=c["name"])
            return "ok"
        if any(i != c["id_faculty"] for i in same):
            return "unique_violation"
        self.drop("faculties", id_faculty=c["id_faculty"])
        self.put("faculties", id_faculty=c["id_faculty"], name=c["name"])
        return "ok"

    def delete_faculty(self, c):
        faculty = {"id_faculty": c["faculty_id"]}
        if not self.rows("faculties", **faculty):
            return "not_found"
        if self.rows("app_users", **faculty) or self.rows("book_faculty", **faculty) or self.used(**faculty):
            return "fk_violation"
        self.drop("faculties", **faculty)
        return "ok"

    def register(self, c):
        if self.rows("app_users", email=c["email"]):
            return "unique_violation"
        if c["faculty_id"] is not None and not self.rows("faculties", id_faculty=c["faculty_id"]):
            return "fk_violation"
        self.put("app_users", id_user=self.fresh(), role="client", id_faculty=c["faculty_id"], created_at=c["ts"],
                 **{k: c[k] for k in ("full_name", "email", "password_salt", "password_hash")})
        return "ok"

    def profile(self, c):
        if c["passwords_differ"]:
            return "password_mismatch"
        for user in self.rows("app_users", id_user=c["actor_id"]):
            user["full_name"] = c["full_name"]
            if c["password_hash"] is not None:
                user.update(password_salt=c["password_salt"], password_hash=c["password_hash"])
        return "ok"

    def shelf(self, pair):
        return min(self.rows("inventory", **pair), key=lambda r: r["id_inventory"], default=None)

    def lend(self, user, pair, c):
        row = self.shelf(pair)
        if row is None:
            return "not_stocked"
        if row["copies_count"] <= 0:
            return "no_copies"
        row["copies_count"] -= 1
        row["times_issued"] += 1
        faculty = next((r["id_faculty"] for r in self.rows("app_users", id_user=user)), None)
        self.made["loan", c["seq"]] = self.put("book_loans", id_loan=self.fresh(), id_user=user, id_faculty=faculty, issued_at=c["ts"],
                                               returned_at=None, **pair)["id_loan"]
        return "ok"

    def take_back(self, loan, c):
        loan["returned_at"] = c["ts"]
        row = self.shelf({"id_book": loan["id_book"], "id_branch": loan["id_branch"]})
        if row is not None:
            row["copies_count"] += 1

    def issue(self, c):
        return self.lend(c["actor_id"], {"id_book": c["book_id"], "id_branch": c["branch_id"]}, c)

    def give_back(self, c):
        found = self.rows("book_loans", id_loan=c["loan_id"] if c["loan_id"] is not None else self.made.get(("loan", c["loan_seq"])))
        if not found:
            return "not_found"
        if found[0]["id_user"] != c["actor_id"] and c["actor_role"] != "admin":
            return "forbidden"
        if found[0]["returned_at"] is not None:
            return "already_returned"
        self.take_back(found[0], c)
        return "ok"

    def request(self, c):
        pair = {"id_book": c["book_id"], "id_branch": c["branch_id"]}
        row = self.shelf(pair)
        if c["request_type"] == "take" and (row is None or row["copies_count"] <= 0):
            return "not_stocked" if row is None else "no_copies"
        if c["request_type"] == "return" and not self.rows("book_loans", id_user=c["actor_id"], returned_at=None, **pair):
            return "no_active_loan"
        if self.rows("loan_requests", id_user=c["actor_id"], request_type=c["request_type"], status="pending", **pair):
            return "duplicate_pending"
        self.made["request", c["seq"]] = self.put(
            "loan_requests", id_request=self.fresh(), id_user=c["actor_id"], id_faculty=c["actor_faculty"], request_type=c["request_type"],
            status="pending", created_at=c["ts"], approved_at=None, approved_by=None, **pair)["id_request"]
        return "ok"

    def decision(self, c):
        named = c["request_id"] if c["request_id"] is not None else self.made.get(("request", c["request_seq"]))
        found = self.rows("loan_requests", id_request=named)
        if not found:
            return "not_found"
        request = found[0]
        if request["status"] != "pending":
            return "already_processed"
        pair = {k: request[k] for k in ("id_book", "id_branch")}
        if c["status"] == "approved" and request["request_type"] == "take":
            outcome = self.lend(request["id_user"], pair, c)
            if outcome != "ok":
                return outcome
        elif c["status"] == "approved" and request["request_type"] == "return":
            held = self.rows("book_loans", id_user=request["id_user"], returned_at=None, **pair)
            if not held:
                return "no_active_loan"
            self.take_back(max(held, key=lambda r: (r["issued_at"], r["id_loan"])), c)
        request.update(status=c["status"], approved_at=c["ts"], approved_by=c["actor_id"])
        return "ok"


def plain_names(tables):
    """Rows with ids made up by the replay replaced by what they stand for, so that two replays can be compared."""
    called = {}
    for table, key, label in (("books", "id_book", "title"), ("branches", "id_branch", "name"), ("faculties", "id_faculty", "name"),
                              ("publishers", "id_publisher", "name"), ("authors", "id_author", "full_name")):
        for r in tables[table]:
            called[key, r[key]] = r[label]
    own = {"book_loans": "id_loan", "loan_requests": "id_request", "inventory": "id_inventory", "app_users": "id_user"}
    return {table: Counter(tuple((k, called.get((k, v), v)) for k, v in sorted(r.items()) if k != own.get(table)) for r in rows)
            for table, rows in tables.items()}


def check(lib):
    replay = log_replay.replay_log(lib)
    got = {r.seq: r.outcome for r in replay.outcomes.collect()}
    plain, want = PlainLibrary(lib), {}
    for row in prepare_commands(lib).orderBy("seq").collect():
        c = row.asDict(recursive=True)
        want[c["seq"]] = c["pre_outcome"] or getattr(plain, {"return": "give_back"}.get(c["kind"], c["kind"]))(c)
    assert got == want
    found = plain_names({name: [r.asDict() for r in replay.library.table(name).collect()] for name in log_replay.CHANGED})
    expected = plain_names(plain.t)
    for name in log_replay.CHANGED:
        if name in ("book_authors", "book_faculty"):
            found[name], expected[name] = set(found[name]), set(expected[name])
        assert found[name] == expected[name], name
    return Counter(want.values())


def test_sample_log_equals_a_plain_service(spark, data_root):
    seen = check(load_library(spark, os.path.join(data_root, "sf0.01")))
    assert len(seen) >= 12


def made_up_log(rng, size):
    """Commands over very few books, branches and faculties, so that most of them meet, and deletes often succeed."""
    some = lambda *values: rng.choice(values)
    few = lambda make: [make() for _ in range(rng.randint(0, 2))]
    book, branch, faculty, user = (lambda n=n: rng.randint(1, n) for n in (8, 6, 6, 5))
    optional = lambda name, make: {name: make()} if rng.random() < 0.4 else {}
    made = {"loan": [0], "request": [0]}
    mention = lambda kind: {f"{kind}_seq": some(*made[kind][-6:])} if rng.random() < 0.8 else {f"{kind}_id": rng.randint(1, 3)}
    kinds = {
        "book": lambda: {"title": some("Alpha", "ALPHA", "beta", "Gamma ", " "), **optional("id_book", book), **optional("publisher_name", lambda: some("P", "p")),
                         **optional("authors", lambda: few(lambda: some("Ann", "ANN", "Bob"))),
                         "branch_faculties": few(lambda: {"branch_id": branch(), "copies_count": some(0, 1, 1, 2), "faculty_ids": few(faculty)})},
        "branch": lambda: {"name": some("North", "north", "South", "East"), **optional("id_branch", branch),
                           "inventory": few(lambda: {"book_id": book(), "copies_count": some(0, 0, 1)})},
        "faculty": lambda: {"name": some("Law", "law", "Art", "Math"), **optional("id_faculty", faculty)},
        "register": lambda: {"email": f"made-up{rng.randint(1, 9)}@example.com", "password": "made-up", "full_name": "Made Up", **optional("faculty_id", faculty)},
        "profile": lambda: {"full_name": some("New Name", "Other Name"), **some({}, {"new_password": "made-up", "confirm_password": some("made-up", "differs")})},
        "issue": lambda: {"book_id": some(1, book()), "branch_id": some(1, branch())},
        "request": lambda: {"book_id": some(1, book()), "branch_id": some(1, branch()), "request_type": some("take", "return")},
        "return": lambda: mention("loan"), "decision": lambda: mention("request") | {"status": some("approved", "approved", "rejected")},
        "delete_book": lambda: {"book_id": book()}, "delete_branch": lambda: {"branch_id": branch()}, "delete_faculty": lambda: {"faculty_id": faculty()},
        "extend": dict,
    }
    weights = [3, 2, 1, 1, 1, 7, 6, 3, 4, 2, 2, 2, 1]
    for seq in range(1, size + 1):
        kind = rng.choices(list(kinds), weights)[0]
        if kind in ("issue", "request"):
            made["loan" if kind == "issue" else kind].append(seq)
        yield seq, dt.datetime(2026, 8, 1) + dt.timedelta(minutes=seq), user(), kind, json.dumps(kinds[kind]())


@pytest.mark.parametrize("seed", [1, 2])
def test_crowded_logs_equal_a_plain_service(make_library, seed):
    day = dt.datetime(2026, 7, 1)
    lib = make_library(
        faculties=[(1, "Law"), (2, "Art"), (3, "Music")], branches=[(1, "North"), (2, "South"), (3, "West")], authors=[(1, "ann")], publishers=[(1, "P")],
        app_users=[(i, f"User {i}", f"user{i}@example.com", "s", "h", "client" if i == 4 else "admin", 1 if i < 3 else None, day) for i in (1, 2, 3, 4)],
        books=[(i, title, None, None, None, None, None) for i, title in ((1, "Alpha"), (2, "alpha"), (3, "Delta"), (4, "Beta"))], book_authors=[(1, 1)],
        inventory=[(1, 1, 1, 2, 0), (2, 1, 1, 1, 5), (3, 3, 2, 1, 0)], book_faculty=[(1, 1, 2), (4, 3, 3)],
        book_loans=[(1, 1, 1, 1, 1, day, None), (2, 2, 1, 1, None, day, day)], loan_requests=[(1, 1, 1, 1, 1, "return", "pending", day, None, None)],
        api_commands=list(made_up_log(random.Random(seed), 500)))
    seen = check(lib)
    assert len(seen) >= 14, seen


def test_books_of_one_title_and_one_stock_list_are_folded_apart(make_library, monkeypatch):
    components, day, books = [], dt.datetime(2026, 7, 1), range(1, 21)
    connect = log_replay.connected_components
    monkeypatch.setattr(log_replay, "connected_components", lambda links: components.append(connect(links)) or components[-1])
    commands = [("branch", {"name": "North", "inventory": [{"book_id": b, "copies_count": 3} for b in books]}), ("book", {"title": "Alpha"})]
    commands += [("issue", {"book_id": b, "branch_id": 1}) for b in books]
    lib = make_library(
        branches=[(1, "North")], app_users=[(1, "User 1", "user1@example.com", "s", "h", "admin", None, day)],
        books=[(b, "Alpha", None, None, None, None, None) for b in books],
        api_commands=[(seq, day, 1, kind, json.dumps(payload)) for seq, (kind, payload) in enumerate(commands, 1)])
    assert check(lib) == {"ok": 22}
    assert max(r["count"] for r in components[0].groupBy("component").count().collect()) < 8


def naming_log(rng, size):
    """Branch and faculty commands: many on names that stay put, and some renames that chain names and ids together."""
    for seq in range(1, size + 1):
        kind = rng.choice(["branch", "faculty"])
        chained = rng.random() < 0.5
        payload = {"name": rng.choice(["North", "north", "South", "East", " "] if chained else ["Quiet", "quiet", "Hall", "hall", f"Own {seq % 40}"])}
        if chained and rng.random() < 0.5:
            payload[f"id_{kind}"] = rng.randint(1, 5)
        if kind == "branch":
            payload["inventory"] = [{"book_id": rng.choice([1, 1, 1, 99]), "copies_count": rng.choice([0, 1])}]
        yield seq, dt.datetime(2026, 8, 1) + dt.timedelta(minutes=seq), 1, kind, json.dumps(payload)
