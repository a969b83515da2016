"""One component of the command log, applied command by command.

``Shelf`` holds the state that connected commands share: books, stock, faculty
links, open loans and pending requests, and the branches, faculties and emails
they name.  Each command kind is a method that returns its outcome and the row
it made or changed; a refused command changes nothing.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa

from ..model import (ALREADY_PROCESSED, ALREADY_RETURNED, DUPLICATE_PENDING, FK_VIOLATION, FORBIDDEN, NO_ACTIVE_LOAN,
                     NO_COPIES, NOT_FOUND, NOT_STOCKED, OK, PASSWORD_MISMATCH, RULE_VIOLATION, UNIQUE_VIOLATION)

Result = tuple[str, int | None]
OUTPUT = pa.schema([("kind", pa.string()), ("seq", pa.int64()), ("outcome", pa.string()), ("id", pa.int64()), ("body", pa.string())])


class Names:
    """Branches or faculties: id to name, with what the tables say about ids outside the component."""

    def __init__(self) -> None:
        self.names: dict[int, str] = {}
        self.by_name: dict[str, set[int]] = defaultdict(set)
        self.by_key: dict[str, set[int]] = defaultdict(set)
        self.keys: dict[int, str] = {}
        self.removed: set[int] = set()

    def has(self, key: int, absent: set[int]) -> bool:
        return key in self.names or key not in absent and key not in self.removed

    def taken(self, name: str, by_other_than: int) -> bool:
        return bool(self.by_name[name] - {by_other_than})

    def put(self, key: int, name: str, name_key: str) -> None:
        self._forget(key)
        self.names[key], self.keys[key] = name, name_key
        self.by_name[name].add(key)
        self.by_key[name_key].add(key)

    def remove(self, key: int) -> None:
        self._forget(key)
        self.removed.add(key)

    def _forget(self, key: int) -> None:
        if key in self.names:
            self.by_name[self.names.pop(key)].discard(key)
            self.by_key[self.keys.pop(key)].discard(key)


class Shelf:
    def __init__(self, bases: dict[str, int], stride: int) -> None:
        self.bases, self.stride = bases, stride
        self.titles: dict[int, str] = {}
        self.by_title: dict[str, set[int]] = defaultdict(set)
        self.stock: dict[tuple[int, int], list[dict]] = {}
        self.links: dict[tuple[int, int], set[int]] = {}
        self.holdings: dict[tuple[str, int], set[tuple[int, int]]] = defaultdict(set)
        self.deleted: set[int] = set()
        self.elsewhere: set[int] = set()
        self.changed_stock: set[tuple[int, int]] = set()
        self.changed_links: set[tuple[int, int]] = set()
        self.loans: dict[int, dict] = {}
        self.open: dict[tuple[int, int, int], set[int]] = defaultdict(set)
        self.requests: dict[int, dict] = {}
        self.pending: dict[tuple[int, int, int, str], int] = defaultdict(int)
        self.made: dict[tuple[str, int], int] = {}
        self.branches, self.faculties = Names(), Names()
        self.emails: set[str] = set()
        self.used: set[tuple[str, int]] = set()
        self.stocked: set[int] = set()

    # --- state rows, by kind

    def add(self, kind: str, row: dict) -> None:
        if kind == "book":
            self._title(row["id_book"], row["key"])
        elif kind == "stock":
            rows = self.stock.setdefault((row["id_book"], row["id_branch"]), [])
            rows.append(row)
            rows.sort(key=lambda r: r["id_inventory"])
            self._hold(row["id_book"], row["id_branch"])
        elif kind == "link":
            pair = row["id_book"], row["id_branch"]
            self._link(pair, self.links.get(pair, set()) | {row["id_faculty"]})
        elif kind == "loan":
            self._lend(row)
        elif kind == "request":
            self._ask(row)
        elif kind in ("branch", "faculty"):
            names = self.branches if kind == "branch" else self.faculties
            names.put(row["id"], row["name"], row["key"])
        elif kind == "email":
            self.emails.add(row["email"])
        elif kind == "stocked":
            self.stocked.add(row["id"])
        else:
            self.used.add((row["type"], row["id"]))

    def _title(self, book: int, key: str | None) -> None:
        self.by_title[self.titles.pop(book, None)].discard(book)
        if key is not None:
            self.titles[book] = key
            self.by_title[key].add(book)

    def _has_book(self, book: int, absent: set[int]) -> bool:
        return book in self.titles or book not in absent and book not in self.deleted

    def _hold(self, book: int, branch: int) -> None:
        """Note under its book and its branch whether a pair has stock or links."""
        pair = book, branch
        for holder in (("book", book), ("branch", branch)):
            if pair in self.stock or self.links.get(pair):
                self.holdings[holder].add(pair)
            else:
                self.holdings[holder].discard(pair)

    def _link(self, pair: tuple[int, int], faculties: set[int]) -> None:
        before = self.links.pop(pair, set())
        for faculty in before - faculties:
            self.holdings["faculty", faculty].discard(pair)
        for faculty in faculties - before:
            self.holdings["faculty", faculty].add(pair)
        if faculties:
            self.links[pair] = faculties
        self._hold(*pair)

    def _lend(self, loan: dict) -> None:
        self.loans[loan["id_loan"]] = loan
        if loan.get("returned_at") is None:
            self.open[loan["id_user"], loan["id_book"], loan["id_branch"]].add(loan["id_loan"])

    def _ask(self, request: dict) -> None:
        self.requests[request["id_request"]] = request
        self.pending[self._asked(request)] += request["status"] == "pending"

    @staticmethod
    def _asked(request: dict) -> tuple[int, int, int, str]:
        return request["id_user"], request["id_book"], request["id_branch"], request["request_type"]

    def _use(self, book: int, branch: int) -> None:
        self.used |= {("book", book), ("branch", branch)}

    # --- catalog commands

    def book(self, c: dict) -> Result:
        entries, absent = c.get("branch_faculties") or [], c["absent"]
        if c["title"] == "":
            return RULE_VIOLATION, None
        for e in entries:
            if e["copies_count"] > 0 and not (self.branches.has(e["branch_id"], absent["branch"])
                                              and all(self.faculties.has(f, absent["faculty"]) for f in e["faculty_ids"])):
                return FK_VIOLATION, None
        book = c.get("id_book")
        if book is None:
            book = min(self.by_title[c["key"]], default=self.bases["books"] + c["seq"])
        self._title(book, c["key"])
        for place, e in enumerate(entries):
            self._set_stock(book, e["branch_id"], e["copies_count"], c["seq"], place)
            if e["copies_count"] > 0:
                self._link((book, e["branch_id"]), set(e["faculty_ids"]))
                self.changed_links.add((book, e["branch_id"]))
        return OK, book

    def _set_stock(self, book: int, branch: int, copies: int, seq: int, place: int) -> None:
        """Leave one stock row with so many copies, or neither a row nor links for none."""
        pair = book, branch
        self.changed_stock.add(pair)
        rows = self.stock.pop(pair, [])
        if copies > 0:
            first = rows[0]["id_inventory"] if rows else self.bases["inventory"] + seq * self.stride + place
            self.stock[pair] = [{"id_inventory": first, "id_book": book, "id_branch": branch, "copies_count": copies,
                                 "times_issued": sum(r["times_issued"] for r in rows)}]
        else:
            self._link(pair, set())
            self.changed_links.add(pair)
        self._hold(*pair)

    def restock(self, c: dict) -> None:
        """Stock that a branch command of another component has set."""
        self._set_stock(c["id_book"], c["id_branch"], c["copies_count"], c["seq"], c["place"])

    def delete_book(self, c: dict) -> Result:
        book = c["book_id"]
        if book not in self.titles:
            return NOT_FOUND, None
        if ("book", book) in self.used:
            return FK_VIOLATION, None
        for book_branch in list(self.holdings["book", book]):
            self._set_stock(*book_branch, 0, 0, 0)
        self._title(book, None)
        self.deleted.add(book)
        return OK, book

    def branch(self, c: dict) -> Result:
        names, entries = self.branches, c.get("inventory") or []
        if c["name"] == "":
            return RULE_VIOLATION, None
        target = c.get("id_branch")
        if target is None:
            target = min(names.by_key[c["key"]], default=self.bases["branches"] + c["seq"])
        if names.taken(c["name"], target):
            return UNIQUE_VIOLATION, None
        if any(e["copies_count"] > 0 and not self._has_book(e["book_id"], c["absent"]["book"]) for e in entries):
            return FK_VIOLATION, None
        names.put(target, c["name"], c["key"])
        self.elsewhere.update(c.get("elsewhere") or [])
        for place, e in enumerate(entries):
            self._set_stock(e["book_id"], target, e["copies_count"], c["seq"], place)
        return OK, target

    def delete_branch(self, c: dict) -> Result:
        branch = c["branch_id"]
        if branch not in self.branches.names:
            return NOT_FOUND, None
        if branch in self.stocked or self.holdings["branch", branch]:
            return RULE_VIOLATION, None
        if ("branch", branch) in self.used:
            return FK_VIOLATION, None
        self.branches.remove(branch)
        return OK, branch

    def faculty(self, c: dict) -> Result:
        names, target = self.faculties, c.get("id_faculty")
        if target is None:
            target = min(names.by_name[c["name"]], default=self.bases["faculties"] + c["seq"])
        elif names.taken(c["name"], target):
            return UNIQUE_VIOLATION, None
        names.put(target, c["name"], c["name"])
        return OK, target

    def delete_faculty(self, c: dict) -> Result:
        faculty = c["faculty_id"]
        if faculty not in self.faculties.names:
            return NOT_FOUND, None
        if ("faculty", faculty) in self.used or self.holdings["faculty", faculty]:
            return FK_VIOLATION, None
        self.faculties.remove(faculty)
        return OK, faculty

    # --- users

    def register(self, c: dict) -> Result:
        faculty = c.get("faculty_id")
        if c["email"] in self.emails:
            return UNIQUE_VIOLATION, None
        if faculty is not None and not self.faculties.has(faculty, c["absent"]["faculty"]):
            return FK_VIOLATION, None
        self.emails.add(c["email"])
        self.used.add(("faculty", faculty))
        return OK, self.bases["app_users"] + c["seq"]

    def profile(self, c: dict) -> Result:
        return (PASSWORD_MISMATCH, None) if c["passwords_differ"] else (OK, c["actor_id"])

    # --- circulation

    def _issue(self, user: int, faculty: int | None, book: int, branch: int, c: dict) -> Result:
        rows = self.stock.get((book, branch))
        if not rows:
            return NOT_STOCKED, None
        if rows[0]["copies_count"] <= 0:
            return NO_COPIES, None
        rows[0]["copies_count"] -= 1
        rows[0]["times_issued"] += 1
        self.changed_stock.add((book, branch))
        loan = self.made["loan", c["seq"]] = self.bases["book_loans"] + c["seq"]
        self._lend({"id_loan": loan, "id_user": user, "id_book": book, "id_branch": branch, "id_faculty": faculty,
                    "issued_at": c["ts"], "changed": True})
        self._use(book, branch)
        return OK, loan

    def _close(self, loan: dict, ts: str) -> None:
        pair = loan["id_book"], loan["id_branch"]
        loan.update(returned_at=ts, changed=True)
        self.open[(loan["id_user"], *pair)].discard(loan["id_loan"])
        if self.stock.get(pair):
            self.stock[pair][0]["copies_count"] += 1
            self.changed_stock.add(pair)

    def issue(self, c: dict) -> Result:
        return self._issue(c["actor_id"], c.get("actor_faculty"), c["book_id"], c["branch_id"], c)

    def return_(self, c: dict) -> Result:
        named = c["loan_id"] if c.get("loan_id") is not None else self.made.get(("loan", c["loan_seq"]))
        loan = self.loans.get(named)
        if loan is None:
            return NOT_FOUND, None
        if c["actor_id"] != loan["id_user"] and c["actor_role"] != "admin":
            return FORBIDDEN, named
        if loan.get("returned_at") is not None:
            return ALREADY_RETURNED, named
        self._close(loan, c["ts"])
        return OK, named

    def request(self, c: dict) -> Result:
        user, book, branch, wish = asked = c["actor_id"], c["book_id"], c["branch_id"], c["request_type"]
        rows = self.stock.get((book, branch))
        if wish == "take" and not rows:
            return NOT_STOCKED, None
        if wish == "take" and rows[0]["copies_count"] <= 0:
            return NO_COPIES, None
        if wish == "return" and not self.open[user, book, branch]:
            return NO_ACTIVE_LOAN, None
        if self.pending[asked]:
            return DUPLICATE_PENDING, None
        request = self.made["request", c["seq"]] = self.bases["loan_requests"] + c["seq"]
        self._ask({"id_request": request, "id_user": user, "id_book": book, "id_branch": branch, "id_faculty": c.get("actor_faculty"),
                   "request_type": wish, "status": "pending", "created_at": c["ts"], "user_faculty": c.get("actor_faculty"), "changed": True})
        self._use(book, branch)
        return OK, request

    def decision(self, c: dict) -> Result:
        named = c["request_id"] if c.get("request_id") is not None else self.made.get(("request", c["request_seq"]))
        request = self.requests.get(named)
        if request is None:
            return NOT_FOUND, None
        if request["status"] != "pending":
            return ALREADY_PROCESSED, named
        user, book, branch, wish = asked = self._asked(request)
        if c["status"] == "approved" and wish == "take":
            outcome, _ = self._issue(user, request.get("user_faculty"), book, branch, c)
            if outcome != OK:
                return outcome, named
        elif c["status"] == "approved" and wish == "return":
            held = [self.loans[i] for i in self.open[user, book, branch]]
            if not held:
                return NO_ACTIVE_LOAN, named
            self._close(max(held, key=lambda loan: (loan["issued_at"], loan["id_loan"])), c["ts"])
        self.pending[asked] -= 1
        request.update(status=c["status"], approved_at=c["ts"], approved_by=c["actor_id"], changed=True)
        return OK, named

    # --- results

    def changes(self) -> Iterator[tuple[str, dict]]:
        """Rows of the final state that differ from the tables; a changed pair replaces all its rows.

        Pairs of books from elsewhere are left to the components of those books.
        """
        for pair in (p for p in self.changed_stock if p[0] not in self.elsewhere):
            yield "stock_pair", dict(zip(("id_book", "id_branch"), pair))
            yield from (("stock", row) for row in self.stock.get(pair, ()))
        for pair in (p for p in self.changed_links if p[0] not in self.elsewhere):
            yield "link_pair", dict(zip(("id_book", "id_branch"), pair))
            yield from (("link", {"id_book": pair[0], "id_branch": pair[1], "id_faculty": f}) for f in self.links.get(pair, ()))
        yield from (("loan", row) for row in self.loans.values() if row.get("changed"))
        yield from (("request", row) for row in self.requests.values() if row.get("changed"))


def fold_components(batches: Iterable[pa.RecordBatch], bases: dict[str, int], stride: int) -> Iterator[pa.RecordBatch]:
    """Apply sorted rows of (component, is_command, seq, kind, body), one component after the other."""
    shelf = component = None
    out: list[tuple] = []
    for batch in batches:
        for found, is_command, seq, kind, body in zip(*(column.to_pylist() for column in batch.columns)):
            if found != component or shelf is None:
                out += _changed(shelf)
                shelf, component = Shelf(bases, stride), found
            row = json.loads(body)
            if kind == "restock":
                shelf.restock(row)
            elif is_command:
                absent = row.get("absent") or []
                row["absent"] = {kind: {a["id"] for a in absent if a["type"] == kind} for kind in ("branch", "faculty", "book")}
                outcome, made = getattr(shelf, "return_" if kind == "return" else kind)(row)
                out.append(("outcome", seq, outcome, made, None))
            else:
                shelf.add(kind, row)
            if len(out) > 50_000:
                yield _batch(out)
                out = []
    yield _batch(out + _changed(shelf))


def _changed(shelf: Shelf | None) -> list[tuple]:
    return [(kind, None, None, None, json.dumps(row)) for kind, row in shelf.changes()] if shelf else []


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(OUTPUT)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, OUTPUT.types)], schema=OUTPUT)
