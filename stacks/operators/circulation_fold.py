"""Applying circulation commands one by one, in the order they arrive sorted.

Rows come clustered by (book, branch): first its stock row, open loans,
pending requests and the rows that commands name, then its commands.
Outcomes leave at once.  A pair holds its open loans, its pending requests
and rows that a later command names, however long its log is.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa

from ..model import (ALREADY_PROCESSED, ALREADY_RETURNED, DUPLICATE_PENDING, FORBIDDEN, NO_ACTIVE_LOAN,
                     NO_COPIES, NOT_FOUND, NOT_STOCKED, OK)

#: Kinds of incoming rows, in the order they are read.
STOCK, LOAN, REQUEST, COMMAND = range(4)

OUT_SCHEMA = (
    "row_kind string, seq bigint, outcome string, id_new bigint, id_ref bigint, "
    "id_inventory bigint, copies_count int, times_issued int, "
    "id_loan bigint, id_user bigint, id_faculty bigint, issued_at timestamp_ntz, returned_at timestamp_ntz, "
    "id_request bigint, request_type string, status string, created_at timestamp_ntz, "
    "approved_at timestamp_ntz, approved_by bigint, id_book bigint, id_branch bigint"
)
_ARROW = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string(), "timestamp_ntz": pa.timestamp("us")}
_OUT_ROWS = 8192
_LOAN_FIELDS = ("id_loan", "id_user", "id_faculty", "issued_at", "returned_at")
_REQUEST_FIELDS = ("id_request", "id_user", "id_faculty", "request_type", "status", "created_at", "approved_at", "approved_by")


def fold_rows(batches: Iterable[pa.RecordBatch], loan_base: int, request_base: int) -> Iterator[pa.RecordBatch]:
    """Outcomes and changed rows of all pairs in ``batches``."""
    schema = pa.schema([(name, _ARROW[kind]) for name, kind in (c.split() for c in OUT_SCHEMA.split(", "))])
    out: list[dict] = []
    pair = None
    for batch in batches:
        for row in batch.to_pylist():
            if pair is None or pair.key != (row["id_book"], row["id_branch"]):
                if pair is not None:
                    pair.finish()
                pair = Pair(row["id_book"], row["id_branch"], loan_base, request_base, out)
            pair.read(row)
            if len(out) >= _OUT_ROWS:
                yield pa.RecordBatch.from_pylist(out, schema=schema)
                out.clear()
    if pair is not None:
        pair.finish()
    if out:
        yield pa.RecordBatch.from_pylist(out, schema=schema)


class Pair:
    """One book in one branch while its commands go by."""

    def __init__(self, id_book: int, id_branch: int, loan_base: int, request_base: int, out: list[dict]):
        self.key = (id_book, id_branch)
        self.loan_base, self.request_base, self.out = loan_base, request_base, out
        self.stock: dict | None = None
        self.loans: dict[int, dict] = {}
        self.requests: dict[int, dict] = {}
        self.held: dict[int, set[int]] = {}        # open loans by user
        self.waiting: dict[tuple, set[int]] = {}   # pending requests by user and type

    def read(self, row: dict) -> None:
        source = row["source"]
        if source == COMMAND:
            outcome, id_new, id_ref = getattr(self, f"_{row['kind']}")(row)
            self._emit("outcome", seq=row["seq"], outcome=outcome, id_new=id_new, id_ref=id_ref)
        elif source == STOCK:
            self.stock = {c: row[c] for c in ("id_inventory", "copies_count", "times_issued")} | {"changed": False}
        elif source == LOAN:
            self._add_loan({c: row[c] for c in _LOAN_FIELDS}, row["uses"], changed=False)
        else:
            request = {c: row[c] for c in _REQUEST_FIELDS}
            self._add_request(request, row["requester_faculty"], row["uses"], changed=False)

    def finish(self) -> None:
        """Hand over what is still held."""
        if self.stock is not None and self.stock.pop("changed"):
            self._emit("stock", **self.stock)
        for loan in self.loans.values():
            self._hand_over("loan", loan, _LOAN_FIELDS)
        for request in self.requests.values():
            self._hand_over("request", request, _REQUEST_FIELDS)

    def _emit(self, row_kind: str, **values) -> None:
        self.out.append({"row_kind": row_kind, "id_book": self.key[0], "id_branch": self.key[1], **values})

    def _hand_over(self, row_kind: str, row: dict, fields: tuple[str, ...]) -> None:
        if row["changed"]:
            self._emit(row_kind, **{c: row[c] for c in fields})

    def _add_loan(self, loan: dict, uses: int | None, changed: bool) -> None:
        self.loans[loan["id_loan"]] = loan | {"uses": uses or 0, "changed": changed}
        if loan["returned_at"] is None:
            self.held.setdefault(loan["id_user"], set()).add(loan["id_loan"])

    def _add_request(self, request: dict, requester_faculty: int | None, uses: int | None, changed: bool) -> None:
        self.requests[request["id_request"]] = request | {
            "requester_faculty": requester_faculty, "uses": uses or 0, "changed": changed}
        if request["status"] == "pending":
            self.waiting.setdefault((request["id_user"], request["request_type"]), set()).add(request["id_request"])

    def _release_loan(self, loan: dict) -> None:
        if loan["returned_at"] is not None and loan["uses"] <= 0:
            self._hand_over("loan", self.loans.pop(loan["id_loan"]), _LOAN_FIELDS)

    def _release_request(self, request: dict) -> None:
        if request["status"] != "pending" and request["uses"] <= 0:
            self._hand_over("request", self.requests.pop(request["id_request"]), _REQUEST_FIELDS)

    def _no_copy(self) -> str | None:
        if self.stock is None:
            return NOT_STOCKED
        return NO_COPIES if self.stock["copies_count"] <= 0 else None

    def _lend(self, user: int, faculty: int | None, command: dict) -> tuple[str, int | None]:
        refusal = self._no_copy()
        if refusal:
            return refusal, None
        id_loan = self.loan_base + command["seq"]
        self._add_loan({"id_loan": id_loan, "id_user": user, "id_faculty": faculty, "issued_at": command["ts"], "returned_at": None},
                       command["uses"], changed=True)
        self.stock["copies_count"] -= 1
        self.stock["times_issued"] += 1
        self.stock["changed"] = True
        return OK, id_loan

    def _take_back(self, loan: dict, ts) -> None:
        loan.update(returned_at=ts, changed=True)
        held = self.held[loan["id_user"]]
        held.discard(loan["id_loan"])
        if not held:
            del self.held[loan["id_user"]]
        if self.stock is not None:
            self.stock["copies_count"] += 1
            self.stock["changed"] = True

    def _newest_loan(self, user: int) -> dict | None:
        held = [self.loans[i] for i in self.held.get(user, ())]
        return max(held, key=lambda loan: (loan["issued_at"], loan["id_loan"]), default=None)

    def _issue(self, command: dict) -> tuple[str, int | None, int | None]:
        outcome, id_loan = self._lend(command["actor_id"], command["actor_faculty"], command)
        return outcome, id_loan, None

    def _return(self, command: dict) -> tuple[str, int | None, int | None]:
        id_loan = command["loan_id"]
        if id_loan is None and command["loan_seq"] is not None:
            id_loan = self.loan_base + command["loan_seq"]
        loan = self.loans.get(id_loan)
        if loan is None:
            return NOT_FOUND, None, None
        loan["uses"] -= 1
        if command["actor_id"] != loan["id_user"] and command["actor_role"] != "admin":
            outcome = FORBIDDEN
        elif loan["returned_at"] is not None:
            outcome = ALREADY_RETURNED
        else:
            outcome = OK
            self._take_back(loan, command["ts"])
        self._release_loan(loan)
        return outcome, None, id_loan

    def _request(self, command: dict) -> tuple[str, int | None, int | None]:
        user, kind = command["actor_id"], command["request_type"]
        refusal = self._no_copy() if kind == "take" else None
        if kind == "return" and user not in self.held:
            refusal = NO_ACTIVE_LOAN
        if refusal is None and self.waiting.get((user, kind)):
            refusal = DUPLICATE_PENDING
        if refusal:
            return refusal, None, None
        id_request = self.request_base + command["seq"]
        request = {"id_request": id_request, "id_user": user, "id_faculty": command["actor_faculty"], "request_type": kind,
                   "status": "pending", "created_at": command["ts"], "approved_at": None, "approved_by": None}
        self._add_request(request, command["actor_faculty"], command["uses"], changed=True)
        return OK, id_request, None

    def _decision(self, command: dict) -> tuple[str, int | None, int | None]:
        id_request = command["request_id"]
        if id_request is None and command["request_seq"] is not None:
            id_request = self.request_base + command["request_seq"]
        request = self.requests.get(id_request)
        if request is None:
            return NOT_FOUND, None, None
        request["uses"] -= 1
        outcome, id_loan = (OK, None) if request["status"] == "pending" else (ALREADY_PROCESSED, None)
        if outcome == OK and command["status"] == "approved":
            outcome, id_loan = self._carry_out(request, command)
        if outcome == OK:
            group = (request["id_user"], request["request_type"])
            self.waiting[group].discard(id_request)
            if not self.waiting[group]:
                del self.waiting[group]
            request.update(status=command["status"], approved_at=command["ts"], approved_by=command["actor_id"], changed=True)
        self._release_request(request)
        return outcome, id_loan, id_request

    def _carry_out(self, request: dict, command: dict) -> tuple[str, int | None]:
        """Lend or take back what an approved request asks for."""
        if request["request_type"] == "take":
            return self._lend(request["id_user"], request["requester_faculty"], command)
        if request["request_type"] == "return":
            loan = self._newest_loan(request["id_user"])
            if loan is None:
                return NO_ACTIVE_LOAN, None
            self._take_back(loan, command["ts"])
            self._release_loan(loan)
        return OK, None
