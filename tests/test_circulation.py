"""Circulation against a plain sequential model over the whole log.

The model keeps one global state (stock rows, loans, requests) and applies
every command in seq order with ordinary Python, without any notion of
pairs, partitions or folds.  The Spark jobs must reach the same outcomes
and the same final tables.
"""

import os

import pyarrow.parquet as pq
import pytest

from stacks import load_library
from stacks.operators import circulation, circulation_sets
from stacks.operators.commands import prepare_commands
from stacks.streaming.circulation import replay_in_slices

SF = "sf0.01"


def _table(sf_dir, name, key):
    rows = pq.read_table(os.path.join(sf_dir, f"{name}.parquet")).to_pylist()
    seen, out = set(), []
    for r in rows:
        if r[key] not in seen:
            seen.add(r[key])
            out.append(r)
    return out


def model(sf_dir, commands, phases=None):
    """Apply commands (dicts with pre_outcome and parsed fields) one at a time."""
    phases = phases or {}
    users = {u["id_user"]: u for u in pq.read_table(os.path.join(sf_dir, "app_users.parquet")).to_pylist()}
    stock = {}
    for r in pq.read_table(os.path.join(sf_dir, "inventory.parquet")).to_pylist():
        pair = (r["id_book"], r["id_branch"])
        if pair not in stock or r["id_inventory"] < stock[pair]["id_inventory"]:
            stock[pair] = dict(r)
    loans = {r["id_loan"]: dict(r) for r in _table(sf_dir, "book_loans", "id_loan")}
    requests = {r["id_request"]: dict(r) for r in _table(sf_dir, "loan_requests", "id_request")}
    loan_base, request_base = max(loans), max(requests)
    made_loan, made_request, outcomes = {}, {}, {}

    def issue(user, faculty, book, branch, ts, seq):
        row = stock.get((book, branch))
        if row is None:
            return "not_stocked", None
        if row["copies_count"] <= 0:
            return "no_copies", None
        lid = loan_base + seq
        loans[lid] = {"id_loan": lid, "id_user": user, "id_book": book, "id_branch": branch,
                      "id_faculty": faculty, "issued_at": ts, "returned_at": None}
        row["copies_count"] -= 1
        row["times_issued"] += 1
        return "ok", lid

    def close(loan, ts):
        loan["returned_at"] = ts
        row = stock.get((loan["id_book"], loan["id_branch"]))
        if row is not None:
            row["copies_count"] += 1

    def open_loans(user, book, branch):
        return [L for L in loans.values() if L["id_user"] == user and L["id_book"] == book
                and L["id_branch"] == branch and L["returned_at"] is None]

    for c in sorted(commands, key=lambda c: (phases.get(c["kind"], 0), c["seq"])):
        seq, kind, ts, actor = c["seq"], c["kind"], c["ts"], c["actor_id"]
        if c["pre_outcome"] is not None:
            outcomes[seq] = c["pre_outcome"]
            continue
        user = users.get(actor)
        faculty = user["id_faculty"] if user else None
        if kind == "issue":
            outcomes[seq], lid = issue(actor, faculty, c["book_id"], c["branch_id"], ts, seq)
            if lid is not None:
                made_loan[seq] = lid
        elif kind == "return":
            lid = c["loan_id"] if c["loan_id"] is not None else made_loan.get(c["loan_seq"])
            loan = loans.get(lid)
            if loan is None:
                outcomes[seq] = "not_found"
            elif actor != loan["id_user"] and user["role"] != "admin":
                outcomes[seq] = "forbidden"
            elif loan["returned_at"] is not None:
                outcomes[seq] = "already_returned"
            else:
                close(loan, ts)
                outcomes[seq] = "ok"
        elif kind == "request":
            book, branch, rtype = c["book_id"], c["branch_id"], c["request_type"]
            row = stock.get((book, branch))
            if rtype == "take" and row is None:
                outcomes[seq] = "not_stocked"
            elif rtype == "take" and row["copies_count"] <= 0:
                outcomes[seq] = "no_copies"
            elif rtype == "return" and not open_loans(actor, book, branch):
                outcomes[seq] = "no_active_loan"
            elif any(R["id_user"] == actor and R["id_book"] == book and R["id_branch"] == branch
                     and R["request_type"] == rtype and R["status"] == "pending" for R in requests.values()):
                outcomes[seq] = "duplicate_pending"
            else:
                rid = request_base + seq
                requests[rid] = {"id_request": rid, "id_user": actor, "id_book": book, "id_branch": branch,
                                 "id_faculty": faculty, "request_type": rtype, "status": "pending",
                                 "created_at": ts, "approved_at": None, "approved_by": None}
                made_request[seq] = rid
                outcomes[seq] = "ok"
        else:
            rid = c["request_id"] if c["request_id"] is not None else made_request.get(c["request_seq"])
            req = requests.get(rid)
            if req is None:
                outcomes[seq] = "not_found"
                continue
            if req["status"] != "pending":
                outcomes[seq] = "already_processed"
                continue
            result = "ok"
            if c["status"] == "approved":
                requester = users.get(req["id_user"])
                if req["request_type"] == "take":
                    result, lid = issue(req["id_user"], requester["id_faculty"] if requester else None,
                                        req["id_book"], req["id_branch"], ts, seq)
                    if lid is not None:
                        made_loan[seq] = lid
                elif req["request_type"] == "return":
                    held = open_loans(req["id_user"], req["id_book"], req["id_branch"])
                    if not held:
                        result = "no_active_loan"
                    else:
                        close(max(held, key=lambda L: (L["issued_at"], L["id_loan"])), ts)
            if result == "ok":
                req.update(status=c["status"], approved_at=ts, approved_by=actor)
            outcomes[seq] = result
    return outcomes, stock, loans, requests


@pytest.fixture(scope="module")
def setup(spark, data_root):
    sf_dir = os.path.join(data_root, SF)
    lib = load_library(spark, sf_dir)
    cmds = [r.asDict() for r in prepare_commands(lib, circulation.CIRCULATION_KINDS).collect()]
    return sf_dir, lib, cmds


def _compare(result, expected):
    outcomes, stock, loans, requests = expected
    got = {r["seq"]: r["outcome"] for r in result.outcomes.collect()}
    assert got == outcomes
    inv = {r["id_inventory"]: (r["copies_count"], r["times_issued"]) for r in result.library.inventory.collect()}
    for row in stock.values():
        assert inv[row["id_inventory"]] == (row["copies_count"], row["times_issued"])
    got_loans = {r["id_loan"]: (r["id_user"], r["id_book"], r["id_branch"], r["id_faculty"], r["issued_at"],
                                r["returned_at"]) for r in result.library.book_loans.collect()}
    assert got_loans == {k: (L["id_user"], L["id_book"], L["id_branch"], L["id_faculty"], L["issued_at"],
                             L["returned_at"]) for k, L in loans.items()}
    got_requests = {r["id_request"]: (r["status"], r["approved_at"], r["approved_by"])
                    for r in result.library.loan_requests.collect()}
    assert got_requests == {k: (R["status"], R["approved_at"], R["approved_by"]) for k, R in requests.items()}


def test_replay_matches_sequential_model(setup):
    sf_dir, lib, cmds = setup
    _compare(circulation.replay_circulation(lib), model(sf_dir, cmds))


def test_returns_after_issues_match_model(setup):
    sf_dir, lib, cmds = setup
    kinds = ("issue", "return")
    result = circulation_sets.return_loans(lib)
    expected = model(sf_dir, [c for c in cmds if c["kind"] in kinds], {"issue": 0, "return": 1})
    _compare(result, expected)


def test_decisions_after_requests_match_model(setup):
    sf_dir, lib, cmds = setup
    kinds = ("request", "decision")
    result = circulation.decide_requests(lib)
    expected = model(sf_dir, [c for c in cmds if c["kind"] in kinds], {"request": 0, "decision": 1})
    _compare(result, expected)


@pytest.mark.parametrize("job, kind", [(circulation_sets.issue_loans, "issue"), (circulation_sets.submit_requests, "request")])
def test_commands_of_one_kind_match_model(setup, job, kind):
    sf_dir, lib, cmds = setup
    _compare(job(lib), model(sf_dir, [c for c in cmds if c["kind"] == kind]))


def test_issues_never_exceed_starting_copies(setup):
    _, lib, _ = setup
    result = circulation_sets.issue_loans(lib)
    assert result.library.inventory.where(
        "copies_count < 0").join(lib.inventory.where("copies_count >= 0"), "id_inventory", "left_semi").count() == 0


def test_replay_in_slices_equals_one_run(setup, tmp_path):
    _, lib, _ = setup
    whole = {r["seq"]: (r["outcome"], r["id_new"]) for r in circulation.replay_circulation(lib).outcomes.collect()}
    sliced = replay_in_slices(lib, str(tmp_path / "replay"), rows_per_slice=300)
    got = {r["seq"]: (r["outcome"], r["id_new"]) for r in sliced.collect()}
    assert got == whole
    resumed = replay_in_slices(lib, str(tmp_path / "replay"), rows_per_slice=300)
    assert resumed.count() == len(whole)


def test_copies_plus_open_loans_is_conserved(setup):
    _, lib, _ = setup
    result = circulation.replay_circulation(lib)

    def held(library):
        single = library.inventory.groupBy("id_book", "id_branch").count().where("count = 1")
        stock = library.inventory.join(single.select("id_book", "id_branch"), ["id_book", "id_branch"])
        open_loans = (library.book_loans.distinct().where("returned_at IS NULL")
                      .groupBy("id_book", "id_branch").count().withColumnRenamed("count", "open"))
        rows = stock.join(open_loans, ["id_book", "id_branch"], "left").collect()
        return {(r["id_book"], r["id_branch"]): r["copies_count"] + (r["open"] or 0) for r in rows}

    before, after = held(lib), held(result.library)
    assert after == before
