"""A busy pair's state stays as small as its open loans, and small batches write few rows."""

import datetime as dt

from stacks.operators.circulation_fold import COMMAND, STOCK, Pair
from stacks.plans.ranking import running_count

FIELDS = ("id_book", "id_branch", "source", "id_inventory", "copies_count", "times_issued", "seq", "kind", "ts", "actor_id",
          "actor_role", "actor_faculty", "request_type", "status", "loan_id", "loan_seq", "request_id", "request_seq", "uses")


def _row(**values):
    return dict.fromkeys(FIELDS) | {"id_book": 1, "id_branch": 1} | values


def test_closed_loans_and_decided_requests_are_let_go():
    out = []
    pair = Pair(1, 1, 1000, 2000, out)
    pair.read(_row(source=STOCK, id_inventory=5, copies_count=2, times_issued=0))
    now, most = dt.datetime(2026, 7, 1), 0
    for i in range(0, 4000, 4):
        common = {"source": COMMAND, "ts": now, "actor_id": 7, "actor_role": "admin"}
        pair.read(_row(seq=i, kind="issue", uses=2, **common))
        pair.read(_row(seq=i + 1, kind="return", loan_seq=i, **common))
        pair.read(_row(seq=i + 2, kind="return", loan_seq=i, **common))
        pair.read(_row(seq=i + 3, kind="request", request_type="take", uses=1, **common))
        pair.read(_row(seq=10_000 + i, kind="decision", request_seq=i + 3, status="rejected", **common))
        most = max(most, len(pair.loans) + len(pair.requests) + len(pair.held) + len(pair.waiting))
    pair.finish()
    assert most == 0
    outcomes = [r["outcome"] for r in out if r["row_kind"] == "outcome"]
    assert outcomes == ["ok", "ok", "already_returned", "ok", "ok"] * 1000
    assert sum(r["row_kind"] == "loan" for r in out) == sum(r["row_kind"] == "request" for r in out) == 1000
    assert [(r["copies_count"], r["times_issued"]) for r in out if r["row_kind"] == "stock"] == [(2, 1000)]


def test_running_count_crosses_ranges(spark):
    rows = [(k, s) for k in (1, 2) for s in (*range(-5, 37, 3), 95, 101)]
    got = running_count(spark.createDataFrame(rows, "k long, s long"), ["k"], "s", "n", width=10).collect()
    assert sorted((r.k, r.n, r.s) for r in got) == [(k, i + 1, s) for k in (1, 2) for i, s in enumerate(sorted(s for j, s in rows if j == k))]
