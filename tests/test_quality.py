"""Audits find planted faults and stay silent on the clean seed catalog."""

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from stacks.operators import quality
from tests.conftest import T0, dec, seed_rows


def test_clean_seed_has_no_findings(seed):
    assert quality.audit_checks(seed).count() == 0
    assert quality.audit_unique(seed).count() == 0
    assert quality.audit_references(seed).count() == 0


def test_planted_faults_are_found(make_library):
    rows = seed_rows()
    # Faulty rows made up for the test.
    rows["books"] = rows["books"] + [
        (7, "x" * 301, 1499, 0, -1, dec("-5"), 42),
        (7, "Repeated id", None, None, None, None, None),
    ]
    rows["branches"] = rows["branches"] + [(4, "северный филиал"), (5, "Северный филиал")]
    rows["app_users"] = rows["app_users"] + [
        (3, "Lib", " Admin@Example.com", "s", "h", "librarian", 99, T0)]
    rows["inventory"] = rows["inventory"] + [(8, 1, 1, -1, 0), (9, 77, 1, 1, 0)]
    rows["loan_requests"] = [
        (1, 2, 1, 1, None, "extend", "Approved", T0, None, 55),
        (1, 2, 1, 1, None, "extend", "Approved", T0, None, 55),
    ]
    lib = make_library(**rows)
    checks = {(r["table_name"], r["rule"], r["row_key"]) for r in quality.audit_checks(lib).collect()}
    assert {("books", "title:max_length", "7"), ("books", "publication_year:range", "7"),
            ("books", "pages_count:min", "7"), ("books", "illustrations_count:min", "7"),
            ("books", "price:min", "7"), ("app_users", "role:allowed", "3"),
            ("inventory", "copies_count:min", "8"), ("loan_requests", "request_type:allowed", "1"),
            ("loan_requests", "status:allowed", "1")} == checks
    unique = {(r["table_name"], r["rule"], r["row_key"], r["n"]) for r in quality.audit_unique(lib).collect()}
    assert ("books", "id_book", "7", 2) in unique
    assert ("branches", "name", "Северный филиал", 2) in unique
    assert ("inventory", "id_book,id_branch", "1|1", 2) in unique
    assert ("loan_requests", "id_request", "1", 2) in unique
    refs = {(r["table_name"], r["column_name"], r["row_key"], r["missing_id"])
            for r in quality.audit_references(lib).collect()}
    assert refs == {("books", "id_publisher", "7", 42), ("app_users", "id_faculty", "3", 99),
                    ("inventory", "id_book", "9", 77), ("loan_requests", "approved_by", "1", 55)}
    collisions = {r["name_key"]: r["ids"] for r in quality.branch_name_collisions(lib).collect()}
    assert collisions == {"северный филиал": [2, 4, 5]}
    emails = {r["email_key"]: r["ids"] for r in quality.email_collisions(lib).collect()}
    assert emails == {"admin@example.com": [1, 3]}


def test_eligibility_outcomes(seed, make_library):
    rows = seed_rows()
    rows["branches"] = rows["branches"] + [(4, "Пустой филиал"), (5, "Архив")]
    rows["book_loans"] = [(1, 2, 1, 5, None, T0, T0 + dt.timedelta(days=3))]
    lib = make_library(**rows)
    branches = {r["id_branch"]: r["outcome"] for r in quality.branch_delete_eligibility(lib).collect()}
    assert branches == {1: "rule_violation", 2: "rule_violation", 3: "rule_violation", 4: "ok",
                        5: "fk_violation"}
    books = {r["id_book"]: (r["stock_rows"], r["loans"], r["outcome"])
             for r in quality.book_delete_eligibility(lib).collect()}
    assert books[1] == (2, 1, "fk_violation") and books[2] == (1, 0, "ok")


def test_reference_audit_leaves_child_rows_in_place(make_library, monkeypatch):
    rows = seed_rows()
    rows["book_loans"] = [(n, 2, 1 + n % 9, 1, None, T0, None) for n in range(300)]
    lib = make_library(**rows)
    audit = quality.audit_references(lib)
    plan = audit._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(parent" not in plan
    found = sorted(map(tuple, audit.collect()))
    assert found == sorted(("book_loans", "id_book", str(n), 1 + n % 9) for n in range(300) if n % 9 > 5)
    monkeypatch.setattr(quality, "FEW_MISSING", 0)
    assert sorted(map(tuple, quality.audit_references(lib).collect())) == found


def test_audit_summary_leaves_child_rows_in_place(seed):
    plan = quality.quality_audit_summary(seed)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(parent" not in plan


def test_unique_audit_bounds_the_ids_of_a_task(make_library, monkeypatch):
    monkeypatch.setattr(quality, "IDS_A_TASK", 100)
    loans = [(n, 2, 1, 1, None, T0, None) for n in range(600)]
    audit = quality.audit_unique(make_library(book_loans=loans + loans[:400]))
    found = audit.withColumn("task", F.spark_partition_id()).collect()
    assert sorted(int(r.row_key) for r in found) == list(range(400)) and {(r.rule, r.n) for r in found} == {("id_loan", 2)}
    assert max(Counter(r.task for r in found).values()) < 100
