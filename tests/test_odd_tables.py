"""Jobs over the small tables with nulls, repeated rows and repeated keys."""

import os

import pytest

from stacks import jobs


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


@pytest.mark.parametrize("name", [
    "load_library", "loan_dedup", "book_catalog", "book_distribution", "account_timeline",
    "daily_loan_activity", "quality_audit_summary", "validate_commands", "book_upsert_batch",
    "branch_upsert_batch", "faculty_upsert_batch", "user_registration_batch", "loan_issue_batch",
])
def test_job_runs_on_odd_tables(spark, odd, name):
    assert getattr(jobs, name)(spark, odd).count() >= 0


def test_dedup_keeps_one_row_per_id(spark, odd):
    loans = jobs.loan_dedup(spark, odd)
    assert loans.count() == loans.select("id_loan").distinct().count()
    report = {r["table_name"]: (r["rows"], r["distinct_rows"]) for r in jobs.load_library(spark, odd).collect()}
    assert report["book_loans"][1] == loans.count()
    assert all(rows >= distinct for rows, distinct in report.values())
