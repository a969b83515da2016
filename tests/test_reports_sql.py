"""Reports over the sample tables against their reference SQL run in DuckDB."""

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb
import pytest

from stacks import jobs
from stacks.model import TABLES
from stacks.operators import activity, catalog, commands, display, holdings, quality
from stacks.sources import tables

SF = "sf0.01"

CASES = {
    "load_library": (jobs.load_library, tables.LOAD_REPORT_SQL),
    "loan_dedup": (jobs.loan_dedup, tables.LOAN_DEDUP_SQL),
    "request_dedup": (jobs.request_dedup, tables.REQUEST_DEDUP_SQL),
    "library_stats": (jobs.library_stats, catalog.LIBRARY_STATS_SQL),
    "book_catalog": (jobs.book_catalog, catalog.BOOK_CATALOG_SQL),
    "search_books": (lambda s, d: jobs.search_books(s, d, title="the", author="ин", publisher="press"),
                     catalog.SEARCH_BOOKS_SQL),
    "quick_search": (lambda s, d: jobs.quick_search(s, d, title="of"), catalog.QUICK_SEARCH_SQL),
    "book_options": (jobs.book_options, catalog.BOOK_OPTIONS_SQL),
    "book_count_in_branch": (jobs.book_count_in_branch, holdings.BOOK_COUNT_IN_BRANCH_SQL),
    "faculties_by_book": (jobs.faculties_by_book, holdings.FACULTIES_BY_BOOK_SQL),
    "book_branch_report": (jobs.book_branch_report, holdings.BOOK_BRANCH_REPORT_SQL),
    "top_issued": (jobs.top_issued, holdings.TOP_ISSUED_SQL),
    "book_availability": (jobs.book_availability, holdings.BOOK_AVAILABILITY_SQL),
    "book_distribution": (jobs.book_distribution, holdings.BOOK_DISTRIBUTION_SQL),
    "branch_summary": (jobs.branch_summary, holdings.BRANCH_SUMMARY_SQL),
    "branch_inventory": (jobs.branch_inventory, holdings.BRANCH_INVENTORY_SQL),
    "branch_stock_sheet": (jobs.branch_stock_sheet, holdings.BRANCH_STOCK_SHEET_SQL),
    "faculty_books": (jobs.faculty_books, holdings.FACULTY_BOOKS_SQL),
    "unstocked_faculty_links": (jobs.unstocked_faculty_links, holdings.UNSTOCKED_FACULTY_LINKS_SQL),
    "stock_loan_reconciliation": (jobs.stock_loan_reconciliation, holdings.STOCK_LOAN_RECONCILIATION_SQL),
    "issue_counter_reconciliation": (jobs.issue_counter_reconciliation, holdings.ISSUE_COUNTER_RECONCILIATION_SQL),
    "pending_take_allocation": (jobs.pending_take_allocation, holdings.PENDING_TAKE_ALLOCATION_SQL),
    "user_profiles": (jobs.user_profiles, activity.USER_PROFILES_SQL),
    "user_loans": (jobs.user_loans, activity.USER_LOANS_SQL),
    "request_history": (jobs.request_history, activity.REQUEST_HISTORY_SQL),
    "user_requests": (jobs.user_requests, activity.USER_REQUESTS_SQL),
    "pending_requests": (jobs.pending_requests, activity.PENDING_REQUESTS_SQL),
    "filter_requests": (lambda s, d: jobs.filter_requests(s, d, student=" ЛА ", date_from=dt.date(2024, 1, 1),
                                                          date_to=dt.date(2024, 3, 31)),
                        activity.FILTER_REQUESTS_SQL),
    "account_timeline": (jobs.account_timeline, activity.ACCOUNT_TIMELINE_SQL),
    "book_student_count": (jobs.book_student_count, activity.BOOK_STUDENT_COUNT_SQL),
    "book_student_loans": (jobs.book_student_loans, activity.BOOK_STUDENT_LOANS_SQL),
    "daily_loan_activity": (jobs.daily_loan_activity, activity.DAILY_LOAN_ACTIVITY_SQL),
    "request_turnaround": (jobs.request_turnaround, activity.REQUEST_TURNAROUND_SQL),
    "request_status_summary": (jobs.request_status_summary, activity.REQUEST_STATUS_SUMMARY_SQL),
    "branch_open_loans": (jobs.branch_open_loans, activity.BRANCH_OPEN_LOANS_SQL),
    "user_activity_summary": (jobs.user_activity_summary, activity.USER_ACTIVITY_SUMMARY_SQL),
    "faculty_loan_report": (jobs.faculty_loan_report, activity.FACULTY_LOAN_REPORT_SQL),
    "multiple_open_loans": (jobs.multiple_open_loans, activity.MULTIPLE_OPEN_LOANS_SQL),
    "audit_checks": (jobs.audit_checks, quality.AUDIT_CHECKS_SQL),
    "audit_unique": (jobs.audit_unique, quality.AUDIT_UNIQUE_SQL),
    "audit_references": (jobs.audit_references, quality.AUDIT_REFERENCES_SQL),
    "quality_audit_summary": (jobs.quality_audit_summary, quality.QUALITY_AUDIT_SUMMARY_SQL),
    "title_collisions": (jobs.title_collisions, quality.TITLE_COLLISIONS_SQL),
    "branch_name_collisions": (jobs.branch_name_collisions, quality.BRANCH_NAME_COLLISIONS_SQL),
    "email_collisions": (jobs.email_collisions, quality.EMAIL_COLLISIONS_SQL),
    "unused_authors": (jobs.unused_authors, quality.UNUSED_AUTHORS_SQL),
    "book_delete_eligibility": (jobs.book_delete_eligibility, quality.BOOK_DELETE_ELIGIBILITY_SQL),
    "branch_delete_eligibility": (jobs.branch_delete_eligibility, quality.BRANCH_DELETE_ELIGIBILITY_SQL),
    "faculty_delete_eligibility": (jobs.faculty_delete_eligibility, quality.FACULTY_DELETE_ELIGIBILITY_SQL),
    "display_catalog": (jobs.display_catalog, display.DISPLAY_CATALOG_SQL),
    "display_request_history": (jobs.display_request_history, display.DISPLAY_REQUEST_HISTORY_SQL),
    "screen_actors": (jobs.screen_actors, commands.SCREEN_ACTORS_SQL),
}


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return format(v.normalize(), "f")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _bag(rows):
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def duck(sf_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(sf_dir, t)}.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql(spark, data_root, name):
    sf_dir = os.path.join(data_root, SF)
    job, sql = CASES[name]
    got, want = _bag(job(spark, sf_dir).collect()), _bag(duck(sf_dir, sql))
    assert got == want, (list((got - want).elements())[:3], list((want - got).elements())[:3])


def test_filter_parameter_is_literal(spark, data_root):
    sf_dir = os.path.join(data_root, SF)
    assert jobs.filter_requests(spark, sf_dir, student="%").count() == 0
