"""Hand-derived answers over the shipped seed catalog."""

import datetime as dt

from stacks.operators import activity, catalog, circulation, holdings, maintenance
from tests.conftest import seed_rows


def rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_library_stats(seed):
    assert rows(catalog.library_stats(seed), "books", "branches", "faculties") == [(6, 3, 4)]


def test_search_by_author_matches_joined_names(seed):
    assert [r[0] for r in rows(catalog.search_books(seed, author="мартин"), "id_book")] == [6, 1]


def test_search_by_publisher(seed):
    assert [r[0] for r in rows(catalog.search_books(seed, publisher="  питер "), "id_book")] == [5, 4, 1]


def test_search_blank_means_no_filter(seed):
    assert catalog.search_books(seed, title="   ").count() == 6


def test_book_count_in_branch(seed):
    got = dict(((b, t), c) for b, t, c in rows(holdings.book_count_in_branch(seed),
                                                "branch_key", "title_key", "copies_count"))
    assert got[("центральный филиал", "чистый код")] == 9
    assert got[("северный филиал", "чистый код")] == 4
    assert ("южный филиал", "чистый код") not in got


def test_faculties_by_book(seed):
    got = rows(holdings.faculties_by_book(seed).where("title_key = 'чистый код'"),
               "branch_key", "faculty_name", "usage_count", "faculties_count")
    assert got == [("центральный филиал", "ФКН", 1, 1)]


def test_top_issued_orders_ties_by_binary_title(seed):
    assert [r[0] for r in rows(holdings.top_issued(seed), "id_book")] == [6, 3, 2, 5, 4, 1]


def test_book_availability_default_branch(seed):
    got = rows(holdings.book_availability(seed).where("id_book = 1").orderBy("branch_name"),
               "id_branch", "copies_count", "is_default")
    assert got == [(2, 4, True), (1, 9, False)]


def test_book_distribution_zero_fills(seed):
    got = rows(holdings.book_distribution(seed).where("id_book = 1").orderBy("branch_name"),
               "id_branch", "copies_count", "faculty_ids")
    assert got == [(2, 4, []), (1, 9, [1]), (3, 0, [])]


def test_branch_summary(seed):
    got = rows(holdings.branch_summary(seed).orderBy("name"), "id_branch", "total_copies", "books_count")
    assert got == [(2, 11, 2), (1, 27, 3), (3, 13, 2)]


def _commands(make_library, commands, **extra):
    base = seed_rows()
    base.update(extra)
    base["api_commands"] = commands
    return make_library(**base)


T = dt.datetime(2026, 8, 1, 10, 0, 0)


def test_delete_book_removes_stock_and_links(make_library):
    lib = _commands(make_library, [(1, T, 1, "delete_book", '{"book_id": 1}')])
    new, out = maintenance.delete_books(lib)
    assert rows(out, "outcome") == [("ok",)]
    assert new.inventory.count() == 5
    assert new.book_authors.count() == 5
    assert new.book_faculty.count() == 5


def test_delete_branch_with_stock_is_a_rule_violation(make_library):
    lib = _commands(make_library, [(1, T, 1, "delete_branch", '{"branch_id": 3}')])
    _, out = maintenance.delete_branches(lib)
    assert rows(out, "outcome") == [("rule_violation",)]


def test_delete_faculty(make_library):
    lib = _commands(make_library, [(1, T, 1, "delete_faculty", '{"faculty_id": 4}'),
                                   (2, T, 1, "delete_faculty", '{"faculty_id": 1}'),
                                   (3, T, 1, "delete_faculty", '{"faculty_id": 4}')])
    _, out = maintenance.delete_faculties(lib)
    assert sorted(rows(out, "seq", "outcome")) == [(1, "ok"), (2, "fk_violation"), (3, "not_found")]


def test_request_then_approval_issues_the_book(make_library):
    lib = _commands(make_library, [
        (1, T, 2, "request", '{"book_id": 1, "branch_id": 1, "request_type": "take"}'),
        (2, T + dt.timedelta(hours=1), 1, "decision", '{"request_seq": 1, "status": "approved"}'),
    ])
    result = circulation.replay_circulation(lib)
    assert sorted(rows(result.outcomes, "seq", "outcome")) == [(1, "ok"), (2, "ok")]
    stock = rows(result.library.inventory.where("id_inventory = 1"), "copies_count", "times_issued")
    assert stock == [(8, 1)]
    loans = rows(result.library.book_loans, "id_user", "id_book", "id_branch", "id_faculty", "returned_at")
    assert loans == [(2, 1, 1, 1, None)]


def test_request_then_rejection_stamps_only(make_library):
    lib = _commands(make_library, [
        (1, T, 2, "request", '{"book_id": 1, "branch_id": 1, "request_type": "take"}'),
        (2, T + dt.timedelta(hours=1), 1, "decision", '{"request_seq": 1, "status": "rejected"}'),
    ])
    result = circulation.replay_circulation(lib)
    assert rows(result.library.inventory.where("id_inventory = 1"), "copies_count") == [(9,)]
    assert result.library.book_loans.count() == 0
    req = rows(result.library.loan_requests, "status", "approved_by", "approved_at")
    assert req == [("rejected", 1, T + dt.timedelta(hours=1))]


def test_student_report_counts_every_borrower(make_library):
    base = seed_rows()
    base["book_loans"] = [
        (1, 1, 1, 1, None, T, None), (2, 2, 1, 2, 1, T, T), (3, 2, 1, 1, 2, T, None), (3, 2, 1, 1, 2, T, None)]
    lib = make_library(**base)
    counts = dict(rows(activity.book_student_count(lib), "id_book", "students_count"))
    assert counts[1] == 2 and counts[2] == 0
    loans = sorted(rows(activity.book_student_loans(lib), "id_user", "faculty_name", "loans_count"))
    assert loans == [(1, "Не указан", 1), (2, "ФКН", 1), (2, "Экономический", 1)]
