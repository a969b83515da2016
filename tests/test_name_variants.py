"""Merged branches, authors and accounts take their references along."""

from stacks.operators.name_variants import merge_name_variants

from tests.conftest import T0


def _rows(frame):
    return sorted(map(tuple, frame.collect()), key=str)


def test_references_follow_the_row_that_stays(make_library):
    user = lambda i, email: (i, f"Reader {i}", email, "salt", "0" * 64, "client", None, T0)  # made up for the test
    request = lambda i, asks, decides, branch: (i, asks, 1, branch, None, "take", "approved", T0, T0, decides)
    lib = make_library(
        branches=[(1, "Север"), (2, " СЕВЕР "), (3, " "), (4, ""), (5, None), (6, "Юг")],
        authors=[(7, "Ann Lee"), (9, "ann lee"), (8, "ANN LEE\t")],
        app_users=[user(1, "a@example.com"), user(2, "A@example.com "), user(3, "b@example.com")],
        book_authors=[(1, 7), (1, 8), (2, 9), (2, 9)],
        inventory=[(10, 1, 1, 3, 1), (5, 1, 2, 4, 2), (11, 2, 2, 1, 0), (12, 1, 6, 2, 2), (13, None, 2, 1, 1), (14, None, 2, 1, 1)],
        book_faculty=[(1, 1, 4), (1, 2, 4), (1, 6, 4)],
        book_loans=[(1, 2, 1, 2, None, T0, None)] * 2 + [(2, 3, 1, 6, None, T0, None)],
        loan_requests=[request(1, 2, 2, 2), request(2, 3, 2, 1), request(3, 1, 3, 6)])
    merge = merge_name_variants(lib)
    new = merge.library
    assert _rows(merge.dropped) == [("app_users", 2, 1, 3), ("authors", 8, 7, 1), ("authors", 9, 7, 1), ("branches", 2, 1, 7)]
    assert [r[0] for r in _rows(new.branches)] == [1, 3, 4, 5, 6]
    assert _rows(new.authors) == [(7, "Ann Lee")] and [r[0] for r in _rows(new.app_users)] == [1, 3]
    assert _rows(new.book_authors) == [(1, 7), (2, 7)] and _rows(new.book_faculty) == [(1, 1, 4), (1, 6, 4)]
    assert set(_rows(new.inventory)) == {(5, 1, 1, 7, 3), (11, 2, 1, 1, 0), (12, 1, 6, 2, 2), (13, None, 1, 1, 1), (14, None, 1, 1, 1)}
    assert {(r[0], r[1], r[3]) for r in _rows(new.book_loans)} == {(1, 1, 1), (2, 3, 6)}
    assert {(r[0], r[1], r[3], r[9]) for r in _rows(new.loan_requests)} == {(1, 1, 1, 1), (2, 3, 1, 1), (3, 1, 6, 3)}
    assert merge_name_variants(new).dropped.isEmpty()
