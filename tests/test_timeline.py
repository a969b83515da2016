"""Account timeline statuses on small rows."""

import datetime as dt

from stacks.operators import activity, display
from tests.conftest import dec, seed_rows

T = dt.datetime(2026, 3, 1, 12, 0)


def test_timeline_statuses_and_hidden_requests(make_library):
    rows = seed_rows()
    rows["book_loans"] = [
        (10, 2, 1, 1, 1, T, None),                            # open, with a pending return: pending
        (11, 2, 1, 1, None, T + dt.timedelta(days=1), None),  # same key, also pending
        (12, 2, 2, 1, 1, T, T + dt.timedelta(days=5)),        # returned
        (13, 2, 3, 3, 1, T, None),                            # open, no return asked: on_hand
    ]
    rows["loan_requests"] = [
        (20, 2, 1, 1, 1, "return", "pending", T + dt.timedelta(days=2), None, None),
        (21, 2, 1, 1, 1, "return", "rejected", T + dt.timedelta(days=3), T, 1),
        (22, 2, 3, 3, None, "take", "approved", T, T, 1),
        (23, 2, 3, 3, None, "return", "rejected", T + dt.timedelta(days=4), T, 1),
        (24, 2, 4, 1, None, "take", "pending", T + dt.timedelta(days=6), None, None),
    ]
    lib = make_library(**rows)
    got = {(r["kind"], r["id"]): (r["status"], r["faculty_name"]) for r in activity.account_timeline(lib).collect()}
    assert got == {
        ("loan", 10): ("pending", "ФКН"), ("loan", 11): ("pending", None), ("loan", 12): ("returned", "ФКН"),
        ("loan", 13): ("on_hand", "ФКН"), ("request", 23): ("rejected", "ФКН"), ("request", 24): ("pending", "ФКН"),
    }


def test_display_catalog_dashes_and_money(make_library):
    rows = seed_rows()
    rows["books"] = rows["books"] + [(7, "", None, None, None, None, None), (8, "Долг", 2000, 1, 0, dec("-1234.5"), 2)]
    lib = make_library(**rows)
    got = {r["id_book"]: (r["title"], r["authors"], r["publication_year"], r["publisher_name"], r["price_text"])
           for r in display.display_catalog(lib).collect()}
    assert got[7] == ("-", "-", "-", "-", "-")
    assert got[8] == ("Долг", "-", "2000", "БХВ-Петербург", "-1\u00a0234,50\u00a0₽")
    assert got[1][4] == "2\u00a0200,00\u00a0₽" and got[1][1] == "Роберт Мартин"
