"""A number that its column can't hold refuses the command and leaves every table as it is."""

import datetime as dt
import json

import pytest

from stacks.operators import log_replay
from stacks.operators.book_batch import apply_book_commands

HUGE = 3_000_000_000
NOW = dt.datetime(2026, 8, 1)
BOOKS = [{"branch_faculties": [{"branch_id": 1, "copies_count": HUGE, "faculty_ids": [1]}]},
         {"branch_faculties": [{"branch_id": 99, "copies_count": HUGE}]},
         {"pages_count": HUGE}, {"illustrations_count": HUGE}, {"price": 100_000_000}]


def library(make_library, commands):
    return make_library(
        faculties=[(1, "Law")], branches=[(1, "North")], books=[(1, "Alpha", None, 10, 2, None, None)],
        app_users=[(1, "Admin", "admin@example.com", "s", "h", "admin", None, NOW)],
        inventory=[(1, 1, 1, 4, 7)], book_faculty=[(1, 1, 1)],
        api_commands=[(i, NOW, 1, kind, json.dumps(payload)) for i, (kind, payload) in enumerate(commands, 1)])


def unchanged(before, after):
    return all(sorted(map(tuple, before.table(t).collect()), key=str) == sorted(map(tuple, after.table(t).collect()), key=str)
               for t in ("books", "branches", "inventory", "book_faculty"))


@pytest.mark.parametrize("commands, apply", [
    ([("book", {"id_book": 1, "title": "Alpha"} | extra) for extra in BOOKS], apply_book_commands),
    ])
def test_too_large_numbers_change_nothing(make_library, commands, apply):
    lib = library(make_library, commands)
    for done in (apply(lib), log_replay.replay_log(lib)):
        assert {r.outcome for r in done.outcomes.collect()} == {"rule_violation"}
        assert unchanged(lib, done.library)


def test_the_largest_numbers_still_apply(make_library):
    fits = {"id_book": 1, "title": "Alpha", "pages_count": 2 ** 31 - 1, "price": 99_999_999.99,
            "branch_faculties": [{"branch_id": 1, "copies_count": 2 ** 31 - 1}]}
    done = apply_book_commands(library(make_library, [("book", fits)]))
    assert [r.outcome for r in done.outcomes.collect()] == ["ok"]
    assert [tuple(r) for r in done.library.inventory.collect()] == [(1, 1, 1, 2 ** 31 - 1, 7)]
