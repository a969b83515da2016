"""Payload validation and actor screening on commands built here."""

import datetime as dt

from stacks.operators import commands

T = dt.datetime(2026, 8, 1, 10, 0)

# Each field just inside and just outside its bounds, then values of the wrong type or size.
CASES = [
    (1, "book", '{"title": " T ", "publication_year": 3000, "authors": ["b ", " "], "branch_faculties": '
                '[{"branch_id": 9, "copies_count": 0, "faculty_ids": [4]}]}', True),
    (2, "book", '{"title": "T", "publication_year": 3001}', False),
    (3, "book", '{"title": "T", "publication_year": 30000000000}', False),
    (4, "register", '{"email": "  USER@Example.COM ", "password": "secret", "full_name": "  Ann Lee "}', True),
    (5, "register", '{"email": "a@b.c", "password": "abc", "full_name": "A"}', False),
    (6, "issue", '{"book_id": true, "branch_id": 2}', False),
    (7, "issue", '{"book_id": "12345678901234567890123", "branch_id": 2}', False),
    (8, "issue", '{"book_id": "17", "branch_id": 2}', True),
    (9, "issue", '{"book_id": 1.5, "branch_id": 2}', False),
    (10, "issue", '{"book_id": 1, "branch_id": 2', False),
    (11, "book", '{"title": 5}', False),
    (12, "book", '{"title": "Y", "publication_year": "1499"}', False),
    (13, "book", '{"title": "Y", "publication_year": "2013", "price": 10.005}', True),
    (14, "extend", '{"loan_id": 1}', False),
    (15, "return", '{"loan_seq": 8}', True),
    (16, "return", '{}', False),
    (17, "faculty", '{"name": "   "}', True),
    (18, "profile", '{"full_name": "Ann Lee", "new_password": "12345"}', False),
    (19, "book", '["title"]', False),
    (20, "delete_book", '{"book_id": null}', False),
]


def test_validation_verdicts(make_library):
    lib = make_library(api_commands=[(seq, T, 1, kind, payload) for seq, kind, payload, _ in CASES])
    got = {r["seq"]: r["valid"] for r in commands.validate_commands(lib).collect()}
    assert got == {seq: valid for seq, _, _, valid in CASES}


def test_clean_values_are_trimmed_and_typed(make_library):
    lib = make_library(api_commands=[(seq, T, 1, kind, payload) for seq, kind, payload, _ in CASES])
    parsed = {r["seq"]: r for r in commands.parse_commands(lib.api_commands).collect()}
    book = parsed[1]
    assert book["title"] == "T" and book["publisher_name"] is None and book["authors"] == ["b"]
    assert [tuple(h) for h in book["branch_faculties"]] == [(9, 0, [4])]
    assert parsed[4]["email"] == "user@example.com" and parsed[4]["full_name"] == "Ann Lee"
    assert parsed[8]["book_id"] == 17
    assert parsed[13]["publication_year"] == 2013
    assert parsed[17]["name"] == ""


def test_screen_actors(make_library):
    users = [(1, "Admin", "a@x", "s", "h", "admin", None, T), (2, "Client", "c@x", "s", "h", "client", None, T),
             (3, "Other", "o@x", "s", "h", "librarian", None, T)]
    cmds = [(1, T, 1, "book", "{}"), (2, T, 2, "book", "{}"), (3, T, None, "issue", "{}"),
            (4, T, 99, "issue", "{}"), (5, T, 3, "issue", "{}"), (6, T, 3, "profile", "{}"),
            (7, T, None, "register", "{}"), (8, T, 2, "extend", "{}"), (8, T, 2, "extend", "{}")]
    lib = make_library(app_users=users, api_commands=cmds)
    got = {r["seq"]: r["outcome"] for r in commands.screen_actors(lib).collect()}
    assert got == {1: "ok", 2: "forbidden", 3: "unauthenticated", 4: "unauthenticated", 5: "forbidden",
                   6: "ok", 7: "ok", 8: "ok"}
