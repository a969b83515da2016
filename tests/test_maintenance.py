"""Registration, profile changes and name-based upserts on small command logs."""

import datetime as dt
import hashlib

from stacks.operators import maintenance
from tests.conftest import seed_rows

T = dt.datetime(2026, 8, 1, 10, 0)


def _lib(make_library, commands):
    rows = seed_rows()
    rows["api_commands"] = [(i + 1, T + dt.timedelta(minutes=i), actor, kind, payload)
                            for i, (actor, kind, payload) in enumerate(commands)]
    return make_library(**rows)


def test_registration_checks_and_hash(make_library):
    # Emails and passwords are made up for the test.
    lib = _lib(make_library, [
        (None, "register", '{"email": " New@Mail.Test ", "password": "pw1", "full_name": " Ann Lee "}'),
        (None, "register", '{"email": "new@mail.test", "password": "pw2", "full_name": "Ann Two"}'),
        (None, "register", '{"email": "student@example.com", "password": "pw3", "full_name": "Copy Cat"}'),
        (None, "register", '{"email": "other@mail.test", "password": "pw4", "full_name": "Bad Faculty", "faculty_id": 99}'),
        (None, "register", '{"email": "other@mail.test", "password": "pw5", "full_name": "Good Faculty", "faculty_id": 2}'),
    ])
    new, out = maintenance.register_users(lib)
    got = {r["seq"]: (r["outcome"], r["email"], r["id_faculty"]) for r in out.collect()}
    assert got == {1: ("ok", "new@mail.test", None), 2: ("unique_violation", None, None),
                   3: ("unique_violation", None, None), 4: ("fk_violation", None, None),
                   5: ("ok", "other@mail.test", 2)}
    user = new.app_users.where("email = 'new@mail.test'").first()
    assert user["role"] == "client" and user["full_name"] == "Ann Lee"
    assert user["password_hash"] == hashlib.sha256(f"{user['password_salt']}:pw1".encode()).hexdigest()


def test_profile_updates(make_library):
    lib = _lib(make_library, [
        (2, "profile", '{"full_name": " Иван П. ", "new_password": "secret1", "confirm_password": "secret1"}'),
        (2, "profile", '{"full_name": "Иван Петров", "new_password": "secret2"}'),
        (99, "profile", '{"full_name": "Nobody"}'),
        (2, "profile", '{"full_name": "Иван Иванович"}'),
    ])
    new, out = maintenance.update_profiles(lib)
    got = {r["seq"]: (r["outcome"], r["full_name"]) for r in out.collect()}
    assert got == {1: ("ok", "Иван П."), 2: ("password_mismatch", None), 3: ("unauthenticated", None),
                   4: ("ok", "Иван Иванович")}
    user = new.app_users.where("id_user = 2").first()
    assert user["full_name"] == "Иван Иванович"
    assert user["password_hash"] == hashlib.sha256(f"{user['password_salt']}:secret1".encode()).hexdigest()


def test_book_deletes_in_order(make_library):
    rows = seed_rows()
    rows["loan_requests"] = [(1, 2, 3, 3, None, "take", "rejected", T, T, 1)]
    rows["api_commands"] = [
        (1, T, 1, "delete_book", '{"book_id": 2}'),
        (2, T, 1, "delete_book", '{"book_id": 2}'),
        (3, T, 1, "delete_book", '{"book_id": 3}'),
        (4, T, 1, "delete_book", '{"book_id": 404}'),
        (5, T, 2, "delete_book", '{"book_id": 4}'),
        (6, T, 1, "delete_book", '{"book_id": "x"}'),
    ]
    new, out = maintenance.delete_books(make_library(**rows))
    got = {r["seq"]: r["outcome"] for r in out.collect()}
    assert got == {1: "ok", 2: "not_found", 3: "fk_violation", 4: "not_found", 5: "forbidden",
                   6: "invalid_payload"}
    assert {r["id_book"] for r in new.books.collect()} == {1, 3, 4, 5, 6}
    assert {r["id_book"] for r in new.inventory.collect()} == {1, 3, 4, 5, 6}


def test_profile_lookup_by_email_ignores_case_and_spaces(make_library):
    from stacks.operators import activity

    lib = make_library(**seed_rows())
    got = [r["id_user"] for r in activity.user_profiles(lib, email="  STUDENT@example.com\t").collect()]
    assert got == [2]
    assert "password_hash" not in activity.user_profiles(lib).columns
