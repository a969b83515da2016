"""Hand-worked rows for written changes, new ids, stock lists, lookups and print-ready reports."""

import datetime as dt

from stacks import jobs
from stacks.model import SCHEMAS
from stacks.operators import activity, display, holdings
from stacks.operators.commands import parse_commands
from stacks.sources.tables import write_tables

T = dt.datetime(2026, 8, 1, 10, 0)


def _with_commands(spark, lib, *commands):
    rows = [(seq, T, 1, kind, payload) for seq, kind, payload in commands]
    return lib.with_tables(api_commands=spark.createDataFrame(rows, SCHEMAS["api_commands"]))


def test_batches_write_the_tables_they_change(spark, seed, tmp_path):
    lib = _with_commands(spark, seed, (1, "faculty", '{"name": "New"}'), (2, "issue", '{"book_id": 1, "branch_id": 1}'),
                         (3, "book", '{"title": " "}'))
    source = str(tmp_path / "source")
    write_tables(lib, source)
    rows = jobs.faculty_upsert_batch(spark, source, write_to=str(tmp_path / "faculties"))
    assert [r["outcome"] for r in rows.collect()] == ["ok"]
    assert spark.read.parquet(str(tmp_path / "faculties/faculties.parquet")).count() == 5
    jobs.loan_issue_batch(spark, source, write_to=str(tmp_path / "issued"))
    assert spark.read.parquet(str(tmp_path / "issued/book_loans.parquet")).count() == 1
    jobs.validate_commands(spark, source, write_to=str(tmp_path / "commands"))
    assert spark.read.parquet(str(tmp_path / "commands/clean.parquet")).count() == 3
    assert {r["table_name"]: r["rows"] for r in jobs.load_library(spark, source).collect()}["books"] == 6


def test_stock_reports_for_one_book_or_branch(spark, seed, tmp_path):
    source = str(tmp_path / "source")
    write_tables(seed, source)
    shelves = jobs.book_availability(spark, source, book_id=1).collect()
    assert {(r["id_book"], r["id_branch"], r["copies_count"]) for r in shelves} == {(1, 1, 9), (1, 2, 4)}
    assert [r["copies_count"] for r in jobs.book_distribution(spark, source, book_id=1).orderBy("id_branch").collect()] == [9, 4, 0]
    assert [r["copies_count"] for r in jobs.branch_stock_sheet(spark, source, branch_id=2).orderBy("id_book").collect()] == [4, 0, 0, 0, 7, 0]


def test_parsed_commands_hold_no_clear_password(spark, seed):
    # Credentials are made up for the test.
    lib = _with_commands(spark, seed, (1, "register", '{"email": "a@b.test", "password": "clear-1", "full_name": "Ann"}'),
                         (2, "profile", '{"full_name": "Ann", "new_password": "clear-2", "confirm_password": "clear-2"}'))
    assert "clear-" not in str(parse_commands(lib.api_commands).collect())


def test_open_loans_by_day(make_library):
    def at(day, hour=9):
        return dt.datetime(2024, 5, day, hour)

    loans = [(1, 1, 1, 1, None, at(1), at(3)), (1, 1, 1, 1, None, at(1), at(3)), (2, 1, 2, 1, None, at(3), None),
             (3, 2, 1, 1, None, at(4), at(4)), (4, 2, 1, 2, None, at(1, 22), at(5))]
    got = activity.open_loans_by_day(make_library(book_loans=loans)).collect()
    # Loan 4 is issued at 22:00 UTC, which is 2 May in Moscow; loan 3 comes back on the same day.
    assert {(r[0], r[1].day): r[2] for r in got} == {(1, 1): 1, (1, 3): 1, (2, 2): 1, (2, 5): 0}


def test_stock_shortages(make_library):
    requests = [(i, i, 1, 1, None, "take", "pending", T, None, None) for i in (1, 2)]
    requests += [requests[0], (3, 1, 1, 1, None, "return", "pending", T, None, None), (4, 1, 2, 1, None, "take", "pending", T, None, None)]
    lib = make_library(loan_requests=requests, inventory=[(1, 1, 1, 1, 0), (2, 1, 3, 4, 0), (3, 1, 2, 4, 0)])
    assert {tuple(r) for r in holdings.stock_shortages(lib).collect()} == {(1, 1, 2, 1, 2, 4), (2, 1, 1, 0, None, None)}


def test_copies_are_promised_to_the_oldest_requests_first(make_library):
    take = lambda i, branch, minute, book=1: (i, i, book, branch, None, "take", "pending", T + dt.timedelta(minutes=minute), None, None)
    requests = [take(1, 1, 5), take(2, 1, 1), take(3, 1, 3), take(3, 1, 3), take(4, 2, 2), take(5, 4, 9), take(6, 4, 8), take(7, 1, 1, book=2)]
    lib = make_library(loan_requests=requests, inventory=[(1, 1, 1, 2, 0), (2, 1, 1, -1, 0), (3, 1, 2, -3, 0), (4, 1, 3, 1, 0), (5, 1, 5, 1, 0), (6, 1, 6, 2, 0)])
    got = {r["id_request"]: r["source_branch"] for r in holdings.pending_take_allocation(lib).collect()}
    # Branch 1 serves request 2; the queue 4, 3, 1, 6, 5 gets the copies of branches 6, 6, 3 and 5.
    assert got == {2: 1, 4: 6, 3: 6, 1: 3, 6: 5, 5: None, 7: None}


def test_stock_lookup(spark, seed):
    searches = spark.createDataFrame(
        [(1, " чистый КОД ", "центральный филиал"), (2, "Чистый код", None), (3, "Код", "Центральный филиал")],
        "search_id long, text string, branch_text string")
    got = {r[0]: tuple(r)[1:] for r in holdings.stock_lookup(seed, searches).collect()}
    assert got[1][0] == 9 and got[1][1] == len(got[1][2]) > 0 and got[2] == got[3] == (0, 0, [])


def test_print_ready_profiles_and_timeline(seed, make_library):
    roles = {r["id_user"]: (r["role_label"], r["faculty_name"]) for r in display.display_user_profiles(seed).collect()}
    assert roles == {1: ("Администратор библиотеки", "-"), 2: ("Студент", "ФКН")}
    lib = make_library(
        book_loans=[(1, 1, 1, 1, None, T, None), (2, 1, 2, 1, None, T, T), (3, 1, 3, 1, None, T, None)],
        loan_requests=[(1, 1, 1, 1, None, "return", "pending", T, None, None), (2, 1, 4, 1, None, "take", "pending", T, None, None)])
    got = {(r["kind"], r["id"]): (r["status_label"], r["request_type_label"], r["returned_at"])
           for r in display.display_account_timeline(lib).collect()}
    assert got == {("loan", 1): ("Ожидает подтверждения возврата", "-", "-"), ("loan", 2): ("Вернул", "-", "01.08.2026, 13:00:00"),
                   ("loan", 3): ("На руках", "-", "-"), ("request", 2): ("Ожидание", "Получение", "-")}
