"""Table schemas, column defaults, outcome codes and the ``Library`` bundle.

Every library table is read with an explicit schema so that a missing
column, a drifting parquet type or a wrong inference never changes what a
report computes.  The bundle is immutable: batch operators return a new
``Library`` instead of mutating tables in place, because parquet offers no
UPDATE or DELETE and a directory that is being read must never be
overwritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

LONG = T.LongType()
INT = T.IntegerType()
STR = T.StringType()
TS = T.TimestampNTZType()
PRICE = T.DecimalType(10, 2)


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in cols])


SCHEMAS: dict[str, T.StructType] = {
    "faculties": _schema(("id_faculty", LONG), ("name", STR)),
    "branches": _schema(("id_branch", LONG), ("name", STR)),
    "publishers": _schema(("id_publisher", LONG), ("name", STR)),
    "authors": _schema(("id_author", LONG), ("full_name", STR)),
    "app_users": _schema(
        ("id_user", LONG), ("full_name", STR), ("email", STR), ("password_salt", STR),
        ("password_hash", STR), ("role", STR), ("id_faculty", LONG), ("created_at", TS),
    ),
    "books": _schema(
        ("id_book", LONG), ("title", STR), ("publication_year", INT), ("pages_count", INT),
        ("illustrations_count", INT), ("price", PRICE), ("id_publisher", LONG),
    ),
    "book_authors": _schema(("id_book", LONG), ("id_author", LONG)),
    "inventory": _schema(
        ("id_inventory", LONG), ("id_book", LONG), ("id_branch", LONG),
        ("copies_count", INT), ("times_issued", INT),
    ),
    "book_faculty": _schema(("id_book", LONG), ("id_branch", LONG), ("id_faculty", LONG)),
    "book_loans": _schema(
        ("id_loan", LONG), ("id_user", LONG), ("id_book", LONG), ("id_branch", LONG),
        ("id_faculty", LONG), ("issued_at", TS), ("returned_at", TS),
    ),
    "loan_requests": _schema(
        ("id_request", LONG), ("id_user", LONG), ("id_book", LONG), ("id_branch", LONG),
        ("id_faculty", LONG), ("request_type", STR), ("status", STR), ("created_at", TS),
        ("approved_at", TS), ("approved_by", LONG),
    ),
    "api_commands": _schema(
        ("seq", LONG), ("ts", TS), ("actor_id", LONG), ("kind", STR), ("payload", STR),
    ),
}

TABLES: tuple[str, ...] = tuple(SCHEMAS)

# Tables that later schema migrations added; a source without them starts empty.
OPTIONAL_TABLES = frozenset({"app_users", "book_loans", "loan_requests", "api_commands"})

# Column defaults of the schema, used when a column is absent from a source file.
# created_at defaults to the load time in the schema; a fixed load time keeps reruns equal.
DEFAULTS: dict[str, dict[str, object]] = {
    "inventory": {"copies_count": 0, "times_issued": 0},
    "app_users": {"role": "client"},
    "loan_requests": {"status": "pending"},
}

# First column of each table, the primary key that audits report as row_key.
PRIMARY_KEYS: dict[str, tuple[str, ...]] = {
    "faculties": ("id_faculty",),
    "branches": ("id_branch",),
    "publishers": ("id_publisher",),
    "authors": ("id_author",),
    "app_users": ("id_user",),
    "books": ("id_book",),
    "book_authors": ("id_book", "id_author"),
    "inventory": ("id_inventory",),
    "book_faculty": ("id_book", "id_branch", "id_faculty"),
    "book_loans": ("id_loan",),
    "loan_requests": ("id_request",),
}

# Outcome codes of batch commands.
OK = "ok"
INVALID_PAYLOAD = "invalid_payload"
UNAUTHENTICATED = "unauthenticated"
FORBIDDEN = "forbidden"
NOT_FOUND = "not_found"
RULE_VIOLATION = "rule_violation"
UNIQUE_VIOLATION = "unique_violation"
FK_VIOLATION = "fk_violation"
CHECK_VIOLATION = "check_violation"
NOT_STOCKED = "not_stocked"
NO_COPIES = "no_copies"
ALREADY_RETURNED = "already_returned"
NO_ACTIVE_LOAN = "no_active_loan"
DUPLICATE_PENDING = "duplicate_pending"
ALREADY_PROCESSED = "already_processed"
PASSWORD_MISMATCH = "password_mismatch"

# Faculty label used when a loan carries no known faculty ("not given").
FACULTY_NOT_GIVEN = "Не указан"

# Zone in which the library's users read dates and times.
LOCAL_ZONE = "Europe/Moscow"


class Library:
    """One consistent snapshot of all library tables.

    Tables are given as DataFrames or as zero-argument loaders; a loader
    runs on first access, so a report that needs two tables never touches
    the other ten.  ``with_tables`` returns a new snapshot that replaces
    some tables and shares the rest.
    """

    def __init__(self, **tables) -> None:
        missing = set(TABLES) - set(tables)
        if missing:
            raise ValueError(f"missing tables: {sorted(missing)}")
        self._sources = dict(tables)
        self._frames: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            source = self._sources[name]
            self._frames[name] = source if isinstance(source, DataFrame) else source()
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLES:
            raise AttributeError(name)
        return self.table(name)

    def with_tables(self, **tables) -> "Library":
        unknown = set(tables) - set(TABLES)
        if unknown:
            raise ValueError(f"unknown tables: {sorted(unknown)}")
        merged = {name: self._frames.get(name, self._sources[name]) for name in TABLES}
        merged.update(tables)
        return Library(**merged)

    def items(self):
        for name in TABLES:
            yield name, self.table(name)
