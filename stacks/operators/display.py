"""Print-ready reports: every value as the text a reader sees.

Prices become roubles with no-break spaces, times become local wall-clock
text, codes become Russian labels and missing values become a dash.  All
of it is done with built-in column functions, so the formatting runs in
the same generated code as the report it decorates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.money import rouble_text
from ..functions.time import local_text
from ..model import Library
from .activity import REQUEST_HISTORY_SQL, account_timeline, request_history, user_profiles
from .catalog import BOOK_CATALOG_SQL, book_catalog

DASH = "-"

# Request type labels: return, and everything else (taking a book out).
TYPE_RETURN_LABEL = "Возврат"
TYPE_TAKE_LABEL = "Получение"

# Status labels: pending, approved, rejected; other statuses are shown as stored.
STATUS_LABELS = {"pending": "Ожидание", "approved": "Одобрено", "rejected": "Отклонено"}

# Labels of loans, of returns that wait for approval, and of roles.
ON_HAND_LABEL = "На руках"
RETURNED_LABEL = "Вернул"
PENDING_RETURN_LABEL = "Ожидает подтверждения возврата"
ADMIN_LABEL = "Администратор библиотеки"
STUDENT_LABEL = "Студент"


def _dash_if_empty(c: Column) -> Column:
    return F.when(c.isNull() | (c == ""), F.lit(DASH)).otherwise(c)


def display_catalog(lib: Library) -> DataFrame:
    """Catalog rows as text: rouble prices and a dash for missing values."""
    return book_catalog(lib).select(
        "id_book",
        _dash_if_empty(F.col("title")).alias("title"),
        _dash_if_empty(F.col("authors")).alias("authors"),
        F.coalesce(F.col("publication_year").cast("string"), F.lit(DASH)).alias("publication_year"),
        _dash_if_empty(F.col("publisher_name")).alias("publisher_name"),
        F.coalesce(rouble_text(F.col("price")), F.lit(DASH)).alias("price_text"),
    )


def _status_label(c: Column) -> Column:
    out = c
    for code, label in reversed(list(STATUS_LABELS.items())):
        out = F.when(c == code, F.lit(label)).otherwise(out)
    return out


def _text(c: Column) -> Column:
    return F.coalesce(c, F.lit(DASH))


def display_request_history(lib: Library) -> DataFrame:
    """Request history as text: local times, labels, and a dash for missing values."""
    h = request_history(lib)
    return h.select(
        "id_request",
        _text(F.col("full_name")).alias("full_name"),
        _text(F.col("email")).alias("email"),
        _text(F.col("title")).alias("title"),
        _text(F.col("branch_name")).alias("branch_name"),
        _text(F.col("faculty_name")).alias("faculty_name"),
        F.when(F.col("request_type") == "return", TYPE_RETURN_LABEL).otherwise(TYPE_TAKE_LABEL)
        .alias("request_type_label"),
        _text(_status_label(F.col("status"))).alias("status_label"),
        _text(local_text(F.col("created_at"))).alias("created_at"),
        _text(local_text(F.col("approved_at"))).alias("approved_at"),
        _text(F.col("approved_by_name")).alias("approved_by_name"),
    )


def display_account_timeline(lib: Library) -> DataFrame:
    """Account timeline as text; a return that waits for approval has a label of its own."""
    status, is_loan, returns = F.col("status"), F.col("kind") == "loan", F.col("request_type") == "return"
    label = (F.when((status == "pending") & (is_loan | F.coalesce(returns, F.lit(False))), PENDING_RETURN_LABEL)
             .when(status == "on_hand", ON_HAND_LABEL).when(status == "returned", RETURNED_LABEL)
             .otherwise(_status_label(status)))
    return account_timeline(lib).select(
        "id_user", "kind", "id", _text(F.col("title")).alias("title"), _text(F.col("branch_name")).alias("branch_name"),
        _dash_if_empty(F.col("faculty_name")).alias("faculty_name"),
        _text(local_text(F.col("event_at"))).alias("event_at"), label.alias("status_label"),
        _text(local_text(F.col("returned_at"))).alias("returned_at"),
        F.when(is_loan, DASH).when(returns, TYPE_RETURN_LABEL).otherwise(TYPE_TAKE_LABEL).alias("request_type_label"))


def display_user_profiles(lib: Library) -> DataFrame:
    """User profiles with a role label and a dash for a missing faculty."""
    return user_profiles(lib).select(
        "id_user", "full_name", "email",
        F.when(F.col("role") == "admin", ADMIN_LABEL).otherwise(STUDENT_LABEL).alias("role_label"),
        _dash_if_empty(F.col("faculty_name")).alias("faculty_name"))


# Reference SQL (DuckDB) over the raw tables, used by the tests.
DISPLAY_CATALOG_SQL = """
SELECT id_book, CASE WHEN coalesce(title, '') = '' THEN '-' ELSE title END AS title,
       CASE WHEN coalesce(authors, '') = '' THEN '-' ELSE authors END AS authors,
       coalesce(CAST(publication_year AS VARCHAR), '-') AS publication_year,
       CASE WHEN coalesce(publisher_name, '') = '' THEN '-' ELSE publisher_name END AS publisher_name,
       CASE WHEN price IS NULL THEN '-' ELSE
         replace(replace(replace(format('{{:,.2f}}', CAST(price AS DOUBLE)), ',', '#'), '.', ','), '#', chr(160))
         || chr(160) || '₽' END AS price_text
FROM ({catalog}) c
""".format(catalog=BOOK_CATALOG_SQL)

DISPLAY_REQUEST_HISTORY_SQL = """
SELECT id_request, coalesce(full_name, '-') AS full_name, coalesce(email, '-') AS email,
       coalesce(title, '-') AS title, coalesce(branch_name, '-') AS branch_name,
       coalesce(faculty_name, '-') AS faculty_name,
       CASE WHEN request_type = 'return' THEN 'Возврат' ELSE 'Получение' END AS request_type_label,
       CASE status WHEN 'pending' THEN 'Ожидание' WHEN 'approved' THEN 'Одобрено'
                   WHEN 'rejected' THEN 'Отклонено' ELSE status END AS status_label,
       coalesce(strftime(timezone('Europe/Moscow', created_at AT TIME ZONE 'UTC'), '%d.%m.%Y, %H:%M:%S'), '-') AS created_at,
       coalesce(strftime(timezone('Europe/Moscow', approved_at AT TIME ZONE 'UTC'), '%d.%m.%Y, %H:%M:%S'), '-') AS approved_at,
       coalesce(approved_by_name, '-') AS approved_by_name
FROM ({history}) h
""".format(history=REQUEST_HISTORY_SQL)
