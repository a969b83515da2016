"""Lending and request reports: users, loans, requests, timelines and activity.

Loan and request files may hold re-delivered copies of a row, so every
report first keeps one row per id (``distinct_loans`` /
``distinct_requests``).  Distinct counts per book or branch are written as
a distinct over (key, user) followed by a count, which Spark plans as two
partial aggregations: a hot book's borrowers are spread over the cluster by
user before they are counted.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import python_strip, strip_text
from ..functions.time import local_date, local_month, start_of_day
from ..model import FACULTY_NOT_GIVEN, Library
from ..sources.tables import distinct_loans, distinct_requests

# Relative standard deviation of the distinct-count sketches (HyperLogLog++).
SKETCH_RSD = 0.02


def _faculty_names(lib: Library, alias: str = "faculty_name") -> DataFrame:
    return lib.faculties.select("id_faculty", F.col("name").alias(alias))


def user_profiles(lib: Library, user_id: int | None = None, email: str | None = None) -> DataFrame:
    """Public user columns with faculty name; salt and hash never leave."""
    users = lib.app_users
    if user_id is not None:
        users = users.where(F.col("id_user") == int(user_id))
    if email is not None:
        key = (python_strip(email) or "").lower()
        users = users.where(F.lower(strip_text(F.col("email"))) == F.lit(key))
    return users.join(_faculty_names(lib), "id_faculty", "left").select(
        "id_user", "full_name", "email", "role", "id_faculty", "faculty_name")


def user_loans(lib: Library, user_id: int | None = None) -> DataFrame:
    """Each user's loans, newest first, with the faculty stored on the loan."""
    loans = distinct_loans(lib)
    if user_id is not None:
        loans = loans.where(F.col("id_user") == int(user_id))
    return (
        loans.join(lib.books.select("id_book", "title"), "id_book")
        .join(lib.branches.select("id_branch", F.col("name").alias("branch_name")), "id_branch")
        .join(_faculty_names(lib), "id_faculty", "left")
        .select("id_user", "id_loan", "id_book", "id_branch", "title", "branch_name",
                "faculty_name", "issued_at", "returned_at")
        .orderBy("id_user", F.desc("issued_at"), F.desc("id_loan"))
    )


def _requests_with_names(lib: Library, requests: DataFrame, requester_must_exist: bool) -> DataFrame:
    users = lib.app_users.select("id_user", "full_name", "email")
    approvers = lib.app_users.select(F.col("id_user").alias("approved_by"),
                                     F.col("full_name").alias("approved_by_name"))
    out = requests.join(users, "id_user", "inner" if requester_must_exist else "left")
    return (
        out.join(lib.books.select("id_book", "title"), "id_book")
        .join(lib.branches.select("id_branch", F.col("name").alias("branch_name")), "id_branch")
        .join(_faculty_names(lib), "id_faculty", "left")
        .join(approvers, "approved_by", "left")
    )


REQUEST_HISTORY_COLUMNS = (
    "id_request", "id_user", "id_book", "id_branch", "full_name", "email", "title", "branch_name",
    "faculty_name", "request_type", "status", "created_at", "approved_at", "approved_by_name",
)


def request_history(lib: Library) -> DataFrame:
    """All requests whose user, book and branch exist, newest first, with names."""
    return (
        _requests_with_names(lib, distinct_requests(lib), requester_must_exist=True)
        .select(*REQUEST_HISTORY_COLUMNS)
        .orderBy(F.desc("created_at"), F.desc("id_request"))
    )


def user_requests(lib: Library, user_id: int | None = None) -> DataFrame:
    """Each user's own requests, newest first; the requester need not exist."""
    requests = distinct_requests(lib)
    if user_id is not None:
        requests = requests.where(F.col("id_user") == int(user_id))
    return (
        _requests_with_names(lib, requests, requester_must_exist=False)
        .select("id_user", "id_request", "id_book", "id_branch", "title", "branch_name",
                "faculty_name", "request_type", "status", "created_at", "approved_at",
                "approved_by_name")
        .orderBy("id_user", F.desc("created_at"), F.desc("id_request"))
    )


PENDING_COLUMNS = REQUEST_HISTORY_COLUMNS[:-2]


def pending_requests(lib: Library, branch_id: int | None = None) -> DataFrame:
    """The approval queue: requests with status exactly 'pending', oldest first."""
    requests = distinct_requests(lib).where(F.col("status") == "pending")
    if branch_id is not None:
        requests = requests.where(F.col("id_branch") == int(branch_id))
    return (
        _requests_with_names(lib, requests, requester_must_exist=True)
        .select(*PENDING_COLUMNS)
        .orderBy("created_at", "id_request")
    )


def filter_requests(lib: Library, student: str | None = None, date_from: dt.date | None = None,
                    date_to: dt.date | None = None) -> DataFrame:
    """Request history by a literal name substring and an inclusive range of local dates."""
    out = request_history(lib)
    text = (python_strip(student) or "").lower()
    if text:
        out = out.where(F.lower(F.col("full_name")).contains(F.lit(text)))
    # Bounds in UTC leave the stored column bare, so that the scan can skip data by it.
    if date_from is not None:
        out = out.where(F.col("created_at") >= start_of_day(date_from))
    if date_to is not None:
        out = out.where(F.col("created_at") < start_of_day(date_to + dt.timedelta(days=1)))
    return out.select("id_request", "full_name", "created_at", "status", "request_type",
                      "title", "branch_name")


def account_timeline(lib: Library, user_id: int | None = None) -> DataFrame:
    """Loans and unapproved requests of each user in one newest-first list.

    A loan is 'returned' when closed, else 'pending' when its user has a
    pending return request on the same (book, branch), else 'on_hand'.
    Approved requests are hidden, and so is every return request on a key
    whose loan shows as pending.  Request rows fall back to the user's
    current faculty; loan rows keep the faculty stored on the loan.
    """
    loans = distinct_loans(lib)
    requests = distinct_requests(lib)
    if user_id is not None:
        loans = loans.where(F.col("id_user") == int(user_id))
        requests = requests.where(F.col("id_user") == int(user_id))
    key = ["id_user", "id_book", "id_branch"]
    pending_returns = (
        requests.where((F.col("request_type") == "return") & (F.col("status") == "pending"))
        .select(*key).distinct().withColumn("has_pending_return", F.lit(True))
    )
    loan_rows = loans.join(pending_returns, key, "left").select(
        *key, F.lit("loan").alias("kind"), F.col("id_loan").alias("id"), "id_faculty",
        F.col("issued_at").alias("event_at"),
        F.when(F.col("returned_at").isNotNull(), "returned")
         .when(F.col("has_pending_return"), "pending").otherwise("on_hand").alias("status"),
        F.lit(None).cast("string").alias("request_type"), "returned_at",
    )
    pending_loan_keys = loan_rows.where(F.col("status") == "pending").select(*key).distinct()
    users = lib.app_users.select("id_user", F.col("id_faculty").alias("user_faculty"))
    request_rows = (
        requests.where(F.col("status") != "approved")
        .join(pending_loan_keys.withColumn("hidden", F.lit(True)), key, "left")
        .where(~((F.col("request_type") == "return") & F.coalesce("hidden", F.lit(False))))
        .join(users, "id_user", "left")
        .select(*key, F.lit("request").alias("kind"), F.col("id_request").alias("id"),
                F.coalesce("id_faculty", "user_faculty").alias("id_faculty"),
                F.col("created_at").alias("event_at"), "status", "request_type",
                F.lit(None).cast("timestamp_ntz").alias("returned_at"))
    )
    return (
        loan_rows.unionByName(request_rows)
        .join(lib.books.select("id_book", "title"), "id_book", "left")
        .join(lib.branches.select("id_branch", F.col("name").alias("branch_name")), "id_branch", "left")
        .join(_faculty_names(lib), "id_faculty", "left")
        .select("id_user", "kind", "id", "title", "branch_name", "faculty_name", "event_at",
                "status", "request_type", "returned_at")
        .orderBy("id_user", F.desc("event_at"), "kind", F.desc("id"))
    )


def book_student_count(lib: Library, book_id: int | None = None) -> DataFrame:
    """Distinct borrowers per book over all its loans; 0 when never lent."""
    books = lib.books.select("id_book", "title")
    loans = lib.book_loans.select("id_book", "id_user")
    if book_id is not None:
        books = books.where(F.col("id_book") == int(book_id))
        loans = loans.where(F.col("id_book") == int(book_id))
    counts = loans.distinct().groupBy("id_book").agg(F.count(F.lit(1)).alias("students_count"))
    return books.join(counts, "id_book", "left").select(
        "id_book", "title", F.coalesce("students_count", F.lit(0)).cast("bigint").alias("students_count"))


def approx_book_student_count(lib: Library) -> DataFrame:
    """Estimated distinct borrowers per book from mergeable sketches; 0 when never lent.

    Each task builds one small sketch per book and only sketches cross the
    network, so a book carrying a large share of all loans costs no more
    shuffle than any other.
    """
    estimates = lib.book_loans.groupBy("id_book").agg(
        F.approx_count_distinct("id_user", SKETCH_RSD).alias("students_estimate"))
    return lib.books.select("id_book").join(estimates, "id_book", "left").select(
        "id_book", F.coalesce("students_estimate", F.lit(0)).cast("bigint").alias("students_estimate"))


def approx_branch_borrowers(lib: Library) -> DataFrame:
    """Estimated distinct borrowers per branch and local calendar month of issue."""
    return (
        lib.book_loans.join(lib.branches.select("id_branch"), "id_branch")
        .groupBy("id_branch", local_month(F.col("issued_at")).alias("month"))
        .agg(F.approx_count_distinct("id_user", SKETCH_RSD).cast("bigint").alias("borrowers_estimate"))
    )


def book_student_loans(lib: Library, book_id: int | None = None, ordered: bool = True) -> DataFrame:
    """Loans per (book, borrower, faculty name stored on the loan)."""
    loans = distinct_loans(lib, "id_book", "id_user", "id_faculty")
    if book_id is not None:
        loans = loans.where(F.col("id_book") == int(book_id))
    grouped = (
        loans.join(_faculty_names(lib), "id_faculty", "left")
        .select("id_book", "id_user", F.coalesce("faculty_name", F.lit(FACULTY_NOT_GIVEN)).alias("faculty_name"))
        .groupBy("id_book", "id_user", "faculty_name").agg(F.count(F.lit(1)).alias("loans_count"))
    )
    out = (
        grouped.join(lib.app_users.select("id_user", "full_name", "email"), "id_user")
        .select("id_book", "id_user", "full_name", "email", "faculty_name", "loans_count")
    )
    return out.orderBy("id_book", "full_name", "id_user", "faculty_name") if ordered else out


def daily_loan_activity(lib: Library) -> DataFrame:
    """Loans issued and returned per local calendar date."""
    return daily_counts(distinct_loans(lib, "issued_at", "returned_at"))


def daily_counts(loans: DataFrame) -> DataFrame:
    """Issued and returned counts per local date of already distinct loan rows."""
    events = F.array(F.struct(F.col("issued_at").alias("at"), F.lit(1).alias("i"), F.lit(0).alias("r")),
                     F.struct(F.col("returned_at").alias("at"), F.lit(0).alias("i"), F.lit(1).alias("r")))
    return (
        loans.select(F.explode(events).alias("e")).where((F.col("e.i") == 1) | F.col("e.at").isNotNull())
        .groupBy(local_date(F.col("e.at")).alias("local_date"))
        .agg(F.sum("e.i").cast("bigint").alias("issued"), F.sum("e.r").cast("bigint").alias("returned"))
    )


def open_loans_by_day(lib: Library) -> DataFrame:
    """Loans of each branch that are out at the end of each local date on which that number is touched.

    A loan is out from its issue date up to the day before its return date;
    one returned on or before its issue date never is.  Loans are summed per
    branch and date first, so the running total sees one row per date.
    """
    start, stop = local_date(F.col("issued_at")), local_date(F.col("returned_at"))
    loans = distinct_loans(lib, "id_branch", "issued_at", "returned_at").select(
        "id_branch", start.alias("start"), stop.alias("stop")).where("stop is null or stop > start")
    events = F.array(F.struct(F.col("start").alias("local_date"), F.lit(1).alias("change")),
                     F.struct(F.col("stop").alias("local_date"), F.lit(-1).alias("change")))
    days = (loans.select("id_branch", F.explode(events).alias("e")).where("e.local_date is not null")
            .groupBy("id_branch", "e.local_date").agg(F.sum("e.change").alias("change")))
    so_far = Window.partitionBy("id_branch").orderBy("local_date").rowsBetween(Window.unboundedPreceding, 0)
    return days.select("id_branch", "local_date", F.sum("change").over(so_far).alias("open_loans"))


def request_turnaround(lib: Library) -> DataFrame:
    """Whole seconds, rounded down, from submission to decision of every decided request."""
    micros = F.timestamp_diff("MICROSECOND", F.col("created_at"), F.col("approved_at"))
    return distinct_requests(lib, "id_branch", "status", "created_at", "approved_at").where(F.col("approved_at").isNotNull()).select(
        "id_request", "id_branch", "status",
        F.floor(micros / F.lit(1_000_000)).cast("bigint").alias("decision_seconds"))


def request_status_summary(lib: Library) -> DataFrame:
    """Requests and distinct requesters per (branch, type, status) as stored."""
    keys = ["id_branch", "request_type", "status"]
    requests = distinct_requests(lib, *keys, "id_user")
    counts = requests.groupBy(*keys).agg(F.count(F.lit(1)).alias("requests"))
    users = requests.select(*keys, "id_user").distinct().groupBy(*keys).agg(F.count(F.lit(1)).alias("users"))
    return counts.join(users, keys).select(*keys, "requests", "users")


def branch_open_loans(lib: Library) -> DataFrame:
    """Per branch: open loans and distinct borrowers holding its books."""
    open_loans = distinct_loans(lib, "id_branch", "id_user", "returned_at").where(F.col("returned_at").isNull())
    loans = open_loans.groupBy("id_branch").agg(F.count(F.lit(1)).alias("open_loans"))
    borrowers = (open_loans.select("id_branch", "id_user").distinct()
                 .groupBy("id_branch").agg(F.count(F.lit(1)).alias("open_borrowers")))
    return (
        lib.branches.join(loans, "id_branch", "left").join(borrowers, "id_branch", "left")
        .select("id_branch", "name",
                F.coalesce("open_loans", F.lit(0)).cast("bigint").alias("open_loans"),
                F.coalesce("open_borrowers", F.lit(0)).cast("bigint").alias("open_borrowers"))
    )


def user_activity_summary(lib: Library) -> DataFrame:
    """Per user: loans, open loans, requests and pending requests."""
    loans = distinct_loans(lib, "id_user", "returned_at").groupBy("id_user").agg(
        F.count(F.lit(1)).alias("loans"),
        F.count(F.when(F.col("returned_at").isNull(), 1)).alias("open_loans"))
    requests = distinct_requests(lib, "id_user", "status").groupBy("id_user").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(F.col("status") == "pending", 1)).alias("pending_requests"))
    return (
        lib.app_users.select("id_user").join(loans, "id_user", "left").join(requests, "id_user", "left")
        .select("id_user", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                             for c in ("loans", "open_loans", "requests", "pending_requests")])
    )


def faculty_loan_report(lib: Library) -> DataFrame:
    """Loans, borrowers and books per faculty stored on the loan (NULL is one group).

    Both distinct counts go into one aggregation; Spark expands each loan
    once per distinct column and aggregates (faculty, user) and
    (faculty, book) partially before the shuffle.
    """
    counts = distinct_loans(lib, "id_faculty", "id_user", "id_book").groupBy("id_faculty").agg(
        F.count(F.lit(1)).alias("loans"),
        F.count_distinct("id_user").alias("borrowers"),
        F.count_distinct("id_book").alias("books"),
    )
    return counts.join(_faculty_names(lib), "id_faculty", "left").select(
        "id_faculty", "faculty_name", "loans", "borrowers", "books")


def multiple_open_loans(lib: Library) -> DataFrame:
    """(user, book, branch) keys with several open loans, and the one a return closes first."""
    return (
        distinct_loans(lib).where(F.col("returned_at").isNull())
        .groupBy("id_user", "id_book", "id_branch")
        .agg(F.count(F.lit(1)).alias("open_loans"),
             F.max(F.struct("issued_at", "id_loan")).getField("id_loan").alias("newest_loan"))
        .where(F.col("open_loans") >= 2)
    )


# Reference SQL (DuckDB) over the raw tables, used by the tests.
_MSK = "timezone('Europe/Moscow', {c} AT TIME ZONE 'UTC')"

USER_PROFILES_SQL = """
SELECT u.id_user, u.full_name, u.email, u.role, u.id_faculty, f.name AS faculty_name
FROM app_users u LEFT JOIN faculties f ON f.id_faculty = u.id_faculty
"""

USER_LOANS_SQL = """
SELECT l.id_user, l.id_loan, l.id_book, l.id_branch, b.title, br.name AS branch_name,
       f.name AS faculty_name, l.issued_at, l.returned_at
FROM (SELECT DISTINCT * FROM book_loans) l JOIN books b ON b.id_book = l.id_book
JOIN branches br ON br.id_branch = l.id_branch LEFT JOIN faculties f ON f.id_faculty = l.id_faculty
"""

REQUEST_HISTORY_SQL = """
SELECT r.id_request, r.id_user, r.id_book, r.id_branch, u.full_name, u.email, b.title,
       br.name AS branch_name, f.name AS faculty_name, r.request_type, r.status, r.created_at,
       r.approved_at, a.full_name AS approved_by_name
FROM (SELECT DISTINCT * FROM loan_requests) r JOIN app_users u ON u.id_user = r.id_user
JOIN books b ON b.id_book = r.id_book JOIN branches br ON br.id_branch = r.id_branch
LEFT JOIN faculties f ON f.id_faculty = r.id_faculty LEFT JOIN app_users a ON a.id_user = r.approved_by
"""

USER_REQUESTS_SQL = """
SELECT r.id_user, r.id_request, r.id_book, r.id_branch, b.title, br.name AS branch_name,
       f.name AS faculty_name, r.request_type, r.status, r.created_at, r.approved_at,
       a.full_name AS approved_by_name
FROM (SELECT DISTINCT * FROM loan_requests) r
JOIN books b ON b.id_book = r.id_book JOIN branches br ON br.id_branch = r.id_branch
LEFT JOIN faculties f ON f.id_faculty = r.id_faculty LEFT JOIN app_users a ON a.id_user = r.approved_by
"""

PENDING_REQUESTS_SQL = f"""
SELECT id_request, id_user, id_book, id_branch, full_name, email, title, branch_name, faculty_name,
       request_type, status, created_at
FROM ({REQUEST_HISTORY_SQL}) h WHERE status = 'pending'
"""

FILTER_REQUESTS_SQL = f"""
SELECT id_request, full_name, created_at, status, request_type, title, branch_name
FROM ({REQUEST_HISTORY_SQL}) h
WHERE contains(lower(full_name), 'ла')
  AND CAST({_MSK.format(c='created_at')} AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'
"""

ACCOUNT_TIMELINE_SQL = """
WITH l AS (SELECT DISTINCT * FROM book_loans), r AS (SELECT DISTINCT * FROM loan_requests),
pr AS (SELECT DISTINCT id_user, id_book, id_branch FROM r WHERE request_type = 'return' AND status = 'pending'),
lr AS (
  SELECT l.id_user, l.id_book, l.id_branch, 'loan' AS kind, l.id_loan AS id, l.id_faculty,
         l.issued_at AS event_at,
         CASE WHEN l.returned_at IS NOT NULL THEN 'returned'
              WHEN pr.id_user IS NOT NULL THEN 'pending' ELSE 'on_hand' END AS status,
         CAST(NULL AS VARCHAR) AS request_type, l.returned_at
  FROM l LEFT JOIN pr USING (id_user, id_book, id_branch)),
pk AS (SELECT DISTINCT id_user, id_book, id_branch FROM lr WHERE status = 'pending'),
rr AS (
  SELECT r.id_user, r.id_book, r.id_branch, 'request' AS kind, r.id_request AS id,
         coalesce(r.id_faculty, u.id_faculty) AS id_faculty, r.created_at AS event_at, r.status,
         r.request_type, CAST(NULL AS TIMESTAMP) AS returned_at
  FROM r LEFT JOIN app_users u ON u.id_user = r.id_user
  WHERE r.status <> 'approved'
    AND NOT (r.request_type = 'return' AND EXISTS (
      SELECT 1 FROM pk WHERE pk.id_user = r.id_user AND pk.id_book = r.id_book AND pk.id_branch = r.id_branch)))
SELECT t.id_user, t.kind, t.id, b.title, br.name AS branch_name, f.name AS faculty_name, t.event_at,
       t.status, t.request_type, t.returned_at
FROM (SELECT * FROM lr UNION ALL SELECT * FROM rr) t
LEFT JOIN books b ON b.id_book = t.id_book LEFT JOIN branches br ON br.id_branch = t.id_branch
LEFT JOIN faculties f ON f.id_faculty = t.id_faculty
"""

BOOK_STUDENT_COUNT_SQL = """
SELECT b.id_book, b.title, (SELECT count(DISTINCT l.id_user) FROM book_loans l WHERE l.id_book = b.id_book)
       AS students_count
FROM books b
"""

BOOK_STUDENT_LOANS_SQL = """
SELECT l.id_book, l.id_user, u.full_name, u.email, coalesce(f.name, 'Не указан') AS faculty_name,
       count(*) AS loans_count
FROM (SELECT DISTINCT * FROM book_loans) l JOIN app_users u ON u.id_user = l.id_user
LEFT JOIN faculties f ON f.id_faculty = l.id_faculty
GROUP BY 1, 2, 3, 4, 5
"""

DAILY_LOAN_ACTIVITY_SQL = f"""
WITH l AS (SELECT DISTINCT * FROM book_loans),
e AS (SELECT CAST({_MSK.format(c='issued_at')} AS DATE) AS d, 1 AS i, 0 AS r FROM l
      UNION ALL
      SELECT CAST({_MSK.format(c='returned_at')} AS DATE), 0, 1 FROM l WHERE returned_at IS NOT NULL)
SELECT d AS local_date, CAST(sum(i) AS BIGINT) AS issued, CAST(sum(r) AS BIGINT) AS returned FROM e GROUP BY d
"""

REQUEST_TURNAROUND_SQL = """
SELECT id_request, id_branch, status,
       CAST(floor(date_diff('microsecond', created_at, approved_at) / 1000000.0) AS BIGINT) AS decision_seconds
FROM (SELECT DISTINCT * FROM loan_requests) WHERE approved_at IS NOT NULL
"""

REQUEST_STATUS_SUMMARY_SQL = """
SELECT id_branch, request_type, status, count(*) AS requests, count(DISTINCT id_user) AS users
FROM (SELECT DISTINCT * FROM loan_requests) GROUP BY 1, 2, 3
"""

BRANCH_OPEN_LOANS_SQL = """
SELECT br.id_branch, br.name, count(l.id_loan) AS open_loans, count(DISTINCT l.id_user) AS open_borrowers
FROM branches br LEFT JOIN (SELECT DISTINCT * FROM book_loans WHERE returned_at IS NULL) l
  ON l.id_branch = br.id_branch
GROUP BY 1, 2
"""

USER_ACTIVITY_SUMMARY_SQL = """
SELECT u.id_user,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM book_loans) l WHERE l.id_user = u.id_user) AS loans,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM book_loans) l WHERE l.id_user = u.id_user AND l.returned_at IS NULL) AS open_loans,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM loan_requests) r WHERE r.id_user = u.id_user) AS requests,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM loan_requests) r WHERE r.id_user = u.id_user AND r.status = 'pending') AS pending_requests
FROM app_users u
"""

FACULTY_LOAN_REPORT_SQL = """
SELECT l.id_faculty, f.name AS faculty_name, count(*) AS loans, count(DISTINCT l.id_user) AS borrowers,
       count(DISTINCT l.id_book) AS books
FROM (SELECT DISTINCT * FROM book_loans) l LEFT JOIN faculties f ON f.id_faculty = l.id_faculty
GROUP BY 1, 2
"""

MULTIPLE_OPEN_LOANS_SQL = """
SELECT id_user, id_book, id_branch, count(*) AS open_loans, arg_max(id_loan, (issued_at, id_loan)) AS newest_loan
FROM (SELECT DISTINCT * FROM book_loans) WHERE returned_at IS NULL
GROUP BY 1, 2, 3 HAVING count(*) >= 2
"""
