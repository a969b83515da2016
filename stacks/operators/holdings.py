"""Stock reports: copies per title and branch, faculty use, distribution sheets.

Name lookups of the library match lowercased names on both sides and add
rows together: two books sharing a title, or two branches whose names
differ only in case, count as one key.  The reports therefore aggregate
on lowercased names rather than on ids.

Every report aggregates the large side (stock rows, faculty links, loans)
on its key *before* joining the dimension tables, so a shuffle carries one
row per key, not one per fact row, and a hot book or branch is summed
map-side before it reaches a single reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import strip_text
from ..model import Library
from ..plans.sizing import broadcast_if_small
from ..session import materialize
from ..sources.tables import distinct_loans, distinct_requests
from .activity import book_student_count

# Upper bound on rows of a dimension table that dense reports replicate to every task.
DENSE_DIMENSION_LIMIT = 100_000


def _stock_with_names(lib: Library) -> DataFrame:
    """Stock rows whose book and branch exist, with lowercased name keys."""
    books = lib.books.select("id_book", F.lower("title").alias("title_key"))
    branches = lib.branches.select("id_branch", F.lower("name").alias("branch_key"))
    return lib.inventory.join(books, "id_book").join(branches, "id_branch")


def book_count_in_branch(lib: Library) -> DataFrame:
    """Shelf copies per (lowercased branch name, lowercased title)."""
    return _stock_with_names(lib).groupBy("branch_key", "title_key").agg(
        F.sum("copies_count").cast("bigint").alias("copies_count")
    )


def faculties_by_book(lib: Library) -> DataFrame:
    """Faculties using a title key in a branch key, with link and faculty counts."""
    links = lib.book_faculty.distinct()
    books = lib.books.select("id_book", F.lower("title").alias("title_key"))
    branches = lib.branches.select("id_branch", F.lower("name").alias("branch_key"))
    faculties = lib.faculties.select("id_faculty", F.col("name").alias("faculty_name"))
    grouped = (
        links.join(books, "id_book").join(branches, "id_branch").join(faculties, "id_faculty")
        .groupBy("title_key", "branch_key", "faculty_name")
        .agg(F.count(F.lit(1)).alias("usage_count"))
    )
    per_pair = grouped.groupBy("title_key", "branch_key").agg(
        F.count(F.lit(1)).alias("faculties_count"))
    return grouped.join(per_pair, ["title_key", "branch_key"]).select(
        "title_key", "branch_key", "faculty_name", "usage_count", "faculties_count")


def book_branch_report(lib: Library) -> DataFrame:
    """Per stocked (book, branch): title-matched copies and faculties, and distinct borrowers.

    Copies and faculties match by lowercased title and branch name, so they
    cover every book sharing the title; borrowers match by book id across
    all branches.
    """
    pairs = _stock_with_names(lib).select("id_book", "id_branch", "title_key", "branch_key").distinct()
    copies = book_count_in_branch(lib)
    faculties = faculties_by_book(lib).groupBy("title_key", "branch_key").agg(
        F.array_sort(F.collect_set("faculty_name")).alias("faculties"))
    students = book_student_count(lib).select("id_book", "students_count")
    return (
        pairs.join(copies, ["title_key", "branch_key"], "left")
        .join(faculties, ["title_key", "branch_key"], "left")
        .join(students, "id_book", "left")
        .select(
            "id_book", "id_branch",
            F.coalesce("copies_count", F.lit(0)).cast("bigint").alias("copies_count"),
            F.size(F.coalesce("faculties", F.array().cast("array<string>"))).cast("bigint").alias("faculties_count"),
            F.coalesce("faculties", F.array().cast("array<string>")).alias("faculties"),
            F.coalesce("students_count", F.lit(0)).cast("bigint").alias("students_count"),
        )
    )


def top_issued(lib: Library, limit: int = 10) -> DataFrame:
    """Books with the highest summed issue counters over their stock rows."""
    if not 1 <= int(limit) <= 100:
        raise ValueError("limit must be between 1 and 100")
    totals = lib.inventory.groupBy("id_book").agg(F.sum("times_issued").cast("bigint").alias("total_issued"))
    return (
        totals.join(lib.books.select("id_book", "title"), "id_book")
        .select("id_book", "title", "total_issued")
        .orderBy(F.desc("total_issued"), "title", "id_book")
        .limit(int(limit))
    )


def book_availability(lib: Library) -> DataFrame:
    """Stock rows with copies on the shelf, flagging each book's default pickup branch.

    The default is the first row by branch name, branch id and stock id.  It
    is found with a grouped ``min`` (partial aggregation, safe for a book
    stocked everywhere) and joined back, rather than a window that would
    sort a hot book's rows in one task.
    """
    shelf = (
        lib.inventory.where(F.col("copies_count") > 0)
        .join(lib.branches.select("id_branch", F.col("name").alias("branch_name")), "id_branch")
        .select("id_inventory", "id_book", "id_branch", "branch_name", "copies_count")
    )
    first = shelf.groupBy("id_book").agg(
        F.min(F.struct("branch_name", "id_branch", "id_inventory")).getField("id_inventory").alias("default_inventory"))
    return shelf.join(first, "id_book").select(
        "id_inventory", "id_book", "id_branch", "branch_name", "copies_count",
        (F.col("id_inventory") == F.col("default_inventory")).alias("is_default"))


def _pair_stock(lib: Library) -> DataFrame:
    return lib.inventory.groupBy("id_book", "id_branch").agg(
        F.sum("copies_count").cast("bigint").alias("copies_count"),
        F.sum("times_issued").cast("bigint").alias("times_issued"),
    )


def book_distribution(lib: Library, book_ids: DataFrame | None = None) -> DataFrame:
    """Every (book, branch): zero-filled copies, issue counter and faculty ids by faculty name.

    The report is dense by definition, books times branches.  The branch
    side is replicated to the book partitions only when its row count is
    within ``DENSE_DIMENSION_LIMIT``; ``book_ids`` narrows the books.
    """
    books = lib.books.select("id_book", "title")
    if book_ids is not None:
        books = books.join(book_ids.select("id_book").distinct(), "id_book", "left_semi")
    branches = broadcast_if_small(lib.branches.select("id_branch", F.col("name").alias("branch_name")),
                                  DENSE_DIMENSION_LIMIT)
    faculty_ids = (
        lib.book_faculty.select("id_book", "id_branch", "id_faculty").distinct()
        .join(lib.faculties.select("id_faculty", "name"), "id_faculty")
        .groupBy("id_book", "id_branch")
        .agg(F.transform(F.array_sort(F.collect_list(F.struct("name", "id_faculty"))),
                         lambda s: s.getField("id_faculty")).alias("faculty_ids"))
    )
    return (
        books.crossJoin(branches)
        .join(_pair_stock(lib), ["id_book", "id_branch"], "left")
        .join(faculty_ids, ["id_book", "id_branch"], "left")
        .select(
            "id_book", "title", "id_branch", "branch_name",
            F.coalesce("copies_count", F.lit(0)).cast("bigint").alias("copies_count"),
            F.coalesce("times_issued", F.lit(0)).cast("bigint").alias("times_issued"),
            F.coalesce("faculty_ids", F.array().cast("array<bigint>")).alias("faculty_ids"),
        )
    )


def branch_summary(lib: Library) -> DataFrame:
    """Per branch: total shelf copies and distinct books stocked (zero-copy rows count)."""
    per_branch = lib.inventory.groupBy("id_branch").agg(
        F.sum("copies_count").cast("bigint").alias("total_copies"),
        F.count_distinct("id_book").alias("books_count"),
    )
    return lib.branches.join(per_branch, "id_branch", "left").select(
        "id_branch", "name",
        F.coalesce("total_copies", F.lit(0)).cast("bigint").alias("total_copies"),
        F.coalesce("books_count", F.lit(0)).cast("bigint").alias("books_count"),
    )


def branch_inventory(lib: Library, branch_id: int | None = None, ordered: bool = True) -> DataFrame:
    """Every stock row with branch name and title, zero and negative copies included."""
    stock = lib.inventory
    branches = lib.branches
    if branch_id is not None:
        stock = stock.where(F.col("id_branch") == int(branch_id))
        branches = branches.where(F.col("id_branch") == int(branch_id))
    out = (
        stock.join(branches, "id_branch").join(lib.books.select("id_book", "title"), "id_book")
        .select("id_branch", "name", "id_inventory", "id_book", "title", "copies_count", "times_issued")
    )
    return out.orderBy("id_branch", "title", "id_inventory") if ordered else out


def branch_stock_sheet(lib: Library, branch_ids: DataFrame | None = None) -> DataFrame:
    """Every (branch, book) with its shelf copies, 0 where not stocked."""
    branches = lib.branches.select("id_branch")
    if branch_ids is not None:
        branches = branches.join(branch_ids.select("id_branch").distinct(), "id_branch", "left_semi")
    branches = broadcast_if_small(branches, DENSE_DIMENSION_LIMIT)
    return (
        lib.books.select("id_book", "title").crossJoin(branches)
        .join(_pair_stock(lib).drop("times_issued"), ["id_book", "id_branch"], "left")
        .select("id_branch", "id_book", "title",
                F.coalesce("copies_count", F.lit(0)).cast("bigint").alias("copies_count"))
    )


def faculty_books(lib: Library, faculty_id: int | None = None) -> DataFrame:
    """Books each faculty uses per branch with shelf copies there (0 without a stock row)."""
    links = lib.book_faculty.select("id_faculty", "id_book", "id_branch").distinct()
    if faculty_id is not None:
        links = links.where(F.col("id_faculty") == int(faculty_id))
    stock = _pair_stock(lib).drop("times_issued")
    return (
        links.join(lib.faculties.select("id_faculty"), "id_faculty")
        .join(lib.books.select("id_book", "title"), "id_book")
        .join(lib.branches.select("id_branch", F.col("name").alias("branch_name")), "id_branch")
        .join(stock, ["id_book", "id_branch"], "left")
        .select("id_faculty", "id_book", "title", "id_branch", "branch_name",
                F.coalesce("copies_count", F.lit(0)).cast("bigint").alias("copies_count"))
        .orderBy("id_faculty", "title", "branch_name")
    )


def unstocked_faculty_links(lib: Library) -> DataFrame:
    """Distinct faculty links on a (book, branch) that has no stock row."""
    return (
        lib.book_faculty.select("id_book", "id_branch", "id_faculty").distinct()
        .join(lib.inventory.select("id_book", "id_branch"), ["id_book", "id_branch"], "left_anti")
    )


def _open_loans_per_pair(lib: Library) -> DataFrame:
    return (
        distinct_loans(lib, "id_book", "id_branch", "returned_at").where(F.col("returned_at").isNull())
        .groupBy("id_book", "id_branch").agg(F.count(F.lit(1)).alias("open_loans"))
    )


def stock_loan_reconciliation(lib: Library) -> DataFrame:
    """Per (book, branch) with stock or open loans: shelf copies beside open loans."""
    shelf = lib.inventory.groupBy("id_book", "id_branch").agg(
        F.sum("copies_count").cast("bigint").alias("shelf_copies"), F.lit(True).alias("has_stock_row"))
    return shelf.join(_open_loans_per_pair(lib), ["id_book", "id_branch"], "full_outer").select(
        "id_book", "id_branch", "shelf_copies",
        F.coalesce("open_loans", F.lit(0)).cast("bigint").alias("open_loans"),
        F.coalesce("has_stock_row", F.lit(False)).alias("has_stock_row"),
        (F.col("shelf_copies") + F.coalesce("open_loans", F.lit(0))).cast("bigint").alias("held_total"),
    )


def issue_counter_reconciliation(lib: Library) -> DataFrame:
    """Per (book, branch) with stock or loans: summed issue counter beside the loan count."""
    counters = lib.inventory.groupBy("id_book", "id_branch").agg(
        F.sum("times_issued").cast("bigint").alias("times_issued"))
    loans = distinct_loans(lib, "id_book", "id_branch").groupBy("id_book", "id_branch").agg(F.count(F.lit(1)).alias("loans"))
    return counters.join(loans, ["id_book", "id_branch"], "full_outer").select(
        "id_book", "id_branch", "times_issued",
        F.coalesce("loans", F.lit(0)).cast("bigint").alias("loans"),
        (F.col("times_issued") - F.coalesce("loans", F.lit(0))).cast("bigint").alias("difference"),
    )


def stock_lookup(lib: Library, searches: DataFrame) -> DataFrame:
    """Shelf copies and faculties of each typed title in a named branch; 0 and [] when nothing matches.

    ``searches`` holds search_id, text and branch_text.  Equal lookups are
    answered once; every book and branch whose lower-cased name equals the
    trimmed text counts.
    """
    asked = searches.select("search_id", F.lower(strip_text(F.col("text"))).alias("title"),
                            F.lower(strip_text(F.col("branch_text"))).alias("branch"))
    key, pair = ["title", "branch"], ["id_book", "id_branch"]
    books = lib.books.select("id_book", F.lower("title").alias("title")).distinct()
    branches = lib.branches.select("id_branch", F.lower("name").alias("branch")).distinct()
    pairs = asked.select(*key).distinct().join(books, "title").join(branches, "branch")
    copies = pairs.join(lib.inventory, pair).groupBy(*key).agg(F.sum("copies_count").alias("copies_count"))
    names = (pairs.join(lib.book_faculty, pair).join(lib.faculties, "id_faculty").select(*key, "name").distinct()
             .groupBy(*key).agg(F.array_sort(F.collect_list("name")).alias("faculties")))
    none = F.array().cast("array<string>")
    return asked.join(copies, key, "left").join(names, key, "left").select(
        "search_id", F.coalesce("copies_count", F.lit(0)).cast("bigint").alias("copies_count"),
        F.size(F.coalesce("faculties", none)).cast("bigint").alias("faculties_count"),
        F.coalesce("faculties", none).alias("faculties"))


def stock_shortages(lib: Library) -> DataFrame:
    """Pairs with more pending take requests than shelf copies, and the other branch with most copies."""
    pair = ["id_book", "id_branch"]
    takes = (distinct_requests(lib, *pair, "request_type", "status")
             .where("status = 'pending' and request_type = 'take'")
             .groupBy(*pair).agg(F.count(F.lit(1)).alias("pending_takes")))
    shelf = lib.inventory.groupBy(*pair).agg(F.sum("copies_count").cast("bigint").alias("shelf_copies"))
    short = (takes.join(shelf, pair, "left").withColumn("shelf_copies", F.coalesce("shelf_copies", F.lit(0)))
             .where(F.col("pending_takes") > F.col("shelf_copies")))
    # A list per book is as long as there are branches; a book short in its best branch takes the next one.
    offer = F.struct((-F.col("shelf_copies")).alias("order"), F.col("id_branch").alias("branch"))
    offers = shelf.where("shelf_copies > 0").groupBy("id_book").agg(F.array_sort(F.collect_list(offer)).alias("offers"))
    best = F.get(F.filter("offers", lambda o: o["branch"] != F.col("id_branch")), F.lit(0))
    return short.join(offers, "id_book", "left").withColumn("best", best).select(
        *pair, "pending_takes", "shelf_copies", F.col("best.branch").alias("source_branch"),
        (-F.col("best.order")).alias("source_copies"))


def pending_take_allocation(lib: Library) -> DataFrame:
    """The branch whose copy each pending take request gets, null if it must wait.

    Requests are served oldest first.  A branch's copies go to its own requests
    for the book; those left over go to the book's other requests, from the
    branch with most left over first.
    """
    pair = ["id_book", "id_branch"]
    asked = (distinct_requests(lib, *pair, "request_type", "status", "created_at")
             .where("status = 'pending' and request_type = 'take'").select("id_request", *pair, "created_at"))
    shelf = lib.inventory.groupBy(*pair).agg(F.greatest(F.sum("copies_count"), F.lit(0)).cast("bigint").alias("copies"))
    age = ["created_at", "id_request"]
    queued = asked.join(shelf, pair, "left").withColumn("place", F.row_number().over(Window.partitionBy(*pair).orderBy(*age)))
    served = F.coalesce(F.col("place") <= F.col("copies"), F.lit(False))
    queued = materialize(queued.select("id_request", *pair, "created_at", served.alias("served")))

    used = queued.where("served").groupBy(*pair).agg(F.count("*").alias("used"))
    spare = shelf.join(used, pair, "left").select(*pair, (F.col("copies") - F.coalesce("used", F.lit(0))).alias("spare")).where("spare > 0")
    giving = Window.partitionBy("id_book").orderBy(F.desc("spare"), "id_branch").rowsBetween(Window.unboundedPreceding, 0)
    spare = spare.select("id_book", F.col("id_branch").alias("source_branch"), F.sum("spare").over(giving).alias("last"), "spare")
    # Books without a spare copy need no second queue.
    waiting = queued.where("not served").join(spare.select("id_book").distinct(), "id_book", "left_semi").select(
        "id_request", "id_book", F.row_number().over(Window.partitionBy("id_book").orderBy(*age)).alias("turn"))
    lent = waiting.join(spare, "id_book").where("turn <= last and turn > last - spare").select("id_request", "source_branch")
    own = F.when(F.col("served"), F.col("id_branch"))
    return queued.join(lent, "id_request", "left").select("id_request", *pair, F.coalesce(own, "source_branch").alias("source_branch"))


# Reference SQL (DuckDB) over the raw tables, used by the tests.
BOOK_COUNT_IN_BRANCH_SQL = """
SELECT lower(br.name) AS branch_key, lower(b.title) AS title_key,
       CAST(sum(i.copies_count) AS BIGINT) AS copies_count
FROM inventory i JOIN books b ON b.id_book = i.id_book JOIN branches br ON br.id_branch = i.id_branch
GROUP BY 1, 2
"""

FACULTIES_BY_BOOK_SQL = """
WITH g AS (
  SELECT lower(b.title) AS title_key, lower(br.name) AS branch_key, f.name AS faculty_name,
         count(*) AS usage_count
  FROM (SELECT DISTINCT * FROM book_faculty) l
  JOIN books b ON b.id_book = l.id_book JOIN branches br ON br.id_branch = l.id_branch
  JOIN faculties f ON f.id_faculty = l.id_faculty
  GROUP BY 1, 2, 3)
SELECT *, count(*) OVER (PARTITION BY title_key, branch_key) AS faculties_count FROM g
"""

BOOK_BRANCH_REPORT_SQL = f"""
WITH pairs AS (
  SELECT DISTINCT i.id_book, i.id_branch, lower(b.title) AS title_key, lower(br.name) AS branch_key
  FROM inventory i JOIN books b ON b.id_book = i.id_book JOIN branches br ON br.id_branch = i.id_branch),
copies AS ({BOOK_COUNT_IN_BRANCH_SQL}),
fac AS (SELECT title_key, branch_key, list_sort(list(DISTINCT faculty_name)) AS faculties
        FROM ({FACULTIES_BY_BOOK_SQL}) GROUP BY 1, 2),
students AS (SELECT id_book, count(DISTINCT id_user) AS n FROM book_loans GROUP BY 1)
SELECT p.id_book, p.id_branch, coalesce(c.copies_count, 0) AS copies_count,
       CAST(len(coalesce(f.faculties, [])) AS BIGINT) AS faculties_count,
       coalesce(f.faculties, []) AS faculties,
       coalesce(s.n, 0) AS students_count
FROM pairs p LEFT JOIN copies c USING (title_key, branch_key)
LEFT JOIN fac f USING (title_key, branch_key) LEFT JOIN students s ON s.id_book = p.id_book
"""

TOP_ISSUED_SQL = """
SELECT b.id_book, b.title, CAST(sum(i.times_issued) AS BIGINT) AS total_issued
FROM inventory i JOIN books b ON b.id_book = i.id_book
GROUP BY b.id_book, b.title ORDER BY total_issued DESC, title, id_book LIMIT 10
"""

BOOK_AVAILABILITY_SQL = """
SELECT i.id_inventory, i.id_book, i.id_branch, br.name AS branch_name, i.copies_count,
       row_number() OVER (PARTITION BY i.id_book ORDER BY br.name, i.id_branch, i.id_inventory) = 1 AS is_default
FROM inventory i JOIN branches br ON br.id_branch = i.id_branch
WHERE i.copies_count > 0
"""

BOOK_DISTRIBUTION_SQL = """
WITH stock AS (SELECT id_book, id_branch, sum(copies_count) AS c, sum(times_issued) AS t
               FROM inventory GROUP BY 1, 2),
fac AS (SELECT l.id_book, l.id_branch, list(l.id_faculty ORDER BY f.name, l.id_faculty) AS ids
        FROM (SELECT DISTINCT * FROM book_faculty) l JOIN faculties f ON f.id_faculty = l.id_faculty
        GROUP BY 1, 2)
SELECT b.id_book, b.title, br.id_branch, br.name AS branch_name,
       CAST(coalesce(s.c, 0) AS BIGINT) AS copies_count, CAST(coalesce(s.t, 0) AS BIGINT) AS times_issued,
       coalesce(f.ids, []) AS faculty_ids
FROM books b CROSS JOIN branches br
LEFT JOIN stock s ON s.id_book = b.id_book AND s.id_branch = br.id_branch
LEFT JOIN fac f ON f.id_book = b.id_book AND f.id_branch = br.id_branch
"""

BRANCH_SUMMARY_SQL = """
SELECT br.id_branch, br.name, CAST(coalesce(sum(i.copies_count), 0) AS BIGINT) AS total_copies,
       count(DISTINCT i.id_book) AS books_count
FROM branches br LEFT JOIN inventory i ON i.id_branch = br.id_branch
GROUP BY br.id_branch, br.name
"""

BRANCH_INVENTORY_SQL = """
SELECT i.id_branch, br.name, i.id_inventory, i.id_book, b.title, i.copies_count, i.times_issued
FROM inventory i JOIN branches br ON br.id_branch = i.id_branch JOIN books b ON b.id_book = i.id_book
"""

BRANCH_STOCK_SHEET_SQL = """
SELECT br.id_branch, b.id_book, b.title, CAST(coalesce(s.c, 0) AS BIGINT) AS copies_count
FROM branches br CROSS JOIN books b
LEFT JOIN (SELECT id_book, id_branch, sum(copies_count) AS c FROM inventory GROUP BY 1, 2) s
  ON s.id_book = b.id_book AND s.id_branch = br.id_branch
"""

FACULTY_BOOKS_SQL = """
SELECT l.id_faculty, l.id_book, b.title, l.id_branch, br.name AS branch_name,
       CAST(coalesce(s.c, 0) AS BIGINT) AS copies_count
FROM (SELECT DISTINCT id_faculty, id_book, id_branch FROM book_faculty) l
JOIN faculties f ON f.id_faculty = l.id_faculty JOIN books b ON b.id_book = l.id_book
JOIN branches br ON br.id_branch = l.id_branch
LEFT JOIN (SELECT id_book, id_branch, sum(copies_count) AS c FROM inventory GROUP BY 1, 2) s
  ON s.id_book = l.id_book AND s.id_branch = l.id_branch
"""

UNSTOCKED_FACULTY_LINKS_SQL = """
SELECT DISTINCT l.id_book, l.id_branch, l.id_faculty FROM book_faculty l
WHERE NOT EXISTS (SELECT 1 FROM inventory i WHERE i.id_book = l.id_book AND i.id_branch = l.id_branch)
"""

STOCK_LOAN_RECONCILIATION_SQL = """
WITH s AS (SELECT id_book, id_branch, CAST(sum(copies_count) AS BIGINT) AS shelf_copies FROM inventory GROUP BY 1, 2),
o AS (SELECT id_book, id_branch, count(*) AS open_loans
      FROM (SELECT DISTINCT * FROM book_loans) WHERE returned_at IS NULL GROUP BY 1, 2)
SELECT coalesce(s.id_book, o.id_book) AS id_book, coalesce(s.id_branch, o.id_branch) AS id_branch,
       s.shelf_copies, coalesce(o.open_loans, 0) AS open_loans, s.id_book IS NOT NULL AS has_stock_row,
       s.shelf_copies + coalesce(o.open_loans, 0) AS held_total
FROM s FULL OUTER JOIN o ON s.id_book = o.id_book AND s.id_branch = o.id_branch
"""

ISSUE_COUNTER_RECONCILIATION_SQL = """
WITH s AS (SELECT id_book, id_branch, CAST(sum(times_issued) AS BIGINT) AS t FROM inventory GROUP BY 1, 2),
l AS (SELECT id_book, id_branch, count(*) AS loans FROM (SELECT DISTINCT * FROM book_loans) GROUP BY 1, 2)
SELECT coalesce(s.id_book, l.id_book) AS id_book, coalesce(s.id_branch, l.id_branch) AS id_branch,
       s.t AS times_issued, coalesce(l.loans, 0) AS loans, s.t - coalesce(l.loans, 0) AS difference
FROM s FULL OUTER JOIN l ON s.id_book = l.id_book AND s.id_branch = l.id_branch
"""

PENDING_TAKE_ALLOCATION_SQL = """
WITH asked AS (
  SELECT DISTINCT id_request, id_book, id_branch, created_at FROM loan_requests WHERE status = 'pending' AND request_type = 'take'),
shelf AS (SELECT id_book, id_branch, greatest(sum(copies_count), 0) AS copies FROM inventory GROUP BY ALL),
own AS (
  SELECT a.*, row_number() OVER (PARTITION BY a.id_book, a.id_branch ORDER BY created_at, id_request) <= coalesce(s.copies, 0) AS served
  FROM asked a LEFT JOIN shelf s USING (id_book, id_branch)),
spare AS (
  SELECT s.id_book, s.id_branch, s.copies - count(o.id_request) AS spare
  FROM shelf s LEFT JOIN own o ON o.id_book = s.id_book AND o.id_branch = s.id_branch AND o.served
  GROUP BY s.id_book, s.id_branch, s.copies),
copy AS (
  SELECT id_book, id_branch, row_number() OVER (PARTITION BY id_book ORDER BY spare DESC, id_branch, n) AS turn
  FROM (SELECT id_book, id_branch, spare, unnest(range(CAST(spare AS BIGINT))) AS n FROM spare WHERE spare > 0)),
waiting AS (SELECT *, row_number() OVER (PARTITION BY id_book ORDER BY created_at, id_request) AS turn FROM own WHERE NOT served)
SELECT id_request, id_book, id_branch, id_branch AS source_branch FROM own WHERE served
UNION ALL
SELECT w.id_request, w.id_book, w.id_branch, c.id_branch FROM waiting w LEFT JOIN copy c ON c.id_book = w.id_book AND c.turn = w.turn
"""
