"""Data-quality audits over whole tables, collision reports and delete eligibility.

Parquet enforces none of the schema's NOT NULL, CHECK, UNIQUE or FOREIGN
KEY rules, so they are re-checked here as jobs:

* ``audit_checks`` scans each table once and emits one finding per broken
  rule per row (the rules of a row are gathered into an array and
  exploded, so a table is read once however many rules it has).
* ``audit_unique`` groups on each key and keeps values held by several rows.
  Rows of a large table are dealt to tasks by their number: ids compress so
  well that tasks sized by bytes would each hold many millions of them.
* ``audit_references`` first finds the *distinct* missing parent ids (a
  small set, found with partial aggregation and an anti join), then joins
  that set back to the child rows.  The large child table is never
  shuffled against the parent, and a hot foreign key (one book carrying a
  large share of the loans) is collapsed to one value before any shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import TRIM_PATTERN, strip_text
from ..model import FK_VIOLATION, OK, PRIMARY_KEYS, RULE_VIOLATION, Library
from ..plans.sizing import broadcast_if_small
from ..session import materialize
from ..sources.tables import distinct_loans, distinct_requests

# Columns declared NOT NULL, per table checked by audit_checks.
NOT_NULL: dict[str, tuple[str, ...]] = {
    "faculties": ("id_faculty", "name"),
    "branches": ("id_branch", "name"),
    "publishers": ("id_publisher", "name"),
    "authors": ("id_author", "full_name"),
    "app_users": ("id_user", "full_name", "email", "password_salt", "password_hash", "role", "created_at"),
    "books": ("id_book", "title"),
    "inventory": ("id_inventory", "id_book", "id_branch", "copies_count", "times_issued"),
    "loan_requests": ("id_request", "id_user", "id_book", "id_branch", "request_type", "status", "created_at"),
}

# Declared maximum lengths in characters.
MAX_LENGTH: dict[str, dict[str, int]] = {
    "publishers": {"name": 200},
    "branches": {"name": 200},
    "faculties": {"name": 200},
    "authors": {"full_name": 250},
    "app_users": {"full_name": 250, "email": 250, "password_salt": 100, "password_hash": 128, "role": 20},
    "books": {"title": 300},
    "loan_requests": {"request_type": 10, "status": 20},
}

# Enumerated values, compared exactly.
ALLOWED: dict[str, dict[str, tuple[str, ...]]] = {
    "app_users": {"role": ("client", "admin")},
    "loan_requests": {"request_type": ("take", "return"), "status": ("pending", "approved", "rejected")},
}

# Inclusive ranges and lower bounds.
RANGE: dict[str, dict[str, tuple[int, int]]] = {"books": {"publication_year": (1500, 3000)}}
MINIMUM: dict[str, dict[str, int]] = {
    "books": {"pages_count": 1, "illustrations_count": 0, "price": 0},
    "inventory": {"copies_count": 0, "times_issued": 0},
}

# The eighteen foreign keys: (child table, column, parent table, parent column).
REFERENCES: tuple[tuple[str, str, str, str], ...] = (
    ("app_users", "id_faculty", "faculties", "id_faculty"),
    ("books", "id_publisher", "publishers", "id_publisher"),
    ("book_authors", "id_book", "books", "id_book"),
    ("book_authors", "id_author", "authors", "id_author"),
    ("inventory", "id_book", "books", "id_book"),
    ("inventory", "id_branch", "branches", "id_branch"),
    ("book_faculty", "id_book", "books", "id_book"),
    ("book_faculty", "id_branch", "branches", "id_branch"),
    ("book_faculty", "id_faculty", "faculties", "id_faculty"),
    ("book_loans", "id_user", "app_users", "id_user"),
    ("book_loans", "id_book", "books", "id_book"),
    ("book_loans", "id_branch", "branches", "id_branch"),
    ("book_loans", "id_faculty", "faculties", "id_faculty"),
    ("loan_requests", "id_user", "app_users", "id_user"),
    ("loan_requests", "id_book", "books", "id_book"),
    ("loan_requests", "id_branch", "branches", "id_branch"),
    ("loan_requests", "id_faculty", "faculties", "id_faculty"),
    ("loan_requests", "approved_by", "app_users", "id_user"),
)

#: Up to so many missing ids are sent to the child rows; more are joined with a shuffle.
FEW_MISSING = 500_000

#: About so many ids are checked for repeats in one task.
IDS_A_TASK = 500_000

# Keys that must hold one row per value: primary keys, then UNIQUE constraints.
UNIQUE_KEYS: tuple[tuple[str, tuple[str, ...]], ...] = tuple(PRIMARY_KEYS.items()) + (
    ("publishers", ("name",)),
    ("authors", ("full_name",)),
    ("branches", ("name",)),
    ("faculties", ("name",)),
    ("app_users", ("email",)),
    ("inventory", ("id_book", "id_branch")),
)


def _row_key(df: DataFrame) -> Column:
    return F.col(df.columns[0]).cast("string")


def _rules_of(table: str) -> list[Column]:
    c = F.col
    rules: list[Column] = []
    for col in NOT_NULL.get(table, ()):
        rules.append(F.when(c(col).isNull(), F.lit(f"{col}:not_null")))
    for col, n in MAX_LENGTH.get(table, {}).items():
        rules.append(F.when(F.length(c(col)) > n, F.lit(f"{col}:max_length")))
    for col, values in ALLOWED.get(table, {}).items():
        rules.append(F.when(~c(col).isin(*values), F.lit(f"{col}:allowed")))
    for col, (lo, hi) in RANGE.get(table, {}).items():
        rules.append(F.when(~c(col).between(lo, hi), F.lit(f"{col}:range")))
    for col, lo in MINIMUM.get(table, {}).items():
        rules.append(F.when(c(col) < lo, F.lit(f"{col}:min")))
    return rules


def broken_rules(table: str) -> Column:
    """The names of the checks that a row of ``table`` breaks, as an array."""
    return F.filter(F.array(*_rules_of(table)), lambda r: r.isNotNull())


def audit_checks(lib: Library) -> DataFrame:
    """Rows breaking a NOT NULL, length or CHECK rule: (table_name, rule, row_key)."""
    parts = []
    for table in NOT_NULL:
        df = lib.table(table)
        parts.append(df.select(F.lit(table).alias("table_name"), F.explode(broken_rules(table)).alias("rule"),
                               _row_key(df).alias("row_key")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def audit_unique(lib: Library) -> DataFrame:
    """Key values held by more than one row, with the number of rows.

    Ids hardly repeat, so they are dealt out as they are.  Many rows may share
    a name or an email, which are counted before they leave their task.
    """
    counts = [lib.table(table).agg(F.lit(table).alias("table_name"), F.count(F.lit(1)).alias("n")) for table in PRIMARY_KEYS]
    rows = dict(map(tuple, reduce(DataFrame.unionByName, counts).collect()))
    parts = []
    for table, key in UNIQUE_KEYS:
        df = lib.table(table)
        held = df
        for k in key:
            held = held.where(F.col(k).isNotNull())
        if rows[table] > IDS_A_TASK and all(k.startswith("id_") for k in key):
            held = held.select(*key).repartition(-(-rows[table] // IDS_A_TASK), *key)
        parts.append(
            held.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
            .select(F.lit(table).alias("table_name"), F.lit(",".join(key)).alias("rule"),
                    F.concat_ws("|", *[F.col(k).cast("string") for k in key]).alias("row_key"), "n")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def audit_references(lib: Library) -> DataFrame:
    """Non-null foreign key values with no parent row.

    A child row becomes one row per foreign key, so that all keys of a table
    are read together: once for their distinct values, of which those without
    a parent are few, and once for the rows that hold such a value.  The missing
    values are written first, so that the child rows can stay where they are:
    dealt by value, all loans of a branch would meet in one task.
    """
    named = []
    for child in dict.fromkeys(r[0] for r in REFERENCES):
        df = lib.table(child)
        keys = [F.struct(F.lit(column).alias("column_name"), F.lit(parent).alias("parent"), F.col(column).alias("missing_id"))
                for table, column, parent, _ in REFERENCES if table == child]
        named.append(df.select(F.lit(child).alias("table_name"), F.col(df.columns[0]).cast("string").alias("row_key"), F.explode(F.array(*keys)).alias("k")))
    held = reduce(DataFrame.unionByName, named).select("table_name", "row_key", "k.*").where("missing_id is not null")
    known = reduce(DataFrame.unionByName, [lib.table(parent).select(F.lit(parent).alias("parent"), F.col(key).alias("missing_id"))
                                           for parent, key in dict.fromkeys(r[2:] for r in REFERENCES)])
    missing = materialize(held.select("parent", "missing_id").distinct().join(known, ["parent", "missing_id"], "left_anti"))
    return held.join(broadcast_if_small(missing, FEW_MISSING), ["parent", "missing_id"]).select("table_name", "column_name", "row_key", "missing_id").distinct()


def quality_audit_summary(lib: Library) -> DataFrame:
    """Findings per (audit, table, rule) of the three audits."""
    checks = audit_checks(lib).select(F.lit("check").alias("audit"), "table_name", "rule")
    unique = audit_unique(lib).select(F.lit("unique").alias("audit"), "table_name", "rule")
    refs = audit_references(lib).select(F.lit("reference").alias("audit"), "table_name",
                                        F.col("column_name").alias("rule"))
    return checks.unionByName(unique).unionByName(refs).groupBy("audit", "table_name", "rule").agg(
        F.count(F.lit(1)).alias("findings"))


def title_collisions(lib: Library) -> DataFrame:
    """Titles shared, ignoring case, by several books; an id-less upsert hits the lowest id."""
    return (
        lib.books.groupBy(F.lower("title").alias("title_key"))
        .agg(F.count(F.lit(1)).alias("books"), F.count_distinct("title").alias("spellings"),
             F.array_sort(F.collect_list("id_book")).alias("ids"), F.min("id_book").alias("upsert_target"))
        .where(F.col("books") >= 2)
    )


def branch_name_collisions(lib: Library) -> DataFrame:
    """Branch names equal ignoring case."""
    return (
        lib.branches.groupBy(F.lower("name").alias("name_key"))
        .agg(F.count(F.lit(1)).alias("branches"), F.array_sort(F.collect_list("id_branch")).alias("ids"),
             F.array_sort(F.collect_list("name")).alias("names"))
        .where(F.col("branches") >= 2)
    )


def email_collisions(lib: Library) -> DataFrame:
    """Emails equal once trimmed and lowercased."""
    return (
        lib.app_users.groupBy(F.lower(strip_text(F.col("email"))).alias("email_key"))
        .agg(F.count(F.lit(1)).alias("users"), F.array_sort(F.collect_list("id_user")).alias("ids"))
        .where(F.col("users") >= 2)
    )


def unused_authors(lib: Library) -> DataFrame:
    """Authors linked to no existing book."""
    used = lib.book_authors.join(lib.books.select("id_book"), "id_book", "left_semi").select("id_author")
    return lib.authors.join(used, "id_author", "left_anti").select("id_author", "full_name")


def _counts_per_key(key: str, sources: dict[str, DataFrame]) -> DataFrame:
    """One row per key value with a count column per source, in one shuffle."""
    tagged = None
    for name, df in sources.items():
        part = df.select(F.col(key), F.lit(name).alias("src"))
        tagged = part if tagged is None else tagged.unionByName(part)
    return tagged.where(F.col(key).isNotNull()).groupBy(key).agg(
        *[F.count(F.when(F.col("src") == name, 1)).alias(name) for name in sources])


def _zero_filled(base: DataFrame, key: str, counts: DataFrame, names) -> DataFrame:
    return base.select(key).distinct().join(counts, key, "left").select(
        key, *[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n) for n in names])


def book_delete_eligibility(lib: Library) -> DataFrame:
    """Per book: rows a delete would remove, and the history that blocks it."""
    sources = {
        "stock_rows": lib.inventory,
        "author_links": lib.book_authors.distinct(),
        "faculty_links": lib.book_faculty.distinct(),
        "loans": distinct_loans(lib),
        "requests": distinct_requests(lib),
    }
    out = _zero_filled(lib.books, "id_book", _counts_per_key("id_book", sources), sources)
    return out.withColumn("outcome", F.when(F.col("loans") + F.col("requests") > 0, FK_VIOLATION).otherwise(OK))


def branch_delete_eligibility(lib: Library) -> DataFrame:
    """Per branch: references that block a delete, and the outcome a delete gets."""
    sources = {
        "stock_rows": lib.inventory,
        "faculty_links": lib.book_faculty.distinct(),
        "loans": distinct_loans(lib),
        "requests": distinct_requests(lib),
    }
    out = _zero_filled(lib.branches, "id_branch", _counts_per_key("id_branch", sources), sources)
    return out.withColumn(
        "outcome",
        F.when(F.col("stock_rows") + F.col("faculty_links") > 0, RULE_VIOLATION)
        .when(F.col("loans") + F.col("requests") > 0, FK_VIOLATION).otherwise(OK))


def faculty_delete_eligibility(lib: Library) -> DataFrame:
    """Per faculty: users, links, loans and requests referring to it."""
    sources = {
        "users": lib.app_users,
        "faculty_links": lib.book_faculty.distinct(),
        "loans": distinct_loans(lib),
        "requests": distinct_requests(lib),
    }
    out = _zero_filled(lib.faculties, "id_faculty", _counts_per_key("id_faculty", sources), sources)
    total = F.col("users") + F.col("faculty_links") + F.col("loans") + F.col("requests")
    return out.withColumn("outcome", F.when(total > 0, FK_VIOLATION).otherwise(OK))


# Reference SQL (DuckDB) over the raw tables, used by the tests.
def _checks_sql() -> str:
    parts = []
    for table in NOT_NULL:
        conds = []
        for col in NOT_NULL[table]:
            conds.append((f"{col} IS NULL", f"{col}:not_null"))
        for col, n in MAX_LENGTH.get(table, {}).items():
            conds.append((f"length({col}) > {n}", f"{col}:max_length"))
        for col, values in ALLOWED.get(table, {}).items():
            conds.append((f"{col} NOT IN ({', '.join(repr(v) for v in values)})", f"{col}:allowed"))
        for col, (lo, hi) in RANGE.get(table, {}).items():
            conds.append((f"{col} NOT BETWEEN {lo} AND {hi}", f"{col}:range"))
        for col, lo in MINIMUM.get(table, {}).items():
            conds.append((f"{col} < {lo}", f"{col}:min"))
        first = PRIMARY_KEYS[table][0]
        for cond, rule in conds:
            parts.append(f"SELECT '{table}' AS table_name, '{rule}' AS rule, CAST({first} AS VARCHAR) AS row_key "
                         f"FROM {table} WHERE {cond}")
    return "SELECT DISTINCT * FROM (\n" + "\nUNION ALL\n".join(parts) + "\n)"


def _unique_sql() -> str:
    parts = []
    for table, key in UNIQUE_KEYS:
        cols = ", ".join(key)
        text = " || '|' || ".join(f"CAST({k} AS VARCHAR)" for k in key)
        notnull = " AND ".join(f"{k} IS NOT NULL" for k in key)
        parts.append(f"SELECT '{table}' AS table_name, '{','.join(key)}' AS rule, {text} AS row_key, count(*) AS n "
                     f"FROM {table} WHERE {notnull} GROUP BY {cols} HAVING count(*) > 1")
    return "\nUNION ALL\n".join(parts)


def _references_sql() -> str:
    parts = []
    for child, col, parent, parent_col in REFERENCES:
        first = PRIMARY_KEYS[child][0]
        parts.append(
            f"SELECT '{child}' AS table_name, '{col}' AS column_name, CAST(c.{first} AS VARCHAR) AS row_key, "
            f"c.{col} AS missing_id FROM {child} c WHERE c.{col} IS NOT NULL AND NOT EXISTS "
            f"(SELECT 1 FROM {parent} p WHERE p.{parent_col} = c.{col})")
    return "SELECT DISTINCT * FROM (\n" + "\nUNION ALL\n".join(parts) + "\n)"


AUDIT_CHECKS_SQL = _checks_sql()
AUDIT_UNIQUE_SQL = _unique_sql()
AUDIT_REFERENCES_SQL = _references_sql()
QUALITY_AUDIT_SUMMARY_SQL = f"""
SELECT audit, table_name, rule, count(*) AS findings FROM (
  SELECT 'check' AS audit, table_name, rule FROM ({AUDIT_CHECKS_SQL})
  UNION ALL SELECT 'unique', table_name, rule FROM ({AUDIT_UNIQUE_SQL})
  UNION ALL SELECT 'reference', table_name, column_name FROM ({AUDIT_REFERENCES_SQL}))
GROUP BY 1, 2, 3
"""

TITLE_COLLISIONS_SQL = """
SELECT lower(title) AS title_key, count(*) AS books, count(DISTINCT title) AS spellings,
       list_sort(list(id_book)) AS ids, min(id_book) AS upsert_target
FROM books GROUP BY 1 HAVING count(*) >= 2
"""

BRANCH_NAME_COLLISIONS_SQL = """
SELECT lower(name) AS name_key, count(*) AS branches, list_sort(list(id_branch)) AS ids,
       list_sort(list(name)) AS names
FROM branches GROUP BY 1 HAVING count(*) >= 2
"""

UNUSED_AUTHORS_SQL = """
SELECT a.id_author, a.full_name FROM authors a
WHERE NOT EXISTS (SELECT 1 FROM book_authors ba JOIN books b ON b.id_book = ba.id_book
                  WHERE ba.id_author = a.id_author)
"""

BOOK_DELETE_ELIGIBILITY_SQL = """
SELECT *, CASE WHEN loans + requests > 0 THEN 'fk_violation' ELSE 'ok' END AS outcome
FROM (
SELECT b.id_book,
  (SELECT count(*) FROM inventory x WHERE x.id_book = b.id_book) AS stock_rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM book_authors) x WHERE x.id_book = b.id_book) AS author_links,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM book_faculty) x WHERE x.id_book = b.id_book) AS faculty_links,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM book_loans) x WHERE x.id_book = b.id_book) AS loans,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM loan_requests) x WHERE x.id_book = b.id_book) AS requests
FROM (SELECT DISTINCT id_book FROM books) b) t
"""

BRANCH_DELETE_ELIGIBILITY_SQL = """
SELECT *, CASE WHEN stock_rows + faculty_links > 0 THEN 'rule_violation'
       WHEN loans + requests > 0 THEN 'fk_violation' ELSE 'ok' END AS outcome
FROM (
SELECT b.id_branch,
  (SELECT count(*) FROM inventory x WHERE x.id_branch = b.id_branch) AS stock_rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM book_faculty) x WHERE x.id_branch = b.id_branch) AS faculty_links,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM book_loans) x WHERE x.id_branch = b.id_branch) AS loans,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM loan_requests) x WHERE x.id_branch = b.id_branch) AS requests
FROM (SELECT DISTINCT id_branch FROM branches) b) t
"""

FACULTY_DELETE_ELIGIBILITY_SQL = """
SELECT *, CASE WHEN users + faculty_links + loans + requests > 0 THEN 'fk_violation' ELSE 'ok' END AS outcome
FROM (
SELECT f.id_faculty,
  (SELECT count(*) FROM app_users x WHERE x.id_faculty = f.id_faculty) AS users,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM book_faculty) x WHERE x.id_faculty = f.id_faculty) AS faculty_links,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM book_loans) x WHERE x.id_faculty = f.id_faculty) AS loans,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM loan_requests) x WHERE x.id_faculty = f.id_faculty) AS requests
FROM (SELECT DISTINCT id_faculty FROM faculties) f) t
"""

EMAIL_COLLISIONS_SQL = f"""
SELECT lower(regexp_replace(email, '{TRIM_PATTERN}', '', 'g')) AS email_key, count(*) AS users,
       list_sort(list(id_user)) AS ids
FROM app_users GROUP BY 1 HAVING count(*) >= 2
"""
