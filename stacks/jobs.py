"""Runnable jobs: read the library tables under a folder and build one report.

Every function takes a session and the folder that holds the table files
(``{source}/{table}.parquet``) and returns a lazy DataFrame.  Optional
keyword arguments are the report's own parameters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .operators import (activity, book_batch, catalog, circulation, circulation_sets, cleaning, commands, dimension_batch,
                        display, holdings, log_replay, maintenance, name_variants, quality)
from .session import fresh_folder, materialize
from .sources import load_library as _load
from .sources import export, tables
from .streaming import circulation as circulation_streams
from .streaming import loans as loan_streams


def load_library(spark: SparkSession, source: str, write_to: str | None = None) -> DataFrame:
    """Write all tables with their declared types to a new folder; rows per table, all and without exact repeats."""
    target = write_to or fresh_folder(spark, "library")
    tables.write_tables(_load(spark, source), target)
    return tables.load_report(_load(spark, target))


def _deduplicated(spark: SparkSession, rows: DataFrame, name: str, write_to: str | None) -> DataFrame:
    path = f"{write_to or fresh_folder(spark, 'dedup')}/{name}.parquet"
    rows.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def loan_dedup(spark: SparkSession, source: str, write_to: str | None = None) -> DataFrame:
    """Write one row per loan to a new folder, and return them."""
    return _deduplicated(spark, tables.distinct_loans(_load(spark, source)), "book_loans", write_to)


def request_dedup(spark: SparkSession, source: str, write_to: str | None = None) -> DataFrame:
    """Write one row per request to a new folder, and return them."""
    return _deduplicated(spark, tables.distinct_requests(_load(spark, source)), "loan_requests", write_to)


def library_stats(spark: SparkSession, source: str) -> DataFrame:
    return catalog.library_stats(_load(spark, source))


def book_catalog(spark: SparkSession, source: str) -> DataFrame:
    return catalog.book_catalog(_load(spark, source))


def search_books(spark: SparkSession, source: str, title: str | None = None, author: str | None = None,
                 publisher: str | None = None, year: int | None = None) -> DataFrame:
    return catalog.search_books(_load(spark, source), title=title, author=author,
                                publisher=publisher, year=year)


def quick_search(spark: SparkSession, source: str, title: str | None = None, n: int = 20) -> DataFrame:
    return catalog.quick_search(_load(spark, source), title=title, n=n)


def book_options(spark: SparkSession, source: str) -> DataFrame:
    return catalog.book_options(_load(spark, source))


def branch_options(spark: SparkSession, source: str) -> DataFrame:
    return catalog.branch_options(_load(spark, source))


def faculty_options(spark: SparkSession, source: str) -> DataFrame:
    return catalog.faculty_options(_load(spark, source))


def book_count_in_branch(spark: SparkSession, source: str) -> DataFrame:
    return holdings.book_count_in_branch(_load(spark, source))


def faculties_by_book(spark: SparkSession, source: str) -> DataFrame:
    return holdings.faculties_by_book(_load(spark, source))


def book_branch_report(spark: SparkSession, source: str) -> DataFrame:
    return holdings.book_branch_report(_load(spark, source))


def top_issued(spark: SparkSession, source: str, limit: int = 10) -> DataFrame:
    return holdings.top_issued(_load(spark, source), limit=limit)


def _only(report: DataFrame, column: str, key: int | None) -> DataFrame:
    """The rows of one key, or all; the filter reaches the table scans."""
    return report if key is None else report.where(F.col(column) == int(key))


def book_availability(spark: SparkSession, source: str, book_id: int | None = None) -> DataFrame:
    return _only(holdings.book_availability(_load(spark, source)), "id_book", book_id)


def book_distribution(spark: SparkSession, source: str, book_id: int | None = None) -> DataFrame:
    return _only(holdings.book_distribution(_load(spark, source)), "id_book", book_id)


def branch_summary(spark: SparkSession, source: str) -> DataFrame:
    return holdings.branch_summary(_load(spark, source))


def branch_inventory(spark: SparkSession, source: str, branch_id: int | None = None) -> DataFrame:
    return holdings.branch_inventory(_load(spark, source), branch_id=branch_id)


def branch_stock_sheet(spark: SparkSession, source: str, branch_id: int | None = None) -> DataFrame:
    return _only(holdings.branch_stock_sheet(_load(spark, source)), "id_branch", branch_id)


def faculty_books(spark: SparkSession, source: str, faculty_id: int | None = None) -> DataFrame:
    return holdings.faculty_books(_load(spark, source), faculty_id=faculty_id)


def unstocked_faculty_links(spark: SparkSession, source: str) -> DataFrame:
    return holdings.unstocked_faculty_links(_load(spark, source))


def stock_loan_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    return holdings.stock_loan_reconciliation(_load(spark, source))


def issue_counter_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    return holdings.issue_counter_reconciliation(_load(spark, source))


def stock_lookup(spark: SparkSession, source: str) -> DataFrame:
    """Answer the typed lookups in ``{source}/title_searches.parquet``."""
    return holdings.stock_lookup(_load(spark, source), spark.read.parquet(f"{source}/title_searches.parquet"))


def stock_shortages(spark: SparkSession, source: str) -> DataFrame:
    return holdings.stock_shortages(_load(spark, source))


def pending_take_allocation(spark: SparkSession, source: str) -> DataFrame:
    return holdings.pending_take_allocation(_load(spark, source))


def user_profiles(spark: SparkSession, source: str, user_id: int | None = None,
                  email: str | None = None) -> DataFrame:
    return activity.user_profiles(_load(spark, source), user_id=user_id, email=email)


def user_loans(spark: SparkSession, source: str, user_id: int | None = None) -> DataFrame:
    return activity.user_loans(_load(spark, source), user_id=user_id)


def request_history(spark: SparkSession, source: str) -> DataFrame:
    return activity.request_history(_load(spark, source))


def user_requests(spark: SparkSession, source: str, user_id: int | None = None) -> DataFrame:
    return activity.user_requests(_load(spark, source), user_id=user_id)


def pending_requests(spark: SparkSession, source: str, branch_id: int | None = None) -> DataFrame:
    return activity.pending_requests(_load(spark, source), branch_id=branch_id)


def filter_requests(spark: SparkSession, source: str, student: str | None = None,
                    date_from: dt.date | None = None, date_to: dt.date | None = None) -> DataFrame:
    return activity.filter_requests(_load(spark, source), student=student, date_from=date_from,
                                    date_to=date_to)


def account_timeline(spark: SparkSession, source: str, user_id: int | None = None) -> DataFrame:
    return activity.account_timeline(_load(spark, source), user_id=user_id)


def book_student_count(spark: SparkSession, source: str, book_id: int | None = None) -> DataFrame:
    return activity.book_student_count(_load(spark, source), book_id=book_id)


def approx_book_student_count(spark: SparkSession, source: str) -> DataFrame:
    return activity.approx_book_student_count(_load(spark, source))


def approx_branch_borrowers(spark: SparkSession, source: str) -> DataFrame:
    return activity.approx_branch_borrowers(_load(spark, source))


def book_student_loans(spark: SparkSession, source: str, book_id: int | None = None) -> DataFrame:
    return activity.book_student_loans(_load(spark, source), book_id=book_id)


def daily_loan_activity(spark: SparkSession, source: str) -> DataFrame:
    return activity.daily_loan_activity(_load(spark, source))


def open_loans_by_day(spark: SparkSession, source: str) -> DataFrame:
    return activity.open_loans_by_day(_load(spark, source))


def request_turnaround(spark: SparkSession, source: str) -> DataFrame:
    return activity.request_turnaround(_load(spark, source))


def request_status_summary(spark: SparkSession, source: str) -> DataFrame:
    return activity.request_status_summary(_load(spark, source))


def branch_open_loans(spark: SparkSession, source: str) -> DataFrame:
    return activity.branch_open_loans(_load(spark, source))


def user_activity_summary(spark: SparkSession, source: str) -> DataFrame:
    return activity.user_activity_summary(_load(spark, source))


def faculty_loan_report(spark: SparkSession, source: str) -> DataFrame:
    return activity.faculty_loan_report(_load(spark, source))


def multiple_open_loans(spark: SparkSession, source: str) -> DataFrame:
    return activity.multiple_open_loans(_load(spark, source))


def audit_checks(spark: SparkSession, source: str) -> DataFrame:
    return quality.audit_checks(_load(spark, source))


def audit_unique(spark: SparkSession, source: str) -> DataFrame:
    return quality.audit_unique(_load(spark, source))


def audit_references(spark: SparkSession, source: str) -> DataFrame:
    return quality.audit_references(_load(spark, source))


def quality_audit_summary(spark: SparkSession, source: str) -> DataFrame:
    return quality.quality_audit_summary(_load(spark, source))


def title_collisions(spark: SparkSession, source: str) -> DataFrame:
    return quality.title_collisions(_load(spark, source))


def branch_name_collisions(spark: SparkSession, source: str) -> DataFrame:
    return quality.branch_name_collisions(_load(spark, source))


def email_collisions(spark: SparkSession, source: str) -> DataFrame:
    return quality.email_collisions(_load(spark, source))


def unused_authors(spark: SparkSession, source: str) -> DataFrame:
    return quality.unused_authors(_load(spark, source))


def book_delete_eligibility(spark: SparkSession, source: str) -> DataFrame:
    return quality.book_delete_eligibility(_load(spark, source))


def branch_delete_eligibility(spark: SparkSession, source: str) -> DataFrame:
    return quality.branch_delete_eligibility(_load(spark, source))


def faculty_delete_eligibility(spark: SparkSession, source: str) -> DataFrame:
    return quality.faculty_delete_eligibility(_load(spark, source))


def display_catalog(spark: SparkSession, source: str) -> DataFrame:
    return display.display_catalog(_load(spark, source))


def display_request_history(spark: SparkSession, source: str) -> DataFrame:
    return display.display_request_history(_load(spark, source))


def display_account_timeline(spark: SparkSession, source: str) -> DataFrame:
    return display.display_account_timeline(_load(spark, source))


def display_user_profiles(spark: SparkSession, source: str) -> DataFrame:
    return display.display_user_profiles(_load(spark, source))


def validate_commands(spark: SparkSession, source: str, write_to: str | None = None) -> DataFrame:
    """Write clean and rejected commands to a new folder; one verdict per command."""
    target = write_to or fresh_folder(spark, "commands")
    parsed = materialize(commands.parse_commands(tables.distinct_commands(_load(spark, source))))
    clean, rejected = commands.split_commands(parsed)
    clean.write.mode("errorifexists").parquet(f"{target}/clean.parquet")
    rejected.write.mode("errorifexists").parquet(f"{target}/rejected.parquet")
    return parsed.select("seq", "kind", "valid")


def clean_library_load(spark: SparkSession, source: str, write_to: str | None = None) -> DataFrame:
    """Write tables that keep every rule of the schema, and the other rows to a quarantine; returns what became of those."""
    target = write_to or fresh_folder(spark, "clean-library")
    load = cleaning.clean_load(_load(spark, source))
    tables.write_tables(load.library, target, cleaning.LOAD_ORDER)
    load.quarantine.write.mode("errorifexists").parquet(f"{target}/quarantine.parquet")
    return spark.read.parquet(f"{target}/quarantine.parquet").select("table_name", "row_key", "outcome")


def screen_actors(spark: SparkSession, source: str) -> DataFrame:
    return commands.screen_actors(_load(spark, source))


# --- command batches -----------------------------------------------------------
#
# A batch job writes the tables it changes and its own rows to the new folder
# ``write_to``, by default one below the checkpoint root, and returns the
# written rows.

def _written(spark: SparkSession, new_lib, changed: tuple[str, ...], rows: DataFrame, write_to: str | None) -> DataFrame:
    target = write_to or fresh_folder(spark, "batch")
    tables.write_tables(new_lib, target, changed)
    rows.write.mode("errorifexists").parquet(f"{target}/outcomes.parquet")
    return spark.read.parquet(f"{target}/outcomes.parquet")


_STOCK = ("inventory", "book_faculty")
_BOOK_TABLES = ("books", "publishers", "authors", "book_authors", *_STOCK)


def book_upsert_batch(spark: SparkSession, source: str, write_to: str | None = None) -> DataFrame:
    batch = book_batch.apply_book_commands(_load(spark, source))
    return _written(spark, batch.library, _BOOK_TABLES, batch.outcomes, write_to)


def upsert_books(spark: SparkSession, source: str, write_to: str | None = None) -> DataFrame:
    batch = book_batch.apply_book_commands(_load(spark, source))
    return _written(spark, batch.library, ("books", "publishers"), batch.book_rows, write_to)


def replace_book_authors(spark: SparkSession, source: str, write_to: str | None = None) -> DataFrame:
    batch = book_batch.apply_book_commands(_load(spark, source))
    return _written(spark, batch.library, ("authors", "book_authors"), batch.author_rows, write_to)


def sync_book_holdings(spark: SparkSession, source: str, write_to: str | None = None) -> DataFrame:
    batch = book_batch.apply_book_commands(_load(spark, source))
    return _written(spark, batch.library, _STOCK, batch.holding_rows, write_to)


def branch_upsert_batch(spark: SparkSession, source: str, write_to: str | None = None) -> DataFrame:
    batch = dimension_batch.apply_branch_commands(_load(spark, source))
    return _written(spark, batch.library, ("branches", *_STOCK), batch.outcomes, write_to)


def sync_branch_inventory(spark: SparkSession, source: str, write_to: str | None = None) -> DataFrame:
    batch = dimension_batch.apply_branch_commands(_load(spark, source))
    return _written(spark, batch.library, _STOCK, batch.stock_rows, write_to)


def faculty_upsert_batch(spark: SparkSession, source: str, write_to: str | None = None) -> DataFrame:
    new, outcomes = dimension_batch.upsert_faculties(_load(spark, source))
    return _written(spark, new, ("faculties",), outcomes, write_to)


def book_delete_batch(spark: SparkSession, source: str, write_to: str | None = None) -> DataFrame:
    new, outcomes = maintenance.delete_books(_load(spark, source))
    return _written(spark, new, ("books", "book_authors", *_STOCK), outcomes, write_to)


def branch_delete_batch(spark: SparkSession, source: str, write_to: str | None = None) -> DataFrame:
    new, outcomes = maintenance.delete_branches(_load(spark, source))
    return _written(spark, new, ("branches",), outcomes, write_to)


def faculty_delete_batch(spark: SparkSession, source: str, write_to: str | None = None) -> DataFrame:
    new, outcomes = maintenance.delete_faculties(_load(spark, source))
    return _written(spark, new, ("faculties",), outcomes, write_to)


def user_registration_batch(spark: SparkSession, source: str, write_to: str | None = None) -> DataFrame:
    new, outcomes = maintenance.register_users(_load(spark, source))
    return _written(spark, new, ("app_users",), outcomes, write_to)


def profile_update_batch(spark: SparkSession, source: str, write_to: str | None = None) -> DataFrame:
    new, outcomes = maintenance.update_profiles(_load(spark, source))
    return _written(spark, new, ("app_users",), outcomes, write_to)


def merge_name_variants(spark: SparkSession, source: str, write_to: str | None = None) -> DataFrame:
    """Merge branches, authors and accounts whose names differ only in case or outer spaces; returns the rows that went."""
    merge = name_variants.merge_name_variants(_load(spark, source))
    return _written(spark, merge.library, name_variants.CHANGED, merge.dropped, write_to)


def library_log_replay(spark: SparkSession, source: str, write_to: str | None = None) -> DataFrame:
    """Apply commands of all kinds in one order, and write the library they leave; returns one outcome per command."""
    replay = log_replay.replay_log(_load(spark, source))
    return _written(spark, replay.library, log_replay.CHANGED, replay.outcomes.select("seq", "kind", "outcome"), write_to)


def _circulation_rows(result, kind: str, id_column: str, source_column: str) -> DataFrame:
    return result.outcomes.where(F.col("kind") == kind).select(
        "seq", "outcome", F.col(source_column).alias(id_column))


def loan_issue_batch(spark: SparkSession, source: str, write_to: str | None = None) -> DataFrame:
    result = circulation_sets.issue_loans(_load(spark, source))
    return _written(spark, result.library, ("book_loans", "inventory"), _circulation_rows(result, "issue", "id_loan", "id_new"), write_to)


def loan_return_batch(spark: SparkSession, source: str, write_to: str | None = None) -> DataFrame:
    result = circulation_sets.return_loans(_load(spark, source))
    return _written(spark, result.library, ("book_loans", "inventory"), _circulation_rows(result, "return", "id_loan", "id_ref"), write_to)


def request_submit_batch(spark: SparkSession, source: str, write_to: str | None = None) -> DataFrame:
    result = circulation_sets.submit_requests(_load(spark, source))
    return _written(spark, result.library, ("loan_requests",), _circulation_rows(result, "request", "id_request", "id_new"), write_to)


def request_decision_batch(spark: SparkSession, source: str, write_to: str | None = None) -> DataFrame:
    result = circulation.decide_requests(_load(spark, source))
    return _written(spark, result.library, ("loan_requests", "book_loans", "inventory"), _circulation_rows(result, "decision", "id_request", "id_ref"), write_to)


def circulation_replay(spark: SparkSession, source: str, write_to: str | None = None, root: str | None = None,
                       rows_per_slice: int = 5_000_000) -> DataFrame:
    """Replay issues, returns, requests and decisions in seq order, slice by slice.

    Each slice of at most ``rows_per_slice`` commands is applied against the
    state the previous slice wrote below ``root``; running the job again
    with the same ``root`` resumes after the last finished slice.
    """
    lib = _load(spark, source)
    root = root or fresh_folder(spark, "circulation-replay")
    outcomes = circulation_streams.replay_in_slices(lib, root, rows_per_slice)
    return _written(spark, circulation_streams.current_tables(lib, root), circulation_streams.STATE_TABLES, outcomes, write_to)


# --- streams ----------------------------------------------------------------------
#
# The stream jobs read the files ``{source}/{table}*.parquet`` as a stream, run until all present files are processed, and return
# the result the stream wrote.  A table stored as a folder is read from there.  Checkpoints and outputs go to a new folder
# below the session's checkpoint root unless ``root`` is given; running a
# job again with the same ``root`` resumes where it stopped.

def _arrivals(spark: SparkSession, source: str, table: str) -> tuple[str, str | None]:
    """The folder in which a table's files arrive, and the pattern of their names."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{source}/{table}.parquet")
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if files.exists(path) and files.getFileStatus(path).isDirectory():
        return f"{source}/{table}.parquet", None
    return source, f"{table}*.parquet"


def daily_loan_activity_stream(spark: SparkSession, source: str, root: str | None = None) -> DataFrame:
    root = root or fresh_folder(spark, "daily-loan-activity")
    folder, names = _arrivals(spark, source, "book_loans")
    query = loan_streams.start_daily_activity(spark, folder, f"{root}/checkpoint", f"{root}/daily",
                                              file_glob=names)
    query.awaitTermination()
    return loan_streams.read_latest(spark, f"{root}/daily")


def pending_queue_stream(spark: SparkSession, source: str, root: str | None = None) -> DataFrame:
    root = root or fresh_folder(spark, "pending-queue")
    lib = _load(spark, source)
    folder, names = _arrivals(spark, source, "loan_requests")
    query = loan_streams.start_pending_queue(spark, lib, folder, f"{root}/checkpoint", f"{root}/queue",
                                             file_glob=names)
    query.awaitTermination()
    return spark.read.parquet(f"{root}/queue")


def circulation_stream(spark: SparkSession, source: str, root: str | None = None) -> DataFrame:
    """Outcomes of circulation commands applied from the command log read as a stream."""
    root = root or fresh_folder(spark, "circulation-stream")
    lib = _load(spark, source)
    folder, names = _arrivals(spark, source, "api_commands")
    query = circulation_streams.start_circulation_stream(
        spark, lib, folder, f"{root}/state", f"{root}/checkpoint", file_glob=names)
    query.awaitTermination()
    return circulation_streams.all_outcomes(spark, f"{root}/state")


# --- documents ----------------------------------------------------------------------

def export_book_documents(spark: SparkSession, source: str, write_to: str | None = None) -> DataFrame:
    """One JSON document (or part) per book with its borrowers; written as text lines with ``write_to``."""
    docs = export.book_documents(_load(spark, source))
    if write_to is not None:
        export.export_documents(docs, write_to)
    return docs


def export_branch_documents(spark: SparkSession, source: str, write_to: str | None = None) -> DataFrame:
    """One JSON document (or part) per branch with its stock rows."""
    docs = export.branch_documents(_load(spark, source))
    if write_to is not None:
        export.export_documents(docs, write_to)
    return docs
