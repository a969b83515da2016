"""Typed reads and writes of the library tables, and re-delivery cleanup.

``load_library`` reads each of the twelve tables with its declared schema.
A column that the source file lacks gets the schema default (or NULL); a
missing optional table (users, loans, requests, commands) starts empty, as
it would before the schema migrations that added it.  Nothing else is
changed: faults stay for the audits to find.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..model import DEFAULTS, OPTIONAL_TABLES, SCHEMAS, TABLES, Library


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read one table from ``{source}/{name}.parquet`` with its declared schema.

    Columns missing from the file read as NULL, or as the schema default
    for the few columns that have one.
    """
    schema = SCHEMAS[name]
    path = os.path.join(source, f"{name}.parquet")
    if name in OPTIONAL_TABLES and not _exists(spark, path):
        return spark.createDataFrame([], schema)
    defaults = DEFAULTS.get(name, {})
    present = set(spark.read.parquet(path).schema.fieldNames()) if defaults else set(schema.fieldNames())
    wanted = [f for f in schema.fields if f.name in present]
    df = spark.read.schema(type(schema)(wanted)).parquet(path)
    cols: list[Column] = []
    for f in schema.fields:
        if f.name in present:
            cols.append(F.col(f.name))
        else:
            cols.append(F.lit(defaults.get(f.name)).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def load_library(spark: SparkSession, source: str) -> Library:
    """Typed scan of all library tables under ``source``; each table is read on first use."""
    return Library(**{name: (lambda n=name: read_table(spark, source, n)) for name in TABLES})


def load_report(lib: Library) -> DataFrame:
    """Rows read per table: all rows, and rows left after dropping exact repeats.

    One aggregation per table: grouping on every column collapses exact
    repeats (partially, before the shuffle), and the group sizes add up to
    the row count.
    """
    parts = []
    for name, df in lib.items():
        groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
        parts.append(groups.agg(
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
        ).select(F.lit(name).alias("table_name"), "rows", "distinct_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_tables(lib: Library, target: str, names: tuple[str, ...] = TABLES) -> None:
    """Persist the named tables of a snapshot into a new folder (never over a folder being read)."""
    for name in names:
        df = lib.table(name)
        df.write.mode("errorifexists").parquet(os.path.join(target, f"{name}.parquet"))


# Re-delivered copies of a loan, request or command row are identical, so
# one row per id is a plain DISTINCT.  Grouping on every column keeps the
# de-duplication a hash aggregation with a map-side combine, and lets Spark
# push later filters (open loans, pending requests, one command kind) below
# it, so only the rows a report needs are shuffled.

def distinct_loans(lib: Library, *columns: str) -> DataFrame:
    """One row per id_loan, with all columns or only the id and ``columns``."""
    return (lib.book_loans.select("id_loan", *columns) if columns else lib.book_loans).distinct()


def distinct_requests(lib: Library, *columns: str) -> DataFrame:
    """One row per id_request, with all columns or only the id and ``columns``."""
    return (lib.loan_requests.select("id_request", *columns) if columns else lib.loan_requests).distinct()


def distinct_commands(lib: Library) -> DataFrame:
    """One row per seq."""
    return lib.api_commands.distinct()


# Reference SQL over the raw tables, used by the tests.
LOAD_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS rows, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows"
    for t in TABLES
)

LOAN_DEDUP_SQL = "SELECT DISTINCT * FROM book_loans"
REQUEST_DEDUP_SQL = "SELECT DISTINCT * FROM loan_requests"
