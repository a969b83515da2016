"""Streams over loan and request rows: daily activity and the pending queue.

Both read their table as a file stream, so new files dropped into the
source folder are picked up, and both keep their progress in a checkpoint
folder: a stopped query restarts where it left off, without losing or
double counting rows.

Re-delivered rows carry the id of a row already seen.  The streams drop
them with streaming de-duplication on the id, whose state (the ids seen so
far) lives in the state store and is checkpointed with the query.  No
watermark is set: a re-delivery may come arbitrarily late and must still be
recognised, and a late loan still counts on its own date.  For very long
histories the RocksDB state store provider keeps that state on disk.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.time import local_date
from ..model import SCHEMAS, Library
from ..operators.activity import PENDING_COLUMNS

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_stream(spark: SparkSession, table: str, path: str, files_per_trigger: int | None = None,
                file_glob: str | None = None) -> DataFrame:
    """A table's parquet files in the folder ``path`` as a stream with the declared schema.

    ``file_glob`` keeps only matching file names, for a folder that holds
    other tables too.
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)


def publish_version(df: DataFrame, output: str, version: int) -> None:
    """Write one complete version of a result below ``output`` without touching earlier ones.

    Each attempt writes a new folder; the version counts once its marker
    ``{output}/committed/version={n}`` names that folder.
    """
    spark = df.sparkSession
    folder = f"{output}/versions/{version}-{uuid.uuid4().hex}"
    df.write.parquet(folder)
    spark.createDataFrame([(version, folder)], "version bigint, folder string").write.mode("append").parquet(
        f"{output}/committed")


def read_latest(spark: SparkSession, output: str) -> DataFrame:
    """The newest committed version written by ``publish_version``."""
    row = spark.read.parquet(f"{output}/committed").orderBy(F.desc("version"), F.desc("folder")).first()
    return spark.read.parquet(row["folder"])


def daily_activity_updates(loans: DataFrame) -> DataFrame:
    """Issued and returned counts per local date over a stream of loan rows."""
    distinct = loans.dropDuplicates(["id_loan"])
    events = distinct.select(
        F.explode(F.array(
            F.struct(local_date(F.col("issued_at")).alias("local_date"), F.lit(1).alias("i"), F.lit(0).alias("r")),
            F.when(F.col("returned_at").isNotNull(),
                   F.struct(local_date(F.col("returned_at")).alias("local_date"), F.lit(0).alias("i"),
                            F.lit(1).alias("r"))),
        )).alias("e")
    ).where(F.col("e").isNotNull()).select("e.*")
    return events.groupBy("local_date").agg(F.sum("i").cast("bigint").alias("issued"),
                                            F.sum("r").cast("bigint").alias("returned"))


def start_daily_activity(spark: SparkSession, source: str, checkpoint: str, output: str,
                         files_per_trigger: int | None = None, available_now: bool = True,
                         file_glob: str | None = None) -> StreamingQuery:
    """Keep daily loan counts current below ``output`` (a new version after each micro-batch)."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    counts = daily_activity_updates(read_stream(spark, "book_loans", source, files_per_trigger, file_glob))

    def publish(batch: DataFrame, batch_id: int) -> None:
        publish_version(batch, output, batch_id)

    writer = counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(publish)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def pending_queue_updates(requests: DataFrame, lib: Library) -> DataFrame:
    """New pending requests of a stream of request rows, with requester, book, branch and faculty."""
    pending = requests.where(F.col("status") == "pending").dropDuplicates(["id_request"])
    users = lib.app_users.select("id_user", "full_name", "email")
    books = lib.books.select("id_book", "title")
    branches = lib.branches.select("id_branch", F.col("name").alias("branch_name"))
    faculties = lib.faculties.select("id_faculty", F.col("name").alias("faculty_name"))
    return (
        pending.join(users, "id_user").join(books, "id_book").join(branches, "id_branch")
        .join(faculties, "id_faculty", "left").select(*PENDING_COLUMNS)
    )


def start_pending_queue(spark: SparkSession, lib: Library, source: str, checkpoint: str, output: str,
                        files_per_trigger: int | None = None, available_now: bool = True,
                        file_glob: str | None = None) -> StreamingQuery:
    """Append newly pending requests to the queue table at ``output`` (exactly once)."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    rows = pending_queue_updates(read_stream(spark, "loan_requests", source, files_per_trigger, file_glob), lib)
    writer = rows.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start(output)
