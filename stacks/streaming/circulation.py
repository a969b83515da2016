"""Circulation on a command stream, and the same replay over seq slices.

Each micro-batch (or each slice of a finished log) is applied with the
batch engine of ``operators.circulation`` against the state that the
previous one left, and everything a later step needs is written to a
state folder:

``{root}/bases``                id bases of new loans and requests (fixed at the first step)
``{root}/steps/{n}-{attempt}``  the rows of inventory, book_loans and loan_requests that step n changed, its outcomes and the newest seq per pair
``{root}/done/step={n}``        the attempt that completed step n

Every attempt writes into a new folder and nothing is overwritten or
removed; a step counts once its ``done`` marker exists, and a step that is
already done is not applied again.  The state is
the library's own tables with the newest version of each changed row, so a
small step writes few rows.  Every ``MERGE_STEPS`` steps, one writes all
changes so far together, so that later ones read few folders.  Commands already applied (a re-delivered
seq) are skipped.  Commands of different (book, branch) pairs don't affect
each other, so one that arrives out of order is still applied, unless a later
one of its own pair was: then it gets the outcome ``late``.
``loan_seq`` and ``request_seq`` resolve through earlier outcomes, and ids
come from the fixed bases, so a log applied in consecutive slices ends in
the same tables and outcomes as one run over the whole log.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..model import Library
from ..operators.circulation import CIRCULATION_KINDS, STATE_KEYS, run_circulation, with_changes
from ..plans.fold import slice_bounds
from ..plans.ids import id_base
from .loans import read_stream

STATE_TABLES = tuple(STATE_KEYS)
#: Each step whose number is a multiple of this writes the changes of all steps so far.
MERGE_STEPS = 32


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def _versions(spark: SparkSession, folder: str, prefix: str) -> list[int]:
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if name.startswith(prefix) and name[len(prefix):].isdigit():
            out.append(int(name[len(prefix):]))
    return sorted(out)


def _bases(spark: SparkSession, lib: Library, root: str) -> tuple[int, int]:
    path = f"{root}/bases"
    if not _exists(spark, path):
        attempt = f"{path}-{uuid.uuid4().hex}"
        spark.createDataFrame(
            [(id_base(lib.book_loans, "id_loan"), id_base(lib.loan_requests, "id_request"))],
            "loan_base bigint, request_base bigint").write.parquet(attempt)
        if not _exists(spark, path):
            spark.read.parquet(attempt).write.parquet(path)
    row = spark.read.parquet(path).first()
    return int(row["loan_base"]), int(row["request_base"])


def _done(spark: SparkSession, root: str) -> dict[int, str]:
    """Completed steps and the folder of the attempt that completed each."""
    steps = _versions(spark, f"{root}/done", "step=")
    if not steps:
        return {}
    rows = spark.read.option("recursiveFileLookup", "true").parquet(f"{root}/done").collect()
    return {int(r["step"]): r["folder"] for r in rows}


def apply_step(lib: Library, commands: DataFrame, root: str, step: int) -> DataFrame:
    """Apply one micro-batch or slice of commands; returns its outcomes."""
    spark = commands.sparkSession
    done = _done(spark, root)
    if step in done:
        return spark.read.parquet(f"{done[step]}/outcomes")
    bases = _bases(spark, lib, root)
    earlier = sorted(v for v in done if v < step)
    state, prior, newest = lib, None, None
    fresh = commands.where(F.col("kind").isin(*CIRCULATION_KINDS)).distinct()
    if earlier:
        state = _state(lib, done, earlier)
        prior = _outcome_frame(spark, [done[v] for v in earlier]).select("seq", "kind", "id_new")
        newest = spark.read.parquet(*[f"{done[v]}/newest" for v in earlier]).groupBy("id_book", "id_branch").agg(
            F.max("last_seq").alias("last_seq"))
    result = run_circulation(state.with_tables(api_commands=fresh), prior=prior, bases=bases, newest=newest)
    outcomes = result.outcomes.select("seq", "kind", "outcome", "id_new")
    target = f"{root}/steps/{step}-{uuid.uuid4().hex}"
    for t in STATE_TABLES:
        rows = result.changed[t].withColumn("step", F.lit(step))
        if earlier and step % MERGE_STEPS == 0:
            rows = _newest_rows(_changes(spark, done, earlier, t).unionByName(rows), t)
        rows.write.parquet(f"{target}/{t}")
    outcomes.write.parquet(f"{target}/outcomes")
    result.newest.write.parquet(f"{target}/newest")
    spark.createDataFrame([(step, target)], "step int, folder string").write.parquet(f"{root}/done/step={step}")
    return spark.read.parquet(f"{target}/outcomes")


def _changes(spark: SparkSession, done: dict[int, str], steps: list[int], table: str) -> DataFrame:
    """Changed rows since the last step that merged all changes before it, with their steps."""
    merged = max((v for v in steps if v % MERGE_STEPS == 0), default=0)
    return spark.read.parquet(*[f"{done[v]}/{table}" for v in steps if v >= merged])


def _newest_rows(changes: DataFrame, table: str) -> DataFrame:
    """The last version of each changed row."""
    row = F.struct(*changes.columns)
    return changes.groupBy(STATE_KEYS[table]).agg(F.max_by(row, "step").alias("row")).select("row.*")


def _state(lib: Library, done: dict[int, str], steps: list[int]) -> Library:
    """The library after the completed ``steps``."""
    spark = lib.inventory.sparkSession
    return with_changes(lib, {t: _newest_rows(_changes(spark, done, steps, t), t) for t in STATE_TABLES})


def _outcome_frame(spark: SparkSession, folders: list[str]) -> DataFrame:
    return spark.read.parquet(*[f"{f}/outcomes" for f in folders])


def current_tables(lib: Library, root: str) -> Library:
    """The library after the newest completed step."""
    done = _done(lib.inventory.sparkSession, root)
    return _state(lib, done, sorted(done)) if done else lib


def all_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Outcomes of all completed steps."""
    done = _done(spark, root)
    if not done:
        return spark.createDataFrame([], "seq bigint, kind string, outcome string, id_new bigint")
    return _outcome_frame(spark, [done[v] for v in sorted(done)]).select("seq", "kind", "outcome", "id_new")


def replay_in_slices(lib: Library, root: str, rows_per_slice: int) -> DataFrame:
    """Replay the whole log in consecutive seq slices, resuming after the highest seq applied.

    The log may have grown since, and the slices may have another size.
    """
    spark = lib.api_commands.sparkSession
    commands = lib.api_commands.where(F.col("kind").isin(*CIRCULATION_KINDS))
    done = _done(spark, root)
    if done:
        last = all_outcomes(spark, root).agg(F.max("seq")).first()[0]
        commands = commands.where(F.col("seq") > last) if last is not None else commands
        if commands.isEmpty():
            return all_outcomes(spark, root)
    bounds = slice_bounds(commands.select("seq").distinct(), rows_per_slice)
    lows = [None, *bounds]
    highs = [*bounds, None]
    for step, (lo, hi) in enumerate(zip(lows, highs), max(done, default=-1) + 1):
        part = commands
        if lo is not None:
            part = part.where(F.col("seq") > lo)
        if hi is not None:
            part = part.where(F.col("seq") <= hi)
        apply_step(lib, part, root, step)
    return all_outcomes(spark, root)


def start_circulation_stream(spark: SparkSession, lib: Library, source: str, root: str, checkpoint: str,
                             files_per_trigger: int | None = None, available_now: bool = True,
                             file_glob: str | None = None) -> StreamingQuery:
    """Apply commands arriving as files under ``source``; state and outcomes go to ``root``."""
    commands = read_stream(spark, "api_commands", source, files_per_trigger, file_glob)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        apply_step(lib, batch, root, int(batch_id))

    writer = commands.writeStream.option("checkpointLocation", checkpoint).foreachBatch(on_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
