"""Replays over a log that grows, ids over many rows, and streams over tables stored as folders."""

import pytest
from pyspark.sql import functions as F

from stacks import jobs
from stacks.plans.ranking import consecutive_ids
from stacks.sources.tables import load_library
from stacks.streaming import circulation

from tests.conftest import T0, seed_rows


def test_replay_goes_on_where_the_log_has_grown(spark, data_root, tmp_path):
    lib = load_library(spark, f"{data_root}/sf0.001")
    middle = lib.api_commands.approxQuantile("seq", [0.5], 0)[0]
    half = lib.with_tables(api_commands=lib.api_commands.where(F.col("seq") <= middle))
    whole = circulation.replay_in_slices(lib, str(tmp_path / "whole"), 10_000)
    circulation.replay_in_slices(half, str(tmp_path / "grown"), 40)
    grown = circulation.replay_in_slices(lib, str(tmp_path / "grown"), 70)
    assert sorted(map(tuple, grown.collect())) == sorted(map(tuple, whole.collect()))


def test_ids_are_consecutive_over_many_partitions(spark):
    rows = spark.range(200_000).withColumn("name", F.sha2(F.col("id").cast("string"), 256))
    got = consecutive_ids(rows, ["name"], 10, "number", 16).agg(F.min("number"), F.max("number"), F.count_distinct("number")).first()
    assert tuple(got) == (11, 200_010, 200_000)


def test_streams_read_tables_stored_as_folders(spark, data_root, tmp_path):
    source, folders = f"{data_root}/sf0.001", str(tmp_path / "tables")
    for table in ("book_loans", "loan_requests", "app_users", "books", "branches", "faculties"):
        spark.read.parquet(f"{source}/{table}.parquet").repartition(2).write.parquet(f"{folders}/{table}.parquet")
    rows = lambda frame: sorted(map(str, frame.collect()))
    for stream in (jobs.daily_loan_activity_stream, jobs.pending_queue_stream):
        assert rows(stream(spark, folders)) == rows(stream(spark, source)) != []


@pytest.mark.parametrize("merge_steps", [32, 2])
def test_commands_are_late_only_within_their_book_and_branch(make_library, tmp_path, monkeypatch, merge_steps):
    monkeypatch.setattr(circulation, "MERGE_STEPS", merge_steps)
    rows = seed_rows()
    issue = lambda seq, book, branch: (seq, T0, 1, "issue", f'{{"book_id": {book}, "branch_id": {branch}}}')
    steps = [[issue(10, 1, 1)], [issue(4, 1, 1), issue(5, 2, 1), issue(12, 1, 1)], [issue(11, 1, 1), issue(6, 2, 1), issue(5, 2, 1)]]
    lib = make_library(**rows)
    for step, commands in enumerate(steps):
        circulation.apply_step(lib, make_library(api_commands=commands).api_commands, str(tmp_path / "state"), step)
    spark = lib.books.sparkSession
    outcomes = {r["seq"]: r["outcome"] for r in circulation.all_outcomes(spark, str(tmp_path / "state")).collect()}
    assert outcomes == {10: "ok", 4: "late", 5: "ok", 12: "ok", 11: "late", 6: "ok"}
    stock = circulation.current_tables(lib, str(tmp_path / "state")).inventory
    assert {(r["id_book"], r["copies_count"]) for r in stock.where("id_branch = 1 and id_book < 3").collect()} == {(1, 7), (2, 4)}
