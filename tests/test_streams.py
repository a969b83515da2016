"""Streams fed in several files, with a restart, end where the batch jobs end."""

import os

import pyarrow as pa
import pyarrow.parquet as pq

from stacks import load_library
from stacks.operators import activity, circulation
from stacks.streaming import circulation as circulation_stream
from stacks.streaming import loans as loan_streams

SF = "sf0.01"


def _split(sf_dir, table, folder, parts, order=None):
    data = pq.read_table(os.path.join(sf_dir, f"{table}.parquet"))
    if order:
        data = data.sort_by(order)
    os.makedirs(folder, exist_ok=True)
    step = -(-data.num_rows // parts)
    names = []
    for i in range(parts):
        name = os.path.join(folder, f"{table}-{i:03d}.parquet")
        chunk = data.slice(i * step, step)
        if i == parts - 1:
            chunk = pa.concat_tables([chunk, data.slice(0, 50)])  # re-delivered rows
        names.append((name, chunk))
    return names


def _feed(files, upto):
    for name, chunk in files[:upto]:
        if not os.path.exists(name):
            pq.write_table(chunk, name)


def _bag(df):
    return sorted(tuple(r) for r in df.collect())


def test_daily_activity_stream_equals_batch(spark, data_root, tmp_path):
    sf_dir = os.path.join(data_root, SF)
    files = _split(sf_dir, "book_loans", str(tmp_path / "in"), 4)
    ckpt, out = str(tmp_path / "ckpt"), str(tmp_path / "out")
    _feed(files, 2)
    loan_streams.start_daily_activity(spark, str(tmp_path / "in"), ckpt, out, files_per_trigger=1).awaitTermination()
    _feed(files, 4)
    loan_streams.start_daily_activity(spark, str(tmp_path / "in"), ckpt, out, files_per_trigger=1).awaitTermination()
    want = activity.daily_loan_activity(load_library(spark, sf_dir)).select("local_date", "issued", "returned")
    got = loan_streams.read_latest(spark, out).select("local_date", "issued", "returned")
    assert _bag(got) == _bag(want)


def test_pending_queue_stream_equals_batch(spark, data_root, tmp_path):
    sf_dir = os.path.join(data_root, SF)
    lib = load_library(spark, sf_dir)
    files = _split(sf_dir, "loan_requests", str(tmp_path / "in"), 3)
    ckpt, out = str(tmp_path / "ckpt"), str(tmp_path / "out")
    _feed(files, 1)
    loan_streams.start_pending_queue(spark, lib, str(tmp_path / "in"), ckpt, out).awaitTermination()
    _feed(files, 3)
    loan_streams.start_pending_queue(spark, lib, str(tmp_path / "in"), ckpt, out).awaitTermination()
    cols = list(activity.PENDING_COLUMNS)
    assert _bag(spark.read.parquet(out).select(*cols)) == _bag(activity.pending_requests(lib).select(*cols))


def test_circulation_stream_equals_replay(spark, data_root, tmp_path):
    sf_dir = os.path.join(data_root, SF)
    lib = load_library(spark, sf_dir)
    files = _split(sf_dir, "api_commands", str(tmp_path / "in"), 3, order=[("seq", "ascending")])
    root, ckpt = str(tmp_path / "state"), str(tmp_path / "ckpt")
    _feed(files, 2)
    circulation_stream.start_circulation_stream(spark, lib, str(tmp_path / "in"), root, ckpt,
                                                files_per_trigger=1).awaitTermination()
    _feed(files, 3)
    circulation_stream.start_circulation_stream(spark, lib, str(tmp_path / "in"), root, ckpt,
                                                files_per_trigger=1).awaitTermination()
    got = _bag(circulation_stream.all_outcomes(spark, root).select("seq", "outcome", "id_new"))
    want = _bag(circulation.replay_circulation(lib).outcomes.select("seq", "outcome", "id_new"))
    assert got == want
    stock = circulation_stream.current_tables(lib, root).inventory
    assert _bag(stock) == _bag(circulation.replay_circulation(lib).library.inventory)
