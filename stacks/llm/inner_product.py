"""Exact top-k search by inner product over integer vectors.

All candidates are numbered by descending length and cut into ranges.  A
query first meets the longest range of its dimension, which gives it a k-th
best score.  It is then sent only to ranges whose longest vector could still
reach that score.  Within a range the first coordinates of an SVD-rotated
copy give a partial sum, and the Cauchy-Schwarz bound on the rest rules out
most pairs without computing them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stacks.llm.groups import key_groups
from stacks.llm.vectors import dense, sample
from stacks.plans.ranking import consecutive_ids
from stacks.session import materialize

#: Queries and candidates that one task compares.
QUERY_ROWS, CANDIDATE_ROWS = 4096, 8192
#: The rotation is fitted on about this many vectors; it affects speed only.
SAMPLE_ROWS = 10_000
#: Ranges of one dimension whose lengths a query is held against; beyond that many, neighbouring ranges share one mark.
MARKS = 1024
_EXACT = 2.0 ** 53
#: Lengths are rounded, so bounds on scores allow for this.
_SLACK = 1 + 1e-9


def top_products(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256) -> DataFrame:
    """Return (query_id, rank, vec_id, score): each query's k highest inner products.

    Components become ``floor(scale * x)``.  Every usable vector of the same
    length but the query itself is a candidate; ties go to the smaller
    vec_id.  Vectors that are null, empty or hold null or non-finite
    components take no part, nor do rows without a vec_id.  Of rows that
    repeat a vec_id one is used.  A score outside the range of a long is cut
    to that range.  Other columns are ignored.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"),
                          is_query.alias("asks")).where("vec_id is not null and embedding is not null").dropDuplicates(["vec_id"])
    turns = {}
    for dim, matrix in sample(rows, SAMPLE_ROWS).items():
        whole = np.floor(scale * matrix)
        peak = max(1.0, np.abs(whole).max())
        turns[dim] = np.linalg.eigh((whole / peak).T @ (whole / peak))[1][:, ::-1]
    rotation = rows.sparkSession.sparkContext.broadcast(turns)
    whole = rows.mapInArrow(lambda b: _measured(b, scale), "dim int, vec_id long, asks boolean, length double, whole array<double>")

    whole = whole.withColumn("shortness", -F.col("length"))
    placed = consecutive_ids(whole, ["dim", "shortness", "vec_id"], -1, "place").select(
        "dim", F.expr(f"place div {CANDIDATE_ROWS}").alias("lane"), "vec_id", "asks", "length", "whole")
    queries = placed.where("asks").drop("lane", "asks").withColumn("floor", F.lit(float("-inf")))
    lanes = materialize(placed.groupBy("dim", "lane").agg(F.max("length").alias("longest")))
    spans = lanes.groupBy("dim").agg(F.min("lane").alias("first"), F.max("lane").alias("last"))

    front = _blocks(queries.join(spans, "dim").select("dim", F.col("first").alias("lane"), F.lit(0).alias("level"), "vec_id", "length", "whole", "floor"))
    best = materialize(_met(front, placed, k, rotation))
    floors = best.groupBy(F.col("query_id").alias("vec_id")).agg(F.count("*").alias("found"), F.min("score").alias("least")).where(F.col("found") == k)
    told = queries.drop("floor").join(floors, "vec_id", "left").withColumn("floor", F.coalesce(F.col("least").cast("double"), F.lit(float("-inf"))))
    further = _met(_blocks(_within_reach(told, lanes, spans)), placed, k, rotation)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.union(further).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _within_reach(queries: DataFrame, lanes: DataFrame, spans: DataFrame) -> DataFrame:
    """Each query once per range after the first that may hold a score of at least its ``floor``.

    ``level`` groups queries that reach about equally far, so that few
    ranges are read for queries that don't need them.
    """
    stride = F.ceil((F.col("last") - F.col("first") + 1) / MARKS)
    marks = (lanes.join(spans, "dim").where((F.col("lane") - F.col("first")) % stride == 0)
             .groupBy("dim", "first", "last").agg(F.collect_list("longest").alias("marks")))
    near = F.size(F.filter("marks", lambda longest: longest * F.col("length") * _SLACK >= F.col("floor")))
    reach = (queries.join(marks, "dim").withColumn("until", F.least("last", F.col("first") + near * stride - 1)).where("until > first")
             .withColumn("level", F.floor(F.log2(F.col("until") - F.col("first"))).cast("int")))
    return reach.select("dim", F.explode(F.sequence(F.col("first") + 1, F.col("until"))).alias("lane"), "level", "vec_id", "length", "whole", "floor")


def _blocks(sent: DataFrame) -> DataFrame:
    """Divide the queries of each level into blocks of about ``QUERY_ROWS``."""
    sizes = sent.groupBy("dim", "lane", "level").agg(F.count("*").alias("n")).groupBy("dim", "level").agg(
        F.ceil(F.max("n") / QUERY_ROWS).alias("blocks"))
    return sent.join(sizes, ["dim", "level"]).withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks")).drop("blocks")


def _met(sent: DataFrame, placed: DataFrame, k: int, rotation: Broadcast) -> DataFrame:
    """The best candidates of each range for the queries sent there."""
    keys = ["dim", "lane", "level", "block"]
    wanted = sent.select(*keys).distinct()
    others = placed.join(wanted, ["dim", "lane"]).select(*keys, F.lit(1).alias("role"), "vec_id", "length", "whole", F.lit(None).cast("double").alias("floor"))
    both = sent.select(*keys, F.lit(0).alias("role"), "vec_id", "length", "whole", "floor").union(others)
    return both.repartition(*keys).sortWithinPartitions(*keys, "role", F.desc("length"), "vec_id").mapInArrow(
        lambda b: _searched(b, keys, k, rotation.value), "query_id long, vec_id long, score long")


def _measured(batches: Iterable[pa.RecordBatch], scale: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, matrix in dense(batch.column("embedding")):
            whole = np.floor(scale * matrix)
            peak = np.maximum(np.abs(whole).max(1), 1.0)
            length = peak * np.sqrt(((whole / peak[:, None]) ** 2).sum(1))
            take = pa.array(rows)
            values = pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * matrix.shape[1]), pa.array(whole.ravel()))
            yield pa.RecordBatch.from_arrays([
                pa.array(np.full(len(rows), matrix.shape[1], np.int32)), batch.column("vec_id").take(take), batch.column("asks").take(take),
                pa.array(length), values], names=["dim", "vec_id", "asks", "length", "whole"])


def _searched(batches: Iterable[pa.RecordBatch], keys: list[str], k: int, turns: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    for group in key_groups(batches, keys):
        table = pa.Table.from_batches(group).combine_chunks()
        ids, asks = table.column("vec_id").to_numpy(), table.column("role").to_numpy() == 0
        dim = int(table.column("dim")[0].as_py())
        whole = table.column("whole").chunk(0).flatten().to_numpy().reshape(len(ids), dim)
        if asks.any() and not asks.all():
            q, v, s = best_products(ids[asks], whole[asks], ids[~asks], whole[~asks], k, turns.get(dim, np.eye(dim)),
                                    floor=table.column("floor").to_numpy()[asks])
            yield pa.RecordBatch.from_arrays([pa.array(q), pa.array(v), pa.array(s)], names=["query_id", "vec_id", "score"])


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-numbered rows."""
    most = np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1]
    if most < _EXACT:
        return (a @ b.T).astype(np.int64)
    whole = lambda x: np.array([[int(v) for v in row] for row in x], dtype=object).reshape(x.shape)
    return np.clip(whole(a) @ whole(b).T, -(2 ** 63), 2 ** 63 - 1).astype(np.int64)


def best_products(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int,
                  rotation: np.ndarray, step: int = 512, floor: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query, vector, score) of the k best of each query; ``vectors`` come by descending length.

    Scores below a query's ``floor`` are of no use and may be left out.
    """
    head = max(1, queries.shape[1] // 4)
    turned, length = queries @ rotation, np.sqrt((queries ** 2).sum(1)) * _SLACK
    rest = np.sqrt((turned[:, head:] ** 2).sum(1)) * _SLACK
    floor = np.full(len(queries), -np.inf) if floor is None else floor.copy()
    q = v = s = np.zeros(0, np.int64)
    for a in range(0, len(ids), step):
        block, names = vectors[a: a + step], ids[a: a + step]
        longest = np.sqrt((block[0] ** 2).sum()) * _SLACK
        open_ = np.flatnonzero(length * longest >= floor)
        if not len(open_):
            break
        spun = block @ rotation
        tail = np.sqrt((spun[:, head:] ** 2).sum(1))
        bound = turned[open_, :head] @ spun[:, :head].T + rest[open_][:, None] * tail
        bound += 1e-9 * length[open_][:, None] * longest
        hope = (bound >= floor[open_][:, None]) & (query_ids[open_][:, None] != names)
        rows, cols = np.flatnonzero(hope.any(1)), np.flatnonzero(hope.any(0))
        if not len(rows):
            continue
        score = _products(queries[open_[rows]], block[cols])
        valid = hope[np.ix_(rows, cols)]
        lowest = np.iinfo(np.int64).min
        ranked = np.where(valid, score, lowest)
        cut = np.partition(ranked, -k, axis=1)[:, -k] if ranked.shape[1] > k else np.full(len(rows), lowest)
        i, j = np.nonzero(valid & (score >= cut[:, None]))
        q, v, s = np.r_[q, open_[rows[i]]], np.r_[v, names[cols[j]]], np.r_[s, score[i, j]]
        order = np.lexsort((v, ~s, q))
        q, v, s = q[order], v[order], s[order]
        place = np.arange(len(q)) - np.searchsorted(q, q)
        q, v, s, place = (x[place < k] for x in (q, v, s, place))
        done = place == k - 1
        floor[q[done]] = np.maximum(floor[q[done]], s[done])
    return query_ids[q], v, s
