"""Document shards from a consistent-hash ring with bounded loads.

Documents hash to fixed points of a ring, on which every shard has many
virtual nodes.  A point belongs to the next node clockwise; if that node's
shard is full, its documents continue clockwise to the next one with room.
So shards end near equal, and most documents stay where they were when the
number of shards changes.  Only the loads of the ring's points, whose number
is fixed, are brought to the driver.
"""

from __future__ import annotations

import bisect
import zlib

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Points of the ring, and virtual nodes of each shard.
POINTS, NODES = 16_384, 128


def shard_documents(docs: DataFrame, shards: int = 16, tolerance: float = 0.001) -> DataFrame:
    """Return (doc_id, size, text_crc32, law, shard, slot, grown_shard) for every row.

    ``size`` is the text's UTF-8 bytes plus one; a null text has no bytes and
    a null checksum.  The law is ``bytes``: no shard holds more than its
    equal share of bytes and ``tolerance`` of it, as far as the largest point
    allows.  ``slot`` counts the rows of a shard from 0 without gaps, and
    ``grown_shard`` is null, as loads decide as well as ids.  Repeated rows
    are placed one by one; an empty table gives an empty one; other columns
    are ignored.
    """
    text = F.col("text").cast("string")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"))
    rows = rows.withColumn("point", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(POINTS)).cast("int"))
    loads = rows.groupBy("point").agg(F.sum("size").alias("load"), F.count("*").alias("n"))
    measured = [0] * POINTS
    for point, load in loads.select("point", "load").collect():
        measured[point] = load
    owners = F.split(F.lit(",".join(map(str, ring_owners(measured, shards, tolerance)))), ",")
    ring = docs.sparkSession.range(1).select(F.posexplode(owners).alias("point", "shard")).withColumn("shard", F.col("shard").cast("int"))
    before = Window.partitionBy("shard").orderBy("point").rowsBetween(Window.unboundedPreceding, -1)
    starts = ring.join(loads, "point").select("point", "shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    inside = Window.partitionBy("point").orderBy("doc_id", "text_crc32", "size")
    placed = rows.withColumn("turn", F.row_number().over(inside) - 1).join(F.broadcast(starts), "point")
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         (F.col("first") + F.col("turn")).cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def ring_owners(loads: list[int], shards: int, tolerance: float) -> list[int]:
    """The shard of each ring point; heavy points choose first, light ones fill the gaps."""
    nodes = sorted((zlib.crc32(f"{shard}/{node}".encode()) % len(loads), shard) for shard in range(shards) for node in range(NODES))
    clockwise: list[list[int]] = []
    following: list[int] = []
    for _, shard in reversed(nodes + nodes):
        following = [shard, *(s for s in following if s != shard)]
        clockwise.append(following)
    clockwise = clockwise[::-1]
    places = [place for place, _ in nodes]
    room = [sum(loads) / shards * (1 + tolerance)] * shards
    owners = [0] * len(loads)
    for point in sorted(range(len(loads)), key=lambda p: (-loads[p], p)):
        order = clockwise[bisect.bisect_left(places, point)]
        owner = next((s for s in order if room[s] >= loads[point]), None)
        owners[point] = owner if owner is not None else max(order, key=lambda s: room[s])
        room[owners[point]] -= loads[point]
    return owners
