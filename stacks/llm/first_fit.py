"""Packing pieces of text into sequences by first-fit decreasing, group by group.

Pieces are dealt at random into groups of bounded size, and each group is
packed on its own: longest first, every piece into the first sequence with
room for it.  A tournament tree over the sequences' free room, in which each
node knows the most that is free below it, finds that sequence in as many
steps as the tree has levels.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stacks.llm.groups import key_groups
from stacks.session import materialize

#: Pieces in a group, on average; the last sequences of a group are all that stays partly empty.
GROUP_PIECES = 8_192


def first_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and offset of each piece.

    Equal lengths keep their order.  All lengths are from 1 to ``capacity``.
    """
    if len(lengths) and not 1 <= lengths.min() <= lengths.max() <= capacity:
        raise ValueError(f"pieces must have 1 to {capacity} tokens")
    # At most one sequence ends up no more than half full.
    bins = min(len(lengths), 2 * int(lengths.sum()) // capacity + 1)
    leaves = 1 << max(0, bins - 1).bit_length()
    room = [capacity] * (2 * leaves)
    order = np.argsort(-lengths, kind="stable")
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    for piece, length in zip(order.tolist(), lengths[order].tolist()):
        node = 1
        while node < leaves:
            node *= 2
            if room[node] < length:
                node += 1
        sequence[piece], offset[piece] = node - leaves, capacity - room[node]
        room[node] -= length
        while node > 1:
            node //= 2
            most = max(room[2 * node], room[2 * node + 1])
            if room[node] == most:
                break
            room[node] = most
    return sequence, offset


def pack_in_groups(pieces: DataFrame, capacity: int = 1024, seed: int = 7, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` so that sequences hold at most ``capacity`` tokens.

    ``pieces`` needs an integer ``length`` from 1 to ``capacity``; all its
    columns are kept, but for ones named like those added, which are
    replaced.  Groups are drawn by row, so that repeated rows and pieces of
    one document spread evenly.  An empty table gives an empty one.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset", "_group"))
    groups = max(1, -(-pieces.count() // group_pieces))
    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64(F.monotonically_increasing_id(), F.lit(seed)), F.lit(groups)))
    dealt = dealt.repartition("_group").sortWithinPartitions("_group")
    kept = pieces.columns

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for parts in key_groups(batches, ["_group"]):
            lengths = np.concatenate([part.column("length").to_numpy() for part in parts]).astype(np.int64)
            sequence, offset = first_fit_decreasing(lengths, capacity)
            sequence += int(parts[0].column("_group")[0].as_py()) << 32
            at = 0
            for part in parts:
                own = slice(at, at + part.num_rows)
                at += part.num_rows
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), pa.array(sequence[own]), pa.array(offset[own])],
                                                 names=[*kept, "sequence_id", "offset"])

    added = [T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())]
    return dealt.mapInArrow(place, T.StructType([*pieces.schema.fields, *added]))
