"""Packing tokenized documents into sequences of a fixed length.

How many pieces there are of each length is all the plan needs, so it is made
from one small table of counts: sets of pieces that no other choice can beat
are fixed first (Martello and Toth's dominance), then the rest is packed best
fit, longest first.  Pieces are matched to their places by rank.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from stacks.session import materialize

#: The vocabulary's way to split text before merging bytes, and the characters
#: on which every version of Unicode agrees about letters, numbers and spaces.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SETTLED = re.compile("[\u0000-ԯ -⁯ぁ-ゖ一-龥가-힣]*")
#: The faster library gives up on white space longer than this.
SPACES = re.compile(r"(?<!\s)\s{10000}")
#: The visible characters that stand for bytes in the vocabulary.
_SHOWN = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
BYTES = {b: b if b in _SHOWN else 256 + b - sum(s < b for s in _SHOWN) for b in range(256)}


class ByteTokenizer:
    """Token ids of whole texts as little-endian 32-bit numbers, equal to the tokenizer's own.

    A faster library merges the bytes by the same vocabulary.  Texts with
    special tokens, with very long white space, or with characters that
    versions of Unicode class differently, go to the tokenizer itself.
    """

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        shown = {chr(c): b for b, c in BYTES.items()}
        ranks = {bytes(shown[c] for c in word): i for word, i in self.tokenizer.get_vocab(with_added_tokens=False).items() if word not in self.special}
        self.merge = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def ids(self, text: str) -> bytes:
        plain = SETTLED.fullmatch(text) and not SPACES.search(text) and not any(s in text for s in self.special)
        return array("I", self.merge(text) if plain else self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Return (doc_id, piece, start, length, doc_tokens, ids) with the token ids as little-endian 32-bit numbers.

    ``end_id`` closes each document, so a null or empty text is one token.  A
    document longer than ``capacity`` is cut into full pieces, of which the
    first may be shorter.  Repeated rows give repeated pieces.  Other columns
    are ignored.  The columns ``_task`` and ``_turn`` number the pieces of each
    length for ``pack``, which saves it a second worker beside each tokenizer.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, end = ByteTokenizer(definition.value), np.array([end_id], dtype="<u4").tobytes()
        for batch in batches:
            out: tuple[list, ...] = ([], [], [], [], [], [])
            held = 0
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = tokenizer.ids(text.as_py() or "") + end
                total = len(ids) // 4
                edges = [0, *range(total % capacity or capacity, total + 1, capacity)]
                for piece, (a, b) in enumerate(zip(edges[:-1], edges[1:])):
                    for column, value in zip(out, (doc, piece, a, b - a, total, ids[4 * a: 4 * b])):
                        column.append(value)
                held += len(ids)
                if held > 1 << 21:
                    yield _pieces(out)
                    out, held = ([], [], [], [], [], []), 0
            if out[0]:
                yield _pieces(out)

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    schema = "doc_id long, piece int, start long, length long, doc_tokens long, ids binary, _task long, _turn long"
    return texts.mapInArrow(lambda batches: _numbered(cut(batches)), schema)


def _pieces(out: tuple[list, ...]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(out, kinds)], names=["doc_id", "piece", "start", "length", "doc_tokens", "ids"])


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` so that sequences hold at most ``capacity`` tokens.

    ``pieces`` needs an integer ``length`` from 1 to ``capacity``; all its
    columns are kept, but for ones named like those added, which are
    replaced.  Pieces of equal length are interchangeable.  An empty table
    gives an empty one.
    """
    pieces = pieces.drop("sequence_id", "offset")
    if not {"_task", "_turn"} <= set(pieces.columns):
        pieces = pieces.drop("_task", "_turn")
        added = [T.StructField("_task", T.LongType()), T.StructField("_turn", T.LongType())]
        pieces = pieces.mapInArrow(_numbered, T.StructType([*pieces.schema.fields, *added]))
    numbered = materialize(pieces)
    pieces = pieces.drop("_task", "_turn")
    counts = numbered.groupBy("length", "_task").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1))
    firsts = counts.select("length", "_task", F.coalesce(before, F.lit(0)).alias("_before"))
    totals = {r[0]: r[1] for r in numbered.groupBy("length").count().collect()}
    slots = pieces.sparkSession.sparkContext.broadcast(_slots(plan(totals, capacity)))
    ranked = numbered.join(firsts, ["length", "_task"]).withColumn("_rank", F.col("_before") + F.col("_turn"))
    ranked = ranked.select(*pieces.columns, "_rank")
    placed = T.StructType([*pieces.schema.fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])
    return ranked.mapInArrow(lambda b: _placed(b, slots.value), placed)


def _numbered(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the pieces of each length within the task."""
    task, seen = TaskContext.get().partitionId(), np.zeros(1, np.int64)
    for batch in batches:
        length = batch.column("length").to_numpy().astype(np.int64)
        if not len(length):
            continue
        if length.max() >= len(seen):
            seen = np.r_[seen, np.zeros(length.max() + 1 - len(seen), np.int64)]
        order = np.argsort(length, kind="stable")
        ranked = length[order]
        turn = np.empty(len(length), np.int64)
        turn[order] = np.arange(len(length)) - np.searchsorted(ranked, ranked) + seen[ranked]
        seen += np.bincount(length, minlength=len(seen))
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.full(len(length), task)), pa.array(turn)],
                                         names=[*batch.schema.names, "_task", "_turn"])


def _placed(batches: Iterable[pa.RecordBatch], slots: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        length, rank = (batch.column(c).to_numpy().astype(np.int64) for c in ("length", "_rank"))
        sequence, offset = np.empty(len(rank), np.int64), np.empty(len(rank), np.int64)
        for size in np.unique(length).tolist():
            mine, table = length == size, slots[size]
            at = np.searchsorted(table[:, 0], rank[mine], side="right") - 1
            sequence[mine] = table[at, 1] + rank[mine] - table[at, 0]
            offset[mine] = table[at, 2]
        columns = [c for c, name in zip(batch.columns, batch.schema.names) if name != "_rank"]
        yield pa.RecordBatch.from_arrays([*columns, pa.array(sequence), pa.array(offset)],
                                         names=[n for n in batch.schema.names if n != "_rank"] + ["sequence_id", "offset"])


def _slots(patterns: list[tuple[tuple[int, ...], int]]) -> dict[int, np.ndarray]:
    """By length: (first rank, first sequence, offset) of each run of equal places."""
    table: dict[int, list[tuple[int, int, int]]] = {}
    used: dict[int, int] = {}
    sequence = 0
    for lengths, times in patterns:
        offset = 0
        for size in lengths:
            table.setdefault(size, []).append((used.get(size, 0), sequence, offset))
            used[size] = used.get(size, 0) + times
            offset += size
        sequence += times
    return {size: np.array(rows, dtype=np.int64) for size, rows in table.items()}


def plan(counts: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Which lengths share a sequence, as (lengths, how many such sequences).

    Work and result depend on the number of different lengths only.
    """
    left = np.zeros(capacity + 1, dtype=np.int64)
    for size, n in counts.items():
        if not 1 <= size <= capacity:
            raise ValueError(f"a piece of {size} tokens does not fit sequences of {capacity}")
        left[size] = n
    fixed = _dominant(left, capacity)
    return fixed + _best_fit(left, capacity)


def _dominant(left: np.ndarray, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Fix, and take out of ``left``, sets that some best packing is sure to hold.

    A piece goes with the longest one that fits beside it if they fill the
    sequence, or if no two others fit there together; alone if none fits.
    """
    fixed = []

    def take(*sizes: int) -> None:
        times = int(left[sizes[0]] // 2 if sizes[0] == sizes[-1] and len(sizes) > 1 else min(left[s] for s in sizes))
        if times:
            fixed.append((sizes, times))
            for s in sizes:
                left[s] -= times

    take(capacity)
    for size in range(capacity - 1, (capacity - 1) // 2, -1):
        take(size, capacity - size)
    for size in range(capacity - 1, 0, -1):
        while left[size]:
            left[size] -= 1
            fits = np.flatnonzero(left[: capacity - size + 1])
            left[size] += 1
            if not len(fits):
                take(size)
                continue
            small = int(fits[0])
            second = small if left[small] - (small == size) > 1 else int(fits[1]) if len(fits) > 1 else capacity
            if small + second <= capacity - size:
                break
            before = left[size]
            take(size, int(fits[-1]))
            if left[size] == before:
                break
    return fixed


def _best_fit(left: np.ndarray, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Longest first, each piece into the fullest sequence that has room for it."""
    room: dict[int, list[tuple[tuple[int, ...], int]]] = {}
    has = np.zeros(capacity + 1, dtype=bool)

    def keep(sizes: tuple[int, ...], times: int) -> None:
        free = capacity - sum(sizes)
        room.setdefault(free, []).append((sizes, times))
        has[free] = True

    for size in range(capacity, 0, -1):
        n = int(left[size])
        while n:
            at = int(has[size:].argmax()) + size
            if has[at]:
                sizes, times = room[at].pop()
                has[at] = bool(room[at])
                fill = min(at // size, n)
                used = min(times, n // fill)
                if times > used:
                    keep(sizes, times - used)
                keep(sizes + (size,) * fill, used)
            else:
                fill = min(capacity // size, n)
                used = n // fill
                keep((size,) * fill, used)
            n -= used * fill
    return [row for rows in room.values() for row in rows]
