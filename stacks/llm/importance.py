"""Importance resampling: the documents that look most like a target distribution.

Texts are bags of hashed word n-grams.  A bucket's gain says how much more
common it is in the target than in the corpus; a document weighs the sum of
its gains, and noise of a fixed seed turns weights into a sample without
replacement.

N-grams are interned block by block in an open-addressed table, so that each
different one is hashed to its bucket once.  Words, pairs and triples are keys
of the same table type: a longer n-gram is the slot of its head and that of
its last word, which are equal exactly when its bytes are.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stacks.llm.words import ALPHANUMERIC, lower, text_slices, word_places
from stacks.plans.ranking import consecutive_ids
from stacks.session import materialize

LONGEST = 3
#: Words interned at once.
BLOCK = 1 << 16

_P1, _P2, _P3, _P4, _P5 = (np.uint64(p) for p in (
    0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5))
#: Keeps the first n of eight bytes.
_KEEP = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)
#: A key of up to this many bytes is held as it is.
_HELD = 24
_OTHER = np.uint64((1 << 64) - 1)


def _turned(x: np.ndarray, bits: int) -> np.ndarray:
    return (x << np.uint64(bits)) | (x >> np.uint64(64 - bits))


def xxhash64(keys: np.ndarray) -> np.ndarray:
    """The 64-bit xxHash of each row of ``keys``, one to three 8-byte numbers."""
    h = np.full(len(keys), _P5 + np.uint64(8 * keys.shape[1]), dtype=np.uint64)
    for lane in keys.T:
        h = _turned(h ^ (_turned(lane * _P2, 31) * _P1), 27) * _P1 + _P4
    h = (h ^ (h >> np.uint64(33))) * _P2
    h = (h ^ (h >> np.uint64(29))) * _P3
    return h ^ (h >> np.uint64(32))


def intern(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number the different rows of ``keys``.

    Returns the number of each row, and for each number a row that has it.  The
    table is open-addressed: a key whose slot holds another goes on to the
    next, and keys with equal hashes are told apart by their bytes.
    """
    size = 1 << max(4, int(2 * len(keys)).bit_length())
    hashes = xxhash64(keys)
    at = (hashes & np.uint64(size - 1)).astype(np.int64)
    holder = np.full(size, -1, dtype=np.int64)
    looking = np.arange(len(keys))
    while len(looking):
        slots = at[looking]
        free = holder[slots] < 0
        holder[slots[free]] = looking[free]
        held = holder[slots]
        other = (hashes[held] != hashes[looking]) | (keys[held] != keys[looking]).any(axis=1)
        looking = looking[other]
        at[looking] = (at[looking] + 1) & (size - 1)
    used = np.flatnonzero(holder >= 0)
    number = np.empty(size, dtype=np.int64)
    number[used] = np.arange(len(used))
    return number[at], holder[used]


def _zero_byte_tables() -> np.ndarray:
    """What 1, 2, 4... zero bytes make of a CRC-32, by each of its four bytes."""
    step = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        step = (step >> np.uint32(1)) ^ np.where(step & np.uint32(1), np.uint32(0xEDB88320), np.uint32(0))
    one = np.stack([step, *(np.arange(256, dtype=np.uint32) << np.uint32(8 * j) for j in range(3))])
    tables = [one]
    for _ in range(31):
        tables.append(_through(tables[-1], tables[-1]))
    return np.stack(tables)


def _through(table: np.ndarray, crc: np.ndarray) -> np.ndarray:
    return table[0][crc & 255] ^ table[1][crc >> 8 & 255] ^ table[2][crc >> 16 & 255] ^ table[3][crc >> 24]


_ZEROS = _zero_byte_tables()


def joined_crc(head: np.ndarray, tail: np.ndarray, length: np.ndarray) -> np.ndarray:
    """CRC-32 of texts put together, from those of their parts and the length of the second."""
    moved = head.copy()
    for bit in range(int(length.max(initial=0)).bit_length()):
        some = np.flatnonzero(length >> bit & 1)
        moved[some] = _through(_ZEROS[bit], moved[some])
    return moved ^ tail


def _word_keys(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Words as three 8-byte numbers; longer ones by their place among the different long ones."""
    whole = np.r_[data, np.zeros(_HELD + 8, np.uint8)]
    eight = np.ndarray(len(whole) - 7, dtype="<u8", buffer=whole, strides=(1,))
    length = ends - starts
    keys = np.stack([eight[starts + k] & _KEEP[np.clip(length - k, 0, 8)] for k in range(0, _HELD, 8)], axis=1)
    seen: dict[bytes, int] = {}
    for i in np.flatnonzero(length > _HELD).tolist():
        keys[i] = seen.setdefault(data[starts[i]: ends[i]].tobytes(), len(seen)), _OTHER, _OTHER
    return keys


def _features(column: pa.Array, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(row of each n-gram, its number, bucket by number) for blocks of words and each length of n-gram."""
    for row, data, bounds in text_slices(column):
        data = lower(data)
        starts, ends, firsts = word_places(data, bounds, ALPHANUMERIC)
        rows = np.repeat(np.arange(row, row + len(bounds) - 1), np.diff(firsts))
        for at in range(0, len(starts), BLOCK):
            part = slice(at, at + BLOCK + LONGEST - 1)
            yield from _block(data, starts[part], ends[part], rows[part], buckets)


def _block(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, rows: np.ndarray, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    origin = starts[0]
    word, first = intern(_word_keys(data[origin: ends[-1]], starts - origin, ends - origin))
    text = data[origin: ends[-1]].tobytes()
    crc = np.array([zlib.crc32(text[a:b]) for a, b in zip((starts[first] - origin).tolist(), (ends[first] - origin).tolist())], dtype=np.uint32)
    length = ends[first] - starts[first]
    spaced = joined_crc(np.full(len(crc), zlib.crc32(b" "), dtype=np.uint32), crc, length)
    heads, places = word, np.arange(min(len(starts), BLOCK))
    yield rows[places], heads[places], crc % buckets
    for n in range(2, LONGEST + 1):
        places = np.arange(len(starts) - n + 1)
        places = places[rows[places] == rows[places + n - 1]]
        last = word[places + n - 1]
        number, first = intern((heads[places].astype(np.uint64) << np.uint64(32) | last.astype(np.uint64))[:, None])
        crc = joined_crc(crc[heads[places][first]], spaced[last[first]], length[last[first]] + 1)
        own = places < BLOCK
        yield rows[places[own]], number[own], crc % buckets
        heads = np.zeros(len(starts), dtype=np.int64)
        heads[places] = number


def bucket_counts(texts: DataFrame, buckets: int = 10_000) -> np.ndarray:
    """How many n-grams of all texts fall into each bucket."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for _, number, bucket in _features(batch.column("text"), buckets):
                totals += np.bincount(bucket, np.bincount(number, minlength=len(bucket)), buckets).astype(np.int64)
        some = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(totals[some])], names=["bucket", "n"])

    found = texts.select(F.col("text").cast("string").alias("text")).mapInArrow(count, "bucket long, n long")
    counts = np.zeros(buckets, dtype=np.int64)
    for bucket, n in found.groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the logarithm of how much likelier each bucket is in the target, rounded down."""
    buckets, all_corpus, all_target = len(corpus), int(corpus.sum()), int(target.sum())
    odds = (((t + 1) * (all_corpus + buckets)) / ((s + 1) * (all_target + buckets)) for s, t in zip(corpus.tolist(), target.tolist()))
    return np.array([math.floor(1000 * math.log(x)) for x in odds], dtype=np.int64)


def weigh(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """Return (doc_id, n_words, n_features, weight) for each row of ``docs``."""
    sent = docs.sparkSession.sparkContext.broadcast(gains)

    def gather(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, words, weight = (np.zeros(batch.num_rows, dtype=np.int64) for _ in range(3))
            for i, (rows, number, bucket) in enumerate(_features(batch.column("text"), len(sent.value))):
                found = np.bincount(rows, minlength=batch.num_rows)
                counts += found
                words += found if i % LONGEST == 0 else 0
                weight += np.bincount(rows, sent.value[bucket][number], batch.num_rows).astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(words), pa.array(counts), pa.array(weight)],
                                             names=["doc_id", "n_words", "n_features", "weight"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        gather, f"doc_id {kind}, n_words long, n_features long, weight long")


def importance_sample(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42, buckets: int = 10_000) -> DataFrame:
    """Return (doc_id, n_words, n_features, weight, score, rank) for each row of ``docs``.

    ``percent`` of the documents with at least ``least_words`` words are drawn,
    those with the highest scores; they are ranked from 1, ties by doc_id, and
    the others have no rank.  A null or empty text has no features and weighs
    0.  Both tables need a column ``text``; other columns are ignored.  Equal
    ids draw equal noise, so reruns agree; a null id counts as an empty one.
    An empty target makes rare n-grams count.
    """
    gains = bucket_gains(bucket_counts(docs, buckets), bucket_counts(target, buckets))
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    draw = (F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("long") + F.lit(0.5)) / F.lit(float(1 << 32))
    noise = F.floor(F.lit(-1000.0) * F.log(-F.log(draw)))
    scored = materialize(weigh(docs, gains).withColumn("score", F.col("weight") + noise))
    able = scored.where(F.col("n_words") >= least_words)
    drawn = percent * able.count() // 100
    ranked = consecutive_ids(able, [F.desc("score"), F.col("doc_id")], 0, "rank")
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    return ranked.unionByName(scored.where(F.col("n_words") < least_words).withColumn("rank", F.lit(None).cast("long")))


def resample(docs: DataFrame, target: DataFrame, **how) -> DataFrame:
    """The drawn documents with all their columns."""
    drawn = importance_sample(docs, target, **how).where("rank is not null").select("doc_id").distinct()
    return docs.join(drawn, "doc_id", "left_semi").select(docs.columns)
