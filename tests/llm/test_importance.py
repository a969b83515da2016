import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import xxhash

from stacks.llm import importance

from .brute import lower


def features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
    return len(words), [" ".join(words[i: i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def sample(docs, target, percent, least_words, buckets):
    """doc_id -> (features, weight, score, rank), one document at a time."""
    place = lambda feature: zlib.crc32(feature.encode()) % buckets
    corpus = Counter(place(f) for _, text in docs for f in features(text)[1])
    wanted = Counter(place(f) for text in target for f in features(text)[1])
    s, t = sum(corpus.values()), sum(wanted.values())
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * (s + buckets) / ((corpus[b] + 1) * (t + buckets))))
    rows = {}
    for doc, text in docs:
        n, found = features(text)
        h = int(hashlib.sha256(f"42:{doc}".encode()).hexdigest()[:8], 16)
        weight = sum(gain(place(f)) for f in found)
        rows[doc] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32))), None]
        if n < least_words:
            docs = [d for d in docs if d[0] != doc]
    drawn = sorted((d[0] for d in docs), key=lambda d: (-rows[d][2], d))[: percent * len(docs) // 100]
    for rank, doc in enumerate(drawn, 1):
        rows[doc][3] = rank
    return {doc: tuple(row) for doc, row in rows.items()}


def test_keys_hash_like_the_library_and_are_told_apart(monkeypatch):
    rng = np.random.default_rng(1)
    keys = rng.integers(0, 2 ** 63, (40, 3)).astype(np.uint64)
    for n in (1, 2, 3):
        assert importance.xxhash64(keys[:, :n]).tolist() == [xxhash.xxh64_intdigest(k[:n].tobytes()) for k in keys]
    repeated = keys[rng.integers(0, 40, 500)]
    for hashes in (importance.xxhash64, lambda k: np.full(len(k), 7, np.uint64)):
        monkeypatch.setattr(importance, "xxhash64", hashes)  # the second makes all keys collide
        number, first = importance.intern(repeated)
        assert (repeated[first][number] == repeated).all() and len(first) == len(np.unique(repeated, axis=0))


def test_checksums_of_joined_texts():
    parts = [(b"a", b""), (b"", b"b"), (b"some ", b"longer text" * 50), (b"\xff\x00", b"\x00" * 1000)]
    found = importance.joined_crc(*(np.array(x) for x in (
        np.array([zlib.crc32(a) for a, _ in parts], np.uint32), np.array([zlib.crc32(b) for _, b in parts], np.uint32), [len(b) for _, b in parts])))
    assert found.tolist() == [zlib.crc32(a + b) for a, b in parts]


def test_sample_equals_the_plain_version(spark, monkeypatch):
    rng = np.random.default_rng(2)
    words = ["Ab", "c3", "ß", "日本", "x" * 30, "y" * 30, "z" * 24, "the", "-", "."]
    docs = [(i, " ".join(rng.choice(words, rng.integers(0, 60)))) for i in range(200)]
    docs += [(200, None), (201, ""), (202, " \n"), (203, "one"), (204, "one two"), (205, "a b c d " * 40_000), (206, "é" * 100_000)]
    target = ["the the ß ß", "The ß c3", None, ""]
    frame = spark.createDataFrame([(i, t, 1.5) for i, t in docs], "doc_id long, text string, score double").repartition(3)
    aim = spark.createDataFrame([(t,) for t in target], "text string")
    got = importance.importance_sample(frame, aim, percent=10, least_words=15, buckets=500)
    want = sample(docs, target, 10, 15, 500)
    assert {r.doc_id: (r.n_features, r.weight, r.score, r["rank"]) for r in got.collect()} == want
    kept = importance.resample(frame, aim, percent=10, least_words=15, buckets=500)
    assert kept.columns == frame.columns and {r.doc_id for r in kept.collect()} == {d for d, r in want.items() if r[3]}


def test_empty_tables_repeats_and_null_ids(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert importance.importance_sample(none, none).count() == 0
    docs = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (None, "a b"), (None, None)], "doc_id long, text string")
    got = importance.importance_sample(docs, none, percent=100, least_words=1).collect()
    assert len(got) == 4 and sorted(r["rank"] for r in got if r["rank"]) == [1, 2, 3]
