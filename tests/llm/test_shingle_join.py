import random

import numpy as np
import pyarrow as pa
import pytest

from stacks.llm import components, shingle_join, words
from . import brute


def rows_with_copies(seed=3):
    """Made-up texts: unrelated ones, exact and near copies, shared passages and odd cases."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}é" if i % 7 == 0 else f"W{i}" for i in range(400)]
    passage = rng.choices(vocabulary, k=60)
    texts = [rng.choices(vocabulary, k=rng.randint(1, 150)) for _ in range(60)]
    texts += [t[:k] + passage + t[k:] for t in texts[:30] for k in [len(t) // 2]]
    for t in texts[:25]:
        for edits in (0, 1, 2, 4):
            near = list(t)
            for _ in range(edits):
                near[rng.randrange(len(near))] = rng.choice(vocabulary)
            texts.append(near)
    rows = [(i * 3, " ".join(t)) for i, t in enumerate(texts)]
    rows += [(2000, None), (2001, ""), (2002, " \t\n"), (2003, "one two"), (2004, "ONE  two"), (2005, "one two three four five"), (2006, "x" * 70_000)]
    return rows


def test_groups_equal_brute_force(spark):
    rows = rows_with_copies()
    docs = spark.createDataFrame([(i, t, "extra") for i, t in rows], "doc_id long, text string, mark string").repartition(5)
    got = {r[0]: (r[1], r[2]) for r in shingle_join.near_duplicates(docs).collect()}
    assert got == brute.near_duplicates(rows)


def test_split_cells_and_common_shingles_change_nothing(spark, monkeypatch):
    rows = rows_with_copies(4)
    monkeypatch.setattr(shingle_join, "CELL_SHINGLES", 900)
    monkeypatch.setattr(shingle_join, "COMMON_TEXTS", 5)
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(2)
    got = {r[0]: (r[1], r[2]) for r in shingle_join.near_duplicates(docs).collect()}
    assert got == brute.near_duplicates(rows)


def test_long_texts_of_shared_passages(spark, monkeypatch):
    # Made-up texts: each strings together passages that others hold too; some are near copies at the threshold.
    rng = random.Random(8)
    passages = [[f"p{i}w{rng.randrange(5000)}" for _ in range(60)] for i in range(40)]
    texts = [[w for p in rng.sample(passages, rng.randint(4, 12)) for w in p] for _ in range(60)]
    for t in texts[:40]:
        near = list(t)
        for at in rng.sample(range(len(t)), len(t) * rng.choice([1, 2, 3, 4]) // 100):
            near[at] = f"n{rng.randrange(10**6)}"
        texts.append(near)
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)]
    monkeypatch.setattr(shingle_join, "COMMON_TEXTS", 12)
    got = {r[0]: (r[1], r[2]) for r in shingle_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    want = brute.near_duplicates(rows)
    assert got == want and 10 < sum(doc != component for doc, (_, component) in want.items()) < 60


def test_repeated_rows_missing_ids_and_empty_table(spark):
    text = "a b c d e f g"
    docs = spark.createDataFrame([(5, text), (5, text), (None, text), (None, "only here and nowhere else now")], "doc_id long, text string")
    got = sorted(map(tuple, shingle_join.near_duplicates(docs).collect()), key=str)
    assert got == sorted([(5, 3, 5), (5, 3, 5), (None, 3, 5), (None, 2, None)], key=str)
    assert shingle_join.near_duplicates(docs.limit(0)).count() == 0


def test_threshold_is_exact(spark):
    # 16 words give 12 shingles; cutting words off the end leaves 9 or 8 of them: 75 % and less.
    base = [f"t{i}" for i in range(16)]
    rows = [(1, " ".join(base)), (2, " ".join(base[:13])), (3, " ".join(f"u{i}" for i in range(16))), (4, " ".join(f"u{i}" for i in range(12)))]
    got = {r[0]: r[2] for r in shingle_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: 1, 2: 1, 3: 3, 4: 4}


@pytest.mark.parametrize("slice_bytes", [7, 64, 1 << 21])
def test_words_hash_alike_in_every_slice(monkeypatch, slice_bytes):
    texts = ["Ab cd", None, "", "ab", "  cd ab  ", "абв ab cd"]
    monkeypatch.setattr(words, "SLICE_BYTES", slice_bytes)
    found = []
    for _, data, bounds in words.text_slices(pa.array(texts)):
        hashes, first = words.hash_words(data, bounds, words.SPACED)
        found += [hashes[a:b].tolist() for a, b in zip(first[:-1], first[1:])]
    ab, cd = (int(words.hash_phrase(w, words.SPACED)[0]) for w in ("ab", "cd"))
    assert found[:5] == [[ab, cd], [], [], [ab], [cd, ab]]
    assert len(found[5]) == 2 and len({*found[5], ab, cd}) == 4


def test_components_of_long_chains_and_stars(spark):
    rng = np.random.default_rng(1)
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(999, i) for i in range(200, 240)]
    loose = [(int(a), int(b)) for a, b in rng.integers(300, 500, (90, 2))]
    pairs = chain + star + loose + [(7, 7)]
    got = {r[0]: r[1] for r in components.connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    want = brute.components({n for p in pairs for n in p}, pairs)
    assert {n: got.get(n, n) for n in want} == want
