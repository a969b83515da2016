"""Shards and mixes: where documents go, and how often."""

import random
import re
import zlib
from collections import Counter, defaultdict

import pytest

from stacks.llm import mixing, sharding

SCHEMA = "doc_id long, text string, lang string, source string, size string"


def documents(spark, n=6000, seed=1):
    rng = random.Random(seed)
    rows = [(i, " ".join("ab é".split(" ")[j % 2] for j in range(rng.randint(0, 60))), "en", None if i % 11 == 0 else "hot" if i % 3 else f"s{i % 5}", "x") for i in range(n)]
    rows += [(9000, None, None, "empty", None), (9001, "", None, "empty", None), (1, rows[1][1], "en", rows[1][3], "x")]
    return rows, spark.createDataFrame(rows, SCHEMA)


def test_shards_are_even_and_slots_gapless(spark):
    rows, docs = documents(spark)
    got = sharding.shard_documents(docs, 8).collect()
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in got) == Counter(
        (i, len((t or "").encode()) + 1, None if t is None else zlib.crc32(t.encode())) for i, t, *_ in rows)
    slots, load = defaultdict(list), Counter()
    for r in got:
        slots[r.shard].append(r.slot)
        load[r.shard] += r.size
    assert set(slots) == set(range(8)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    share = sum(load.values()) / 8
    assert max(load.values()) <= 1.01 * share and min(load.values()) >= 0.98 * share
    assert sharding.shard_documents(docs.limit(0)).count() == 0


def test_one_more_shard_moves_few_points():
    rng = random.Random(2)
    loads = [rng.randint(50, 150) for _ in range(sharding.POINTS)]
    old, new = (sharding.ring_owners(loads, n, 0.001) for n in (16, 17))
    moved = sum(a != b for a, b in zip(old, new)) / len(loads)
    assert moved < 0.3  # placing anew by remainder would move 94 %


def expected_targets(sizes):
    """Share 1.5 times all words by 3, 1, 2 in turn; give what goes over twice a source's words to the rest."""
    order = sorted((s for s in sizes if s is not None)) + ([None] if None in sizes else [])
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    left, full, total = set(order), {}, 1.5 * sum(sizes.values())
    while True:
        rest = total - sum(full.values())
        targets = {s: rest * weight[s] / sum(weight[o] for o in left) for s in left}
        over = {s for s in left if targets[s] > 2 * sizes[s] or not sizes[s]}
        if not over:
            return full | targets
        full |= {s: 2.0 * sizes[s] for s in over}
        left -= over


def test_mix_meets_its_targets(spark):
    rows, docs = documents(spark)
    got = mixing.with_copies(docs).collect()
    words = [(r[3], len(re.findall(r"[^\x20\x09-\x0D]+", r[1] or ""))) for r in rows]
    sizes = Counter()
    for source, n in words:
        sizes[source] += n
    assert Counter((r.source, r["size"]) for r in got) == Counter(words)
    targets, taken = expected_targets(sizes), Counter()
    for r in got:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(targets[r.source])
        assert 0 <= r.copies <= 2
        taken[r.source] += r.copies * r["size"]
    for source, target in targets.items():
        assert taken[source] == pytest.approx(target, rel=0.1, abs=1)
    mixed = mixing.mix_sources(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies for r in got)
    again = {(r.doc_id, r.copies) for r in mixing.with_copies(docs.repartition(3)).collect()}
    assert again == {(r.doc_id, r.copies) for r in got}
    assert mixing.mix_sources(docs.limit(0)).count() == 0
