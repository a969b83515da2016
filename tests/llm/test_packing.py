import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from stacks.llm import packing

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ODD = ["", "  ", "a<|endoftext|>b", "don't  STOP\n\n\tnow ", "日本語とkana 12３", "ᲀᲀ ꟊ\U00010940x", "é é 1½²", "👍🏽 ok", "x" * 9000, "a" + "\n" * 2_000_000 + "b", "\x1c \x1f\x85a"]


def test_ids_equal_the_tokenizers(spark):
    tokenizer = Tokenizer.from_file(FILE)
    rng = random.Random(1)
    texts = ODD + ["".join(rng.choices("ab C'd\n.,1é ß", k=rng.randint(0, 4000))) for _ in range(40)]
    docs = spark.createDataFrame([*enumerate(texts), (999, None)], "doc_id long, text string")
    parts = defaultdict(list)
    for r in packing.token_pieces(docs, FILE, 256).orderBy("doc_id", "piece").collect():
        assert r.length == len(r.ids) // 4 and r.start == sum(map(len, parts[r.doc_id]))
        parts[r.doc_id].append(np.frombuffer(r.ids, "<u4").tolist())
    for i, text in [*enumerate(texts), (999, "")]:
        assert sum(parts[i], []) == tokenizer.encode(text, add_special_tokens=False).ids + [0], text[:40]
        assert all(len(p) == 256 for p in parts[i][1:]) and 1 <= len(parts[i][0]) <= 256


def test_sequences_have_no_gaps_and_keep_columns(spark):
    rng = random.Random(2)
    rows = [(i, rng.choice([1, 5, 30, 64, 100]) if i % 3 else rng.randint(1, 100), "same") for i in range(3000)]
    packed = packing.pack(spark.createDataFrame(rows, "piece long, length long, offset string").repartition(7), 100)
    assert packed.columns == ["piece", "length", "sequence_id", "offset"]
    places = defaultdict(list)
    got = packed.collect()
    assert sorted(r.piece for r in got) == list(range(3000))
    for r in got:
        places[r.sequence_id].append((r.offset, r.length))
    for spans in places.values():
        end = 0
        for offset, length in sorted(spans):
            assert offset == end
            end += length
        assert end <= 100
    assert len(places) <= 1.02 * sum(r[1] for r in rows) / 100
    assert packing.pack(spark.createDataFrame([], "length long"), 100).count() == 0


def fewest(sizes, capacity):
    """The least number of sequences, by trying everything."""
    best = len(sizes)

    def place(i, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if i == len(sizes):
            best = len(rooms)
            return
        for room in {r for r in rooms if r >= sizes[i]}:
            k = rooms.index(room)
            place(i + 1, rooms[:k] + [room - sizes[i]] + rooms[k + 1:])
        place(i + 1, [*rooms, capacity - sizes[i]])

    place(0, [])
    return best


def test_fixed_sets_lose_nothing():
    rng = random.Random(3)
    for _ in range(60):
        sizes = sorted((rng.randint(1, 20) for _ in range(8)), reverse=True)
        left = np.bincount(sizes, minlength=21)
        fixed = packing._dominant(left, 20)
        rest = [s for s in range(20, 0, -1) for _ in range(left[s])]
        assert sum(t for _, t in fixed) + fewest(rest, 20) == fewest(sizes, 20), sizes
        counts = {s: sizes.count(s) for s in set(sizes)}
        plan = packing.plan(counts, 20)
        assert all(sum(lengths) <= 20 for lengths, _ in plan)
        assert sum(times for _, times in plan) <= fewest(sizes, 20) + 1


def test_too_long_pieces_are_refused():
    with pytest.raises(ValueError):
        packing.plan({101: 1}, 100)
