import random
from collections import defaultdict

import numpy as np
import pytest

from stacks.llm import first_fit


def plain_first_fit(sizes, capacity):
    rooms, places = [], {}
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        k = next((k for k, room in enumerate(rooms) if room >= sizes[i]), len(rooms))
        if k == len(rooms):
            rooms.append(capacity)
        places[i] = (k, capacity - rooms[k])
        rooms[k] -= sizes[i]
    return [places[i] for i in range(len(sizes))]


def test_tree_finds_the_first_sequence_with_room():
    rng = random.Random(1)
    for n in [0, 1, 2, 3, 50, 400]:
        for high in (100, 30, 3):
            sizes = [rng.randint(1, high) for _ in range(n)]
            found = first_fit.first_fit_decreasing(np.array(sizes, dtype=np.int64), 100)
            assert list(zip(*(x.tolist() for x in found))) == plain_first_fit(sizes, 100)
    with pytest.raises(ValueError):
        first_fit.first_fit_decreasing(np.array([101]), 100)


def test_groups_leave_no_gaps_and_little_padding(spark):
    rng = random.Random(2)
    # A third of the rows are equal, and a column has the name of one that is added.
    rows = [(i, 7, "same") if i % 3 == 0 else (i, rng.randint(1, 100), None) for i in range(6000)]
    packed = first_fit.pack_in_groups(spark.createDataFrame(rows, "piece long, length int, offset string").repartition(5), 100, group_pieces=1000)
    assert packed.columns == ["piece", "length", "sequence_id", "offset"]
    got, places = packed.collect(), defaultdict(list)
    assert sorted((r.piece, r.length) for r in got) == [r[:2] for r in rows]
    for r in got:
        places[r.sequence_id].append((r.offset, r.length))
    for spans in places.values():
        end = 0
        for offset, length in sorted(spans):
            assert offset == end
            end += length
        assert end <= 100
    assert len({s >> 32 for s in places}) == 6
    assert len(places) <= 1.01 * sum(r[1] for r in rows) / 100 + 6
    assert first_fit.pack_in_groups(spark.createDataFrame([], "length long"), 100).count() == 0
