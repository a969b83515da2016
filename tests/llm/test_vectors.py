import numpy as np
from pyspark.sql import functions as F

from stacks.llm import inner_product, vector_dedup
from . import brute

SCHEMA = "vec_id long, embedding array<float>, label int, note string"
ODD = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, [None] + [1.0] * 15, 1), (904, [], 1), (905, [1.0, 2.0], 1),
       (906, [2.0, 4.0], 1), (907, [float("inf")] + [1.0] * 15, 2), (908, [3.0e38] * 16, 2)]


def planted(seed=0, n=300, dim=16):
    """Random vectors, scaled copies, near copies on both sides of the threshold, and one large group."""
    rng = np.random.default_rng(seed)
    base = rng.standard_normal((n, dim))
    rows = [(i, v, int(i % 3)) for i, v in enumerate(base)]
    for i in range(60):
        noise = rng.standard_normal(dim) * rng.uniform(0, 0.3)
        rows.append((n + i, (base[i] + noise) * rng.uniform(0.1, 9), int(i % 3) if i % 5 else None))
    rows += [(n + 100 + i, base[0] + rng.standard_normal(dim) * 0.08, 0) for i in range(150)]
    return [(i, [float(np.float32(x)) for x in v], label) for i, v, label in rows] + ODD


def test_links_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "BLOCK_ROWS", 40)
    rows = planted()
    frame = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)
    got = {r[0]: (r[1], r[2], r[3]) for r in vector_dedup.near_duplicate_vectors(frame).collect()}
    want = brute.vector_links(rows)
    assert set(got) == set(want)
    found, links = sum(v[0] for v in got.values()), sum(v[0] for v in want.values())
    assert links > 5000 and 0.999 * links <= found <= links
    assert np.mean([got[i][1] == want[i][1] for i in want]) > 0.999
    assert all(kept == (component == i) for i, (_, component, kept) in got.items())


def test_empty_and_repeated_vectors(spark):
    frame = spark.createDataFrame([(1, [1.0, 0.0], 1, ""), (1, [1.0, 0.0], 1, ""), (2, [2.0, 0.0], 1, ""), (3, [2.0, 0.0], 2, "")], SCHEMA)
    got = sorted(map(tuple, vector_dedup.near_duplicate_vectors(frame).collect()))
    assert got == [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True)]
    assert vector_dedup.near_duplicate_vectors(frame.limit(0)).count() == 0


def test_near_pairs_meet_whatever_directions_the_data_take():
    rng = np.random.default_rng(3)
    decay = np.arange(1, 129) ** -1.0
    plane, space = rng.standard_normal((2, 64)), rng.standard_normal((3, 64))
    draws = [lambda: rng.standard_normal((4000, 2)) @ plane, lambda: rng.standard_normal((4000, 3)) @ space,
             lambda: rng.standard_normal((4000, 128)) * decay, lambda: rng.standard_normal((4000, 64))]
    for draw in draws:
        x, towards = vector_dedup.unit(draw()), draw()
        away = vector_dedup.unit(towards - (towards * x).sum(1, keepdims=True) * x)
        y = 0.981 * x + np.sqrt(1 - 0.981 ** 2) * away
        grid = vector_dedup.fitted_grid(x[:2000], 64, 0.98, 0.9999)
        (home, who, cells), (other, back, reached) = grid.visits(x), grid.visits(y)
        met = home == other
        met[who[cells == other[who]]] = True
        met[back[reached == home[back]]] = True
        assert met.mean() > 0.998


def test_cells_are_those_within_the_margin():
    rng = np.random.default_rng(4)
    x = vector_dedup.unit(rng.standard_normal((500, 16)))
    grid = vector_dedup.fitted_grid(x, 8, 0.98, 0.999)
    home, who, cells = grid.visits(x)
    near0, gap0, near1, gap1 = grid._borders(x)
    width = gap1.shape[1]
    want = {(r, i * width + j) for r in range(500) for i in range(gap0.shape[1]) for j in range(width)
            if gap0[r, i] + gap1[r, j] <= grid.margin2 and i * width + j > home[r]}
    assert len(who) == len(want) and set(zip(who.tolist(), cells.tolist())) == want


def test_equal_vectors_are_compared_as_one(spark, monkeypatch):
    seen = []
    rows = [(i, [1.0, 2.0, 3.0], 1, "") for i in range(3000)] + [(5000, [2.0, 4.0, 6.1], 1, ""), (5001, [0.0, 0.0, 0.0], 1, ""), (5002, [0.0, 0.0, 0.0], 1, ""),
            (5003, [1.0, 2.0, 3.0], None, ""), (5004, [1.0, 2.0, 3.0], None, ""), (None, [1.0, 2.0, 3.0], 1, "")]
    keep = vector_dedup.connected_components
    monkeypatch.setattr(vector_dedup, "connected_components", lambda links: seen.append(links.count()) or keep(links))
    got = {r[0]: tuple(r[1:]) for r in vector_dedup.near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert seen == [2] and len(got) == 3006
    assert all(got[i] == (3000, 0, i == 0) for i in [*range(3000), 5000])
    assert all(got[i] == (0, i, True) for i in range(5001, 5005)) and got[None][0] == 0


def best(rows, k=5):
    usable = {i: [int(np.floor(256 * float(x))) for x in v] for i, v, _ in rows if v and None not in v and np.isfinite(np.array(v, float)).all()}
    out = []
    for q in (i for i in usable if i % 10 == 0):
        scored = [(-min(max(sum(a * b for a, b in zip(usable[q], v)), -2 ** 63), 2 ** 63 - 1), i) for i, v in usable.items() if i != q and len(v) == len(usable[q])]
        out += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(sorted(scored)[:k])]
    return sorted(out)


def test_search_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(inner_product, "CANDIDATE_ROWS", 120)
    monkeypatch.setattr(inner_product, "QUERY_ROWS", 20)
    rows = planted(1) + [(1000 + i, [0.5] * 16, 1) for i in range(40)] + [(2000, [1.0, 1.0], None), (2010, [0.0] * 16, 1)]
    frame = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)
    got = inner_product.top_products(frame, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == best(rows)
    assert inner_product.top_products(frame.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_short_candidates_are_never_visited(spark, monkeypatch):
    monkeypatch.setattr(inner_product, "CANDIDATE_ROWS", 50)
    monkeypatch.setattr(inner_product, "MARKS", 7)
    visited, met = [], inner_product._met
    monkeypatch.setattr(inner_product, "_met", lambda sent, *rest: visited.append(sent.select("lane").distinct().count()) or met(sent, *rest))
    rng = np.random.default_rng(6)
    vectors = rng.standard_normal((1000, 8)) * np.geomspace(100, 0.01, 1000)[rng.permutation(1000)][:, None]
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors.astype(np.float32))]
    got = inner_product.top_products(spark.createDataFrame([(*r, "x") for r in rows], SCHEMA), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == best(rows)
    assert visited[0] == 1 and visited[1] < 10


def test_pruning_keeps_results_for_uneven_lengths():
    rng = np.random.default_rng(5)
    vectors = np.floor(rng.standard_normal((3000, 12)) * rng.pareto(1, (3000, 1)) * 50)
    vectors = vectors[np.argsort(-(vectors ** 2).sum(1), kind="stable")]
    ids, queries = np.arange(3000), np.floor(rng.standard_normal((20, 12)) * 90)
    q, v, s = inner_product.best_products(np.arange(5000, 5020), queries, ids, vectors, 4, np.eye(12), step=64)
    for i in range(20):
        scores = (vectors @ queries[i]).astype(int)
        want = np.lexsort((ids, -scores))[:4]
        assert v[q == 5000 + i].tolist() == want.tolist() and s[q == 5000 + i].tolist() == scores[want].tolist()
