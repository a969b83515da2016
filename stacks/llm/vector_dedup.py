"""Near-duplicate embeddings through an inverted multi-index.

Each vector is split into two halves with a codebook each; the pair of
nearest codewords is its cell in a product grid.  Around a vector the cells
are visited in order of distance, by a multi-sequence walk over both
codebooks, until those left are too far to hold a near duplicate at the
wanted recall.  How far that is depends on how the data spread, so it is
measured on pairs built from a sample.  Cosines are then checked in double
precision.  Equal vectors are one class that is compared once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stacks.llm.components import connected_components
from stacks.llm.groups import key_groups
from stacks.llm.vectors import dense, sample
from stacks.session import materialize

#: Rows on each side of one task's comparison; fuller cells are split.
BLOCK_ROWS = 4096
#: The codebooks are fitted on about this many vectors; every vector is indexed.
SAMPLE_ROWS = 20_000
#: Cells that a vector visits on average, at most; with more, the grid is made coarser.
MOST_VISITS = 16


class ProductGrid:
    """Codebooks for the two halves of rotated unit vectors."""

    def __init__(self, vectors: np.ndarray, codewords: int, seed: int = 7) -> None:
        rng = np.random.default_rng(seed)
        dim = vectors.shape[1]
        # A random rotation spreads any small difference evenly over all directions.
        self.rotation = np.linalg.qr(rng.standard_normal((dim, dim)))[0]
        turned = unit(vectors) @ self.rotation
        self.cut = dim // 2
        self.books = [_codebook(half, codewords, rng) for half in (turned[:, : self.cut], turned[:, self.cut:])]

    def _borders(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Per half the nearest codeword, and the squared distance to the border of each codeword's cell."""
        turned = vectors @ self.rotation
        out = []
        for half, book in zip((turned[:, : self.cut], turned[:, self.cut:]), self.books):
            d2 = (half ** 2).sum(1)[:, None] - 2 * half @ book.T + (book ** 2).sum(1)
            best = d2.argmin(1)
            apart = np.sqrt(((book[:, None] - book[None]) ** 2).sum(-1)) + 1e-12
            border = (d2 - d2[np.arange(len(half)), best][:, None]) / (2 * apart[best])
            border[np.arange(len(half)), best] = 0
            out += [best, border ** 2]
        return tuple(out)

    def fit_margin(self, vectors: np.ndarray, cosine: float, recall: float, seed: int = 8) -> None:
        """Set how far a walk goes, so that ``recall`` of the pairs at the least ``cosine`` meet.

        The pairs lead from a sample vector towards any other one, towards a
        close one, and in any direction; the widest need counts.
        """
        rng = np.random.default_rng(seed)
        x = unit(vectors)
        few = x[rng.permutation(len(x))[:2000]]
        nearness = x @ few.T
        nearness[nearness > 1 - 1e-9] = -2
        needs = []
        for other in (x[rng.permutation(len(x))], few[nearness.argmax(1)], rng.standard_normal(x.shape)):
            away = other - (other * x).sum(1, keepdims=True) * x
            size = np.sqrt((away ** 2).sum(1, keepdims=True))
            some = size[:, 0] > 1e-9
            if some.any():
                y = cosine * x[some] + np.sqrt(1 - cosine ** 2) * away[some] / size[some]
                needs.append(np.quantile(self._apart(x[some], y), recall, method="higher"))
        self.margin2 = max(needs, default=0.0) * (1 + 1e-9)

    def _apart(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Squared distance at which the lower numbered cell's vector reaches the cell of the other."""
        (a0, g0, a1, g1), (b0, h0, b1, h1) = self._borders(x), self._borders(y)
        rows = np.arange(len(x))
        forth, back = g0[rows, b0] + g1[rows, b1], h0[rows, a0] + h1[rows, a1]
        width = len(self.books[1])
        return np.where(a0 * width + a1 <= b0 * width + b1, forth, back)

    def visits(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Home cell of each vector, and the (row, cell) pairs of the further cells it visits.

        Both codebooks are sorted by distance from the vector.  Each step takes
        the nearest cell not yet taken, for all vectors at once, and a vector
        stops at the first one beyond the margin.  Of two cells only the lower
        numbered one visits the other, so no pair is compared twice.
        """
        near0, gap0, near1, gap1 = self._borders(vectors)
        width = len(self.books[1])
        home = near0 * width + near1
        order0, order1 = gap0.argsort(1, kind="stable"), gap1.argsort(1, kind="stable")
        gap0, gap1 = np.take_along_axis(gap0, order0, 1), np.take_along_axis(gap1, order1, 1)
        gap0 = gap0[:, : max(1, int((gap0 <= self.margin2).sum(1).max(initial=0)))]
        gap1 = np.pad(gap1, ((0, 0), (0, 1)), constant_values=np.inf)
        # Per codeword of the first half, the next one of the second half and the distance of that cell.
        turn = np.zeros(gap0.shape, np.int64)
        front = gap0 + gap1[:, :1]
        going = np.arange(len(vectors))
        rows, cells = [], []
        while len(going):
            i = front[going].argmin(1)
            inside = front[going, i] <= self.margin2
            going, i = going[inside], i[inside]
            j = turn[going, i]
            cell = order0[going, i] * width + order1[going, j]
            further = cell > home[going]
            rows.append(going[further])
            cells.append(cell[further])
            turn[going, i] = j + 1
            front[going, i] = gap0[going, i] + gap1[going, j + 1]
        return home, np.concatenate([np.zeros(0, np.int64), *rows]), np.concatenate([np.zeros(0, np.int64), *cells])


def fitted_grid(vectors: np.ndarray, codewords: int, cosine: float, recall: float) -> ProductGrid:
    """A grid of at most ``codewords`` a half, coarser where vectors would visit many cells."""
    while True:
        grid = ProductGrid(vectors, codewords)
        grid.fit_margin(vectors, cosine, recall)
        if codewords <= 4 or len(grid.visits(unit(vectors[:2000]))[1]) <= MOST_VISITS * len(vectors[:2000]):
            return grid
        codewords //= 2


def unit(x: np.ndarray) -> np.ndarray:
    """Rows scaled to length one, first by their largest component so that nothing overflows."""
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x ** 2).sum(axis=1, keepdims=True))


def _codebook(points: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    if not points.shape[1]:
        return np.zeros((1, 0))
    centres = points[rng.permutation(len(points))[:k]]
    for _ in range(8):
        near = ((centres ** 2).sum(1) - 2 * points @ centres.T).argmin(1)
        total = np.zeros_like(centres)
        np.add.at(total, near, points)
        count = np.bincount(near, minlength=len(centres))[:, None]
        centres = np.where(count > 0, total / np.maximum(count, 1), centres)
    return np.unique(centres, axis=0)


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.98, recall: float = 0.9999) -> DataFrame:
    """Return (vec_id, n_links, component_id, kept), one row per distinct vec_id.

    Vectors of the same non-null ``label`` and the same length link when
    their cosine is at least ``cosine``.  n_links counts the other vectors
    linked directly, component_id is the smallest vec_id reachable, and kept
    marks that vector.  Vectors that are null, empty, zero or hold null or
    non-finite components link with nothing.  Of rows that repeat a vec_id
    one is used; other columns are ignored.  ``recall`` is the wanted share
    of linked pairs that the grid brings together.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
                          F.col("embedding").cast("array<double>").alias("embedding")).dropDuplicates(["vec_id"])
    # Two hashes name a class of equal vectors, so that ids find it again without their embeddings.
    named = materialize(rows.select("*", F.xxhash64("label", "embedding").alias("k1"), F.xxhash64("embedding", "label").alias("k2")))
    usable = named.where(_links_at_all())
    classes = usable.groupBy("label", "k1", "k2", "embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("size"))
    classes = materialize(classes)
    codewords = int(np.clip(np.sqrt(classes.count() / 512), 4, 256))
    grids = {dim: fitted_grid(some, codewords, cosine, recall) for dim, some in sample(classes, SAMPLE_ROWS).items()}

    placed = classes.mapInArrow(
        lambda b: _placed(b, grids), "label long, cell long, home boolean, vec_id long, size long, embedding array<double>")
    key = ["label", "cell"]
    full = placed.groupBy(*key).agg(F.count("*").alias("n")).where(F.col("n") > 1)
    blocks = F.ceil(F.col("n") / BLOCK_ROWS).cast("int")
    own = F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int")
    tiles = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1),
                        lambda k: F.struct(F.least(own, k).alias("i"), F.greatest(own, k).alias("j")))
    dealt = placed.join(full.select(*key, blocks.alias("blocks")), key).select(
        *key, own.alias("part"), "home", "vec_id", "size", "embedding", F.explode(tiles).alias("tile"))
    dealt = dealt.select(*key, "tile.i", "tile.j", "part", "home", "vec_id", "size", "embedding")
    keys = [*key, "i", "j"]
    found = materialize(dealt.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(
        lambda b: _tile_links(b, keys, cosine), "vec_id long, n long, near long"))
    counts = found.groupBy("vec_id").agg(F.sum("n").alias("n"))
    groups = connected_components(found.select(F.col("vec_id").alias("a"), F.col("near").alias("b")))
    linked = classes.select("vec_id", "k1", "k2", "size").join(counts, "vec_id", "left").join(
        groups.toDF("vec_id", "component"), "vec_id", "left").where("size > 1 or n > 0")
    linked = linked.select("k1", "k2", (F.coalesce("n", F.lit(0)) + F.col("size") - 1).alias("n"),
                           F.coalesce("component", "vec_id").alias("component"))
    out = named.select("vec_id", "k1", "k2").join(linked, ["k1", "k2"], "left")
    # Equal vectors without an id belong to no class.
    component = F.when(F.col("vec_id").isNotNull(), F.coalesce("component", "vec_id"))
    n_links = F.when(F.col("vec_id").isNotNull(), F.col("n"))
    return out.select("vec_id", F.coalesce(n_links, F.lit(0)).cast("long").alias("n_links"),
                      component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept"))


def _links_at_all() -> Column:
    """Whether a row has an id, a label and a vector of finite numbers that are not all zero."""
    values = F.col("embedding")
    low, high = F.array_min(values), F.array_max(values)
    finite = (F.size(F.array_compact(values)) == F.size(values)) & (low > float("-inf")) & (high < float("inf"))
    return F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite & ((low != 0) | (high != 0))


def _placed(batches: Iterable[pa.RecordBatch], grids: dict[int, ProductGrid]) -> Iterator[pa.RecordBatch]:
    """Each usable vector in its own cell and in the further cells that it visits."""
    for batch in batches:
        for rows, matrix in dense(batch.column("embedding")):
            dim = matrix.shape[1]
            if dim in grids:
                home, who, cells = grids[dim].visits(unit(matrix))
            else:
                home, who, cells = np.zeros(len(rows), np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
            take = pa.array(np.concatenate([rows, rows[who]]))
            yield pa.RecordBatch.from_arrays([
                batch.column("label").take(take), pa.array(np.concatenate([home, cells]) * 65536 + dim),
                pa.array(np.arange(len(take)) < len(rows)), batch.column("vec_id").take(take),
                batch.column("size").take(take), batch.column("embedding").take(take)],
                names=["label", "cell", "home", "vec_id", "size", "embedding"])


def _tile_links(batches: Iterable[pa.RecordBatch], keys: list[str], cosine: float) -> Iterator[pa.RecordBatch]:
    """Per vector of a tile the number of its links there and a vector it is joined with."""
    for group in key_groups(batches, keys):
        table = pa.Table.from_batches(group).combine_chunks()
        ids = table.column("vec_id").to_numpy()
        (_, matrix), = dense(table.column("embedding").chunk(0))
        home, part, size = (table.column(name).to_numpy() for name in ("home", "part", "size"))
        n, label = tile_links(unit(matrix), home, part, size, cosine)
        linked = np.flatnonzero(n)
        if len(linked):
            yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(n[linked]), pa.array(ids[label[linked]])],
                                             names=["vec_id", "n", "near"])


def tile_links(x: np.ndarray, home: np.ndarray, part: np.ndarray, size: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Count links and join linked rows, comparing each pair of which one is at home.

    With rows of two parts only pairs across them are compared: each part has
    a tile of its own.  A row stands for ``size`` vectors.  Returns the links
    per row and a joined row for each.
    """
    across = part.min() != part.max()
    n, label = np.zeros(len(x), np.int64), np.arange(len(x))
    for a in range(0, len(x), 512):
        rows = np.arange(a, min(a + 512, len(x)))
        near = x[rows] @ x.T >= cosine
        near &= home[rows][:, None] | home
        near &= (part[rows][:, None] < part) if across else (rows[:, None] < np.arange(len(x)))
        if not near.any():
            continue
        n[rows] += near @ size
        n += size[rows] @ near
        while True:
            near &= label[rows][:, None] != label
            left = np.flatnonzero(near.any(1))
            if not len(left):
                break
            for i, j in zip(rows[left].tolist(), near[left].argmax(1).tolist()):
                low, high = sorted((label[i], label[j]))
                label[label == high] = low
    return n, label
