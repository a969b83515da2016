"""Near-duplicate documents by the Jaccard similarity of their word shingles.

Two texts that are similar enough must share many shingles, so each list of
"texts that hold this shingle" needs to be looked at only for the shingles
that come first in one fixed order: those a text could not all miss.  The
order puts the corpus's common shingles last, so passages that many
documents repeat rarely bring unrelated texts together.

Texts that meet in a list form a cell.  Within a cell a T-occurrence search
runs for each text: the short lists are merged, texts that could still reach
the required overlap are looked up in the long lists by binary search, and
the survivors' exact similarity decides.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stacks.llm.components import connected_components
from stacks.llm.groups import key_groups
from stacks.llm.words import mix, shingle_sets
from stacks.session import materialize

#: Shingles counted together before only the repeated ones are passed on.
COUNTED_TOGETHER = 1 << 20
#: A shingle in this many texts or more is common and comes last in the order.
COMMON_TEXTS = 48
#: Common shingles are at most this many: the bound rises with the corpus.
MOST_COMMON = 1 << 20
#: Per cent of a text's shingles looked at beyond the fewest needed.  Similar
#: texts then share that many more of them, and one shared passage is not enough.
EXTRA = 5
#: A list of texts to compare is broadcast up to this many rows, which saves shuffling all texts.
BROADCAST_ROWS = 200_000
#: Shingles that one task compares at once; larger cells are split into blocks.
CELL_SHINGLES = 1 << 21


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 75) -> DataFrame:
    """Return (doc_id, n_shingles, component_id) for every row of ``docs``.

    Words are runs without ASCII white space, A-Z in lower case.  Two texts
    link when ``100 * shared >= percent * all`` of their distinct
    ``width``-word shingles; component_id is the smallest doc_id reachable by
    links.  A text with fewer words counts as one shingle.  A null, empty or
    blank text has none and links with nothing.  A null doc_id takes part,
    and its component is null when only such rows belong to it.  Repeated
    rows and equal texts share a component; other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    scan = materialize(texts.mapInArrow(lambda b: _measure(b, width), "doc_id long, n long, mark long, cell long"))
    sets = scan.where("n >= 0")
    common = texts.sparkSession.sparkContext.broadcast(_common(scan.where("n < 0")))

    classes = sets.where("n > 0").groupBy("mark").agg(F.min("doc_id").alias("doc"), F.max("n").alias("n"))
    classes = materialize(classes)
    listed = texts.select("text").mapInArrow(
        lambda b: _openings(b, width, percent, common.value), "shingle long, part int, mark long")
    one = Window.partitionBy("shingle", "part")
    met = listed.select("shingle", "part", "mark", F.min("mark").over(one).alias("low"), F.max("mark").over(one).alias("high"))
    cells = met.where("part > 0 or low <> high").select(
        "mark", F.when(F.col("part") > 0, F.col("shingle")).otherwise(F.col("low")).alias("cell"),
        F.when(F.col("part") > 0, F.shiftright("part", 12)).otherwise(1).alias("shared")).groupBy("mark", "cell").agg(F.sum("shared").alias("shared"))
    cells = cells.join(classes.where("doc is not null"), "mark")
    cells = _merged(materialize(_worth_comparing(cells, percent)))

    links = _compared(texts, cells, width, percent)
    groups = connected_components(links).toDF("doc", "component")
    known = classes.join(groups, "doc", "left").select("mark", F.coalesce("component", "doc").alias("component"))
    return sets.join(known, "mark", "left").select(
        "doc_id", F.col("n").alias("n_shingles"),
        F.when(F.col("n") == 0, F.col("doc_id")).otherwise(F.col("component")).alias("component_id"))


def _worth_comparing(cells: DataFrame, percent: int) -> DataFrame:
    """Leave out cells that a text shares too little with to need them.

    A similar text has at least ``percent`` of this one's size, so the two
    share more than ``spare`` of the shingles looked at.  A text may leave
    cells that together hold up to half of ``spare``: even when both texts
    do, some cell still holds the two.
    """
    spare = F.floor(EXTRA * F.ceil(percent * F.col("n") / 100) / 100)
    mine = Window.partitionBy("mark")
    rising = mine.orderBy("shared", "cell").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = cells.withColumn("all", F.sum("shared").over(mine)).withColumn("least", F.sum("shared").over(rising))
    return counted.where((F.col("all") > spare) & (2 * F.col("least") > spare)).select("mark", "cell", "doc", "n")


def _merged(cells: DataFrame) -> DataFrame:
    """Join each cell to the first cell of the text it is named after.

    Many near copies of one text meet in many cells of much the same texts;
    this leaves one or two, and no texts that met are parted.
    """
    first = cells.groupBy("mark").agg(F.min("cell").alias("first")).withColumnRenamed("mark", "cell")
    return cells.join(first, "cell", "left").select(F.least("cell", "first").alias("cell"), "doc", "n").distinct()


def _signed(x: np.ndarray) -> np.ndarray:
    return x.view(np.int64)


def _mark(shingles: np.ndarray) -> int:
    """One number for a set of shingles; equal sets have equal numbers."""
    total = mix(mix(shingles).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(shingles)))
    return int(_signed(total)[0])


def _rows(names: list[str], *columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=names)


def _measure(batches: Iterable[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Per text its set size and mark; and, with negative n, counts of shingles that repeat nearby.

    A shingle that more texts hold than there are groups counted together is
    sure to be reported, whatever the size of the corpus.
    """
    names = ["doc_id", "n", "mark", "cell"]
    seen: list[np.ndarray] = []
    marks: list[np.ndarray] = []
    held, last = 0, set()

    def repeated() -> pa.RecordBatch:
        allof, owner = np.concatenate(seen), np.concatenate(marks)
        order = np.argsort(allof, kind="stable")
        allof, owner = allof[order], owner[order]
        at = np.flatnonzero(np.r_[True, allof[1:] != allof[:-1]])
        count = np.diff(np.r_[at, len(allof)])
        often = count >= 4
        lowest = np.minimum.reduceat(owner, at)
        return _rows(names, np.zeros(often.sum(), np.int64), -count[often].astype(np.int64), _signed(allof[at[often]]), lowest[often])

    for batch in batches:
        n, mark = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows, np.int64)
        for row, found in shingle_sets(batch.column("text"), width):
            n[row] = len(found)
            if len(found):
                mark[row] = _mark(found)
                if mark[row] not in last:
                    last.add(mark[row])
                    seen.append(found)
                    marks.append(np.full(len(found), mark[row]))
                    held += len(found)
            if held >= COUNTED_TOGETHER:
                yield repeated()
                seen, marks, held, last = [], [], 0, set()
        yield _rows(names, batch.column("doc_id"), n, mark, np.zeros(batch.num_rows, np.int64))
    if seen:
        yield repeated()


def _common(counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The common shingles, sorted, and for each the cell in which its texts meet."""
    found = counts.groupBy("mark").agg((-F.sum("n")).alias("texts"), F.min("cell").alias("cell"))
    rows = found.where(F.col("texts") >= COMMON_TEXTS).orderBy(F.desc("texts"), "mark").limit(MOST_COMMON).select("mark", "cell").toArrow()
    shingles = rows.column("mark").to_numpy().astype(np.int64).view(np.uint64)
    order = np.argsort(shingles)
    return shingles[order], rows.column("cell").to_numpy().astype(np.int64)[order]


def _openings(batches: Iterable[pa.RecordBatch], width: int, percent: int,
              common: tuple[np.ndarray, np.ndarray]) -> Iterator[pa.RecordBatch]:
    """The shingles of each text that a similar text cannot all miss, rare ones first.

    A rare shingle has part 0.  Common ones are replaced by the cell in which
    their texts meet; part then holds their number, and spreads the rows.
    """
    shingles, cells = common
    keys: list[np.ndarray] = []
    parts: list[np.ndarray] = []
    marks: list[np.ndarray] = []
    held = 0

    def listed() -> pa.RecordBatch:
        return _rows(["shingle", "part", "mark"], np.concatenate(keys), np.concatenate(parts), np.concatenate(marks))

    for batch in batches:
        for _, found in shingle_sets(batch.column("text"), width):
            n = len(found)
            if not n:
                continue
            take = n - -(-percent * n // 100) + 1 + EXTRA * n // 100
            mark = _mark(found)
            if len(shingles):
                at = np.minimum(np.searchsorted(shingles, found), len(shingles) - 1)
                often = shingles[at] == found
                rare = found[~often][:take]
                places, times = np.unique(cells[at[often][: take - len(rare)]], return_counts=True)
            else:
                rare, places, times = found[:take], cells, cells
            keys += [_signed(rare), places]
            parts += [np.zeros(len(rare), np.int32), (np.minimum(times, 1 << 18) * 4096 + mark % 4096).astype(np.int32)]
            marks.append(np.full(len(rare) + len(places), mark))
            held += len(marks[-1])
            if held >= 1 << 18:
                yield listed()
                keys, parts, marks, held = [], [], [], 0
    if keys:
        yield listed()


def _compared(texts: DataFrame, cells: DataFrame, width: int, percent: int) -> DataFrame:
    """Links (a, b) that join all similar texts of each cell.

    A cell with too many shingles for one task is split into blocks, and
    each pair of blocks becomes a cell of its own.
    """
    size = cells.groupBy("cell").agg(F.sum("n").alias("total"), F.count("*").alias("texts")).where("texts > 1")
    blocks = F.ceil(F.col("total") / CELL_SHINGLES).cast("int")
    placed = cells.join(size.select("cell", blocks.alias("blocks")), "cell")
    mine = F.pmod(F.xxhash64("doc"), F.col("blocks")).cast("int")
    others = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1),
                         lambda k: F.struct(F.col("cell"), F.least(mine, k).alias("i"), F.greatest(mine, k).alias("j")))
    wanted = placed.select("doc", F.explode(others).alias("at")).groupBy("doc").agg(F.collect_list("at").alias("places"))
    wanted = materialize(wanted)
    if wanted.count() <= BROADCAST_ROWS:
        wanted = F.broadcast(wanted)
    chosen = texts.join(wanted, texts.doc_id == wanted.doc).select("doc", "text", F.explode("places").alias("at"))
    keys = ["cell", "i", "j"]
    spread = chosen.select("at.cell", "at.i", "at.j", "doc", "text").repartition(*keys).sortWithinPartitions(*keys, "doc")
    return spread.mapInArrow(lambda b: _cell_links(b, width, percent), "a long, b long")


def _cell_links(batches: Iterable[pa.RecordBatch], width: int, percent: int) -> Iterator[pa.RecordBatch]:
    a: list[int] = []
    b: list[int] = []
    for group in key_groups(batches, ["cell", "i", "j"]):
        docs = np.concatenate([g.column("doc").to_numpy() for g in group])
        if len(docs) < 2:
            continue
        sets = [found for g in group for _, found in shingle_sets(g.column("text"), width)]
        label = joined(sets, percent)
        for i in np.flatnonzero(label != np.arange(len(docs))).tolist():
            a.append(int(docs[i]))
            b.append(int(docs[label[i]]))
        if len(a) > 10_000:
            yield _rows(["a", "b"], np.array(a, np.int64), np.array(b, np.int64))
            a, b = [], []
    if a:
        yield _rows(["a", "b"], np.array(a, np.int64), np.array(b, np.int64))


def joined(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first set it is linked with, directly or through others.

    Each set searches those after it.  Sets already joined to it are left
    out, as another link could not change the result.
    """
    m = len(sets)
    size = np.array([len(s) for s in sets])
    label = np.arange(m)
    owner = np.repeat(np.arange(m), size)
    flat = np.concatenate(sets)
    order = np.argsort(flat, kind="stable")
    flat, owner = flat[order], owner[order]
    starts = np.flatnonzero(np.r_[True, flat[1:] != flat[:-1]])
    stops = np.r_[starts[1:], len(flat)]
    lists_of = np.empty(len(flat), np.int64)
    lists_of[order] = np.repeat(np.arange(len(starts)), stops - starts)
    begin = np.r_[0, np.cumsum(size)]
    for i in range(m - 1):
        mine = lists_of[begin[i]: begin[i + 1]]
        mine = mine[stops[mine] - starts[mine] > 1]
        least = -(-percent * size[i] // 100)
        if len(mine) < least or not least:
            continue
        length = stops[mine] - starts[mine]
        mine = mine[np.argsort(length, kind="stable")]
        skipped = int(least / (0.0085 * np.log2(length.max()) + 1))
        skipped = min(max(skipped, 0), least - 1)
        short, long = mine[: len(mine) - skipped], mine[len(mine) - skipped:]
        count = np.bincount(np.concatenate([owner[starts[k]: stops[k]] for k in short]), minlength=m)
        # Shared shingles needed with a set of size s: percent * (own + s) / (100 + percent).
        need = -(-percent * (size[i] + size) // (100 + percent))
        other = np.flatnonzero((count > 0) & (count + skipped >= need) & (label != label[i]) & (np.arange(m) > i))
        have = count[other]
        for left, k in zip(range(len(long), 0, -1), long[::-1]):
            if not len(other):
                break
            if left % 8 == 0:
                stay = have + left >= need[other]
                other, have = other[stay], have[stay]
            inverted = owner[starts[k]: stops[k]]
            at = np.minimum(np.searchsorted(inverted, other), len(inverted) - 1)
            have = have + (inverted[at] == other)
        for j in other[100 * have >= percent * (size[i] + size[other] - have)].tolist():
            low, high = sorted((label[i], label[j]))
            label[label == high] = low
    return label
