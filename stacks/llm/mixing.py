"""Mixing sources to target weights by repeating and dropping documents.

Words are counted per source, each source's repetition rate follows from its
target, and every document is emitted ``floor(rate)`` times plus once more
with the probability of the rest, drawn from a hash of the document.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stacks.session import materialize

#: A table of source targets with at most this many rows is broadcast.
BROADCAST_ROWS = 10_000


def word_count(text: Column) -> Column:
    """Number of runs without ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text.cast("string"), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Return (source, source_size, target) in words.

    Sources in code point order, null last, take the ``weights`` in turn and
    divide ``share`` times all words by them.  No source gets more than
    ``most`` times its own words; what it can't take goes to the others by
    weight.
    """
    sizes = docs.select("source", word_count(F.col("text")).alias("size")).groupBy("source").agg(F.sum("size").alias("source_size"))
    everything, order = Window.partitionBy(), Window.orderBy(F.asc_nulls_last("source"))
    turn = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))) + 1
    weighed = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn).cast("double"))
    weighed = weighed.withColumn("cap", most * F.col("source_size"))
    # Sources reach their cap in the order of cap to weight; ``level`` is what a
    # weight of one would get if all sources before this one had reached theirs.
    filled = Window.orderBy(F.col("cap") / F.col("weight"), F.asc_nulls_last("source")).rowsBetween(Window.unboundedPreceding, -1)
    over = lambda column, window: F.coalesce(F.sum(column).over(window), F.lit(0.0))
    level = (share * over("source_size", everything) - over("cap", filled)) / (over("weight", everything) - over("weight", filled))
    levels = weighed.withColumn("level", level).withColumn("open", F.col("level") * F.col("weight") < F.col("cap"))
    final = F.max(F.when(F.col("open"), F.col("level"))).over(everything)
    return levels.select("source", "source_size", F.when(F.col("open"), final * F.col("weight")).otherwise(F.col("cap")).alias("target"))


def with_copies(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0, seed: int = 1) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``copies`` to every row of ``docs``.

    ``copies`` says how often the mix takes the document.  Equal rows draw
    the same number, and reruns agree.  A text that is null or blank has no
    words; a source without words has target 0 and no copies.  Columns of
    ``docs`` with these names are replaced.
    """
    docs = docs.drop("size", "source_size", "target", "copies")
    targets = materialize(source_targets(docs, weights, share, most)).withColumnRenamed("source", "_source")
    if targets.count() <= BROADCAST_ROWS:
        targets = F.broadcast(targets)
    rate = F.least(F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)), F.lit(float(most)))
    draw = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 40)) / float(1 << 40)
    mixed = docs.join(targets, docs["source"].eqNullSafe(F.col("_source"))).drop("_source")
    return mixed.withColumn("size", word_count(F.col("text"))).withColumn(
        "copies", (F.floor(rate) + (draw < rate - F.floor(rate)).cast("int")).cast("int"))


def mix_sources(docs: DataFrame, **how) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as ``with_copies`` says."""
    counted = with_copies(docs, **how).where("copies > 0")
    return counted.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(*docs.columns)
