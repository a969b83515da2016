"""Consecutive numbering of rows without a single-task window.

``row_number()`` over an unpartitioned window moves every row into one
task.  Here rows are range-partitioned on the ordering columns and sorted
within each partition; each row's position inside its partition comes
from ``monotonically_increasing_id`` (partition index in the upper bits,
position in the lower 33), and the counts of the partitions before it (a
list as long as the number of partitions) turn that into a global rank.
With a total order (ties broken by the last ordering column) the numbers
are the same on every run.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stacks.session import materialize

_POSITION_BITS = 33


def consecutive_ids(df: DataFrame, order_cols: list[str], base: int, name: str,
                    partitions: int | None = None) -> DataFrame:
    """Add ``name`` = base + 1, base + 2, ... in the order of ``order_cols``."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(n, *order_cols).sortWithinPartitions(*order_cols)
    ordered = ordered.withColumn("_mid", F.monotonically_increasing_id())
    # Range bounds are sampled anew each time the plan runs, so counts and positions must come from one written copy.
    ordered = materialize(ordered.withColumn("_part", F.shiftright("_mid", _POSITION_BITS)))
    counts = {int(r["_part"]): int(r["n"]) for r in ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("n")).collect()}
    offsets = dict(zip(sorted(counts), itertools.accumulate([0] + [counts[p] for p in sorted(counts)][:-1])))
    # One row per partition: a broadcast whose size is bounded by the partition count.
    table = spark.createDataFrame([(p, o) for p, o in offsets.items()] or [(0, 0)], "_part long, _offset long")
    position = F.col("_mid") - F.shiftleft(F.col("_part"), _POSITION_BITS)
    return (ordered.join(F.broadcast(table), "_part")
            .withColumn(name, F.lit(base) + F.col("_offset") + position + F.lit(1))
            .drop("_mid", "_part", "_offset"))


def running_count(df: DataFrame, keys: list[str], order: str, name: str, width: int = 100_000) -> DataFrame:
    """Add ``name`` = 1, 2, ... within each key, in the order of the unique whole number ``order``.

    Rows are counted within ranges of ``width`` numbers, which hold at most
    that many rows of a key, and the ranges before are added.  So a key with
    very many rows is shared by many tasks.  Keys must not be null.
    """
    ranged = df.withColumn("_range", F.expr(f"{order} div {int(width)}"))
    totals = ranged.groupBy(*keys, "_range").agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select(*keys, "_range", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    inside = F.row_number().over(Window.partitionBy(*keys, "_range").orderBy(order))
    return (ranged.withColumn("_inside", inside).join(before, [*keys, "_range"])
            .withColumn(name, F.col("_inside") + F.col("_before")).drop("_range", "_inside", "_before"))
