"""Ids for rows that a batch creates.

A new row takes ``base + seq`` (or ``base + seq * stride + position`` when
one command creates several rows), where ``base`` is the table's largest id
when the batch starts.  ``seq`` is unique per command, so ids are unique
without a global ranking window, are the same on every task retry, and
follow command order.  Commands may also insert rows under ids of their
own; those count towards the base, so that no later row gets the same id.
The base is one aggregated value brought to the driver before the plan is
built.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


#: Ids above this are left out of the base, so that ``base + seq`` stays a long.
HIGHEST_BASE = 2 ** 61


def id_base(table: DataFrame, column: str, named: DataFrame | None = None) -> int:
    """Largest id in ``column``, or in the one column of ``named`` (0 without any)."""
    ids = table.select(F.col(column).alias("id"))
    if named is not None:
        ids = ids.unionByName(named.toDF("id"))
    value = ids.where(F.col("id") <= HIGHEST_BASE).agg(F.max("id")).first()[0]
    return max(int(value or 0), 0)
