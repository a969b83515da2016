"""Size checks in front of broadcast joins.

Spark's adaptive execution already turns a sort-merge join into a
broadcast join when the measured size of one side is below
``spark.sql.adaptive.autoBroadcastJoinThreshold``.  The helper here is for
the few places where the plan itself depends on one side being small (a
dense product report): the side is counted first and replicated only when
the count is within the given bound, otherwise Spark plans it as usual.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Hint a broadcast of ``df`` only when it holds at most ``max_rows`` rows."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
