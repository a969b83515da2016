"""Consecutive slices of a command log that is applied in ``seq`` order."""

from __future__ import annotations

from pyspark.sql import DataFrame


def slice_bounds(commands: DataFrame, rows_per_slice: int) -> list[int]:
    """Upper seq bounds of consecutive slices holding about ``rows_per_slice`` commands."""
    total = commands.count()
    if total <= rows_per_slice:
        return []
    parts = -(-total // rows_per_slice)
    probs = [i / parts for i in range(1, parts)]
    return sorted(set(int(b) for b in commands.approxQuantile("seq", probs, 0.001)))
