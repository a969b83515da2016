"""Rouble amounts as users read them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NBSP = " "
ROUBLE = "₽"


def rouble_text(amount: Column) -> Column:
    """``2 200,00 ₽`` with no-break spaces; NULL stays NULL.

    Two decimals, a comma before them, integer digits in groups of three
    from four digits on, and a no-break space before the sign.
    """
    grouped = F.format_number(amount, 2)  # 2,200.00
    local = F.translate(grouped, ",.", NBSP + ",")
    return F.concat(local, F.lit(NBSP + ROUBLE))
