"""Column-level helpers shared by the operators."""

from .money import rouble_text
from .text import blank_to_null, like_pattern, strip_text
from .time import local_date, local_month, local_text, local_time

__all__ = [
    "blank_to_null", "like_pattern", "local_date", "local_month", "local_text",
    "local_time", "rouble_text", "strip_text",
]
