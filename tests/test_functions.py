"""Column helpers: Unicode trimming, search patterns, money and local time."""

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from stacks.functions import like_pattern, local_date, local_text, rouble_text, strip_text


def one(spark, col, value, schema):
    return spark.createDataFrame([(value,)], f"v {schema}").select(col(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize("raw, want", [
    ("  Чистый код  ", "Чистый код"),
    ("\tTabbed\t", "Tabbed"),
    (" no-break ", "no-break"),
    ("   ", ""),
    ("inner  space", "inner  space"),
])
def test_strip_text_matches_python_strip(spark, raw, want):
    assert raw.strip() == want
    assert one(spark, strip_text, raw, "string") == want


def test_like_pattern_keeps_wildcards_and_drops_stray_backslashes():
    assert like_pattern(" The ") == "% the %"
    assert like_pattern("a%b_c") == "%a%b_c%"
    assert like_pattern("\\bold") == "%bold%"
    assert like_pattern("100\\%") == "%100\\%%"
    assert like_pattern("end\\") == "%end%"


@pytest.mark.parametrize("amount, want", [
    ("2200.00", "2 200,00 ₽"),
    ("999.50", "999,50 ₽"),
    ("1234567.05", "1 234 567,05 ₽"),
    ("-1500.00", "-1 500,00 ₽"),
    ("0.00", "0,00 ₽"),
])
def test_rouble_text(spark, amount, want):
    assert one(spark, rouble_text, decimal.Decimal(amount), "decimal(10,2)") == want


def test_local_date_uses_the_zone_not_a_fixed_offset(spark):
    late_evening = dt.datetime(1998, 7, 1, 20, 30)
    assert one(spark, local_date, late_evening, "timestamp_ntz") == dt.date(1998, 7, 2)
    winter_2012 = dt.datetime(2012, 1, 1, 19, 30)  # the zone was UTC+4 then
    assert one(spark, local_date, winter_2012, "timestamp_ntz") == dt.date(2012, 1, 1)
    assert one(spark, local_text, dt.datetime(2024, 3, 5, 7, 8, 9), "timestamp_ntz") == "05.03.2024, 10:08:09"
