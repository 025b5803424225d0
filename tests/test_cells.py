"""Scalar cell typing: serial dates, numbers, text and payment codes."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from milkrun.functions import cells as C


def one(spark, expr, schema, *values):
    df = spark.createDataFrame([values], schema)
    return df.select(expr.alias("x")).first()["x"]


@pytest.mark.parametrize("num,d1904,want", [
    (43101.0, False, dt.date(2018, 1, 1)), (41639.0, True, dt.date(2018, 1, 1)),
    (43101.5, False, dt.date(2018, 1, 1)), (43101.999999999, False, dt.date(2018, 1, 2)),
    (60.0, False, None), (0.0, False, None), (-1.0, False, None), (None, False, None),
    (61.0, False, dt.date(1900, 3, 1)), (1.0, True, dt.date(1904, 1, 2)), (3e6, False, None),
])
def test_serial_to_date(spark, num, d1904, want):
    assert one(spark, C.serial_to_date(F.col("n"), F.col("d")), "n double, d boolean", num, d1904) == want


@pytest.mark.parametrize("text,num,want", [
    (None, 12345678.0, "12345678.0"), (None, 123.0, "123.0"), (None, 1.25, "1.25"), (None, 0.1, "0.1"),
    ("007", None, "007"), ("  x ", None, "  x "), (None, None, None), (None, -5.0, "-5.0"),
])
def test_cell_text(spark, text, num, want):
    assert one(spark, C.cell_text(F.col("t"), F.col("n")), "t string, n double", text, num) == want


@pytest.mark.parametrize("text,num,want", [
    (None, 12345678.0, "12345678.0"), (None, 0.0, "0"), (None, None, "0"), ("007", None, "007"), ("0", None, "0"),
])
def test_payment_code(spark, text, num, want):
    assert one(spark, C.payment_code(F.col("t"), F.col("n")), "t string, n double", text, num) == want


@pytest.mark.parametrize("text,num,scale,want", [
    (None, 1.005, (12, 2), Decimal("1.01")), (None, 2.5, (12, 0), Decimal("3")), (None, -2.5, (12, 0), Decimal("-3")),
    (" 0.5 ", None, (7, 3), Decimal("0.500")), ("0,5", None, (7, 3), None), ("1.234,5", None, (7, 3), None),
    (None, 1999.5, (12, 0), Decimal("2000")), (None, 1000.0, (7, 4), None), ("1e3", None, (12, 0), Decimal("1000")),
])
def test_to_decimal(spark, text, num, scale, want):
    from pyspark.sql.types import DecimalType
    got = one(spark, C.to_decimal(F.col("t"), F.col("n"), DecimalType(*scale)), "t string, n double", text, num)
    assert got == want


@pytest.mark.parametrize("text,num,blank_ok,want", [
    (None, None, True, None), (None, None, False, "blank_value"), ("x", None, True, "bad_number"),
    (" ", None, True, "bad_number"), (None, 1e9, True, "overflow"), ("12", None, True, None),
])
def test_number_problem(spark, text, num, blank_ok, want):
    from pyspark.sql.types import DecimalType
    expr = C.number_problem(F.col("t"), F.col("n"), DecimalType(7, 3), blank_allowed=blank_ok)
    assert one(spark, expr, "t string, n double", text, num) == want


def test_parse_double(spark):
    assert one(spark, C.parse_double(F.col("t"), F.col("n")), "t string, n double", None, None) == 0.0
    assert one(spark, C.parse_double(F.col("t"), F.col("n")), "t string, n double", " 0.6 ", None) == 0.6
    assert one(spark, C.parse_double(F.col("t"), F.col("n")), "t string, n double", "0,6", None) is None
