"""Column expressions that type spreadsheet cells.

A cell carries either ``text_value`` or ``num_value``. Dates are spreadsheet
serial numbers under the workbook's epoch. Numbers round half away from zero
to the target scale, which is what a decimal cast does.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Numeric text: optional sign, digits with an optional point, optional exponent; blanks around it allowed.
NUMERIC_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

# Day zero of the two spreadsheet date systems.
EPOCH_1900 = "1899-12-30"
EPOCH_1904 = "1904-01-01"
LAST_DAY = "9999-12-31"

# Problems a cell can have, as reported by the loaders.
BLANK_VALUE = "blank_value"
BAD_NUMBER = "bad_number"
OVERFLOW = "overflow"


def strip(col: Column) -> Column:
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def is_blank(text: Column, num: Column) -> Column:
    return (text.isNull() | (text == "")) & num.isNull()


def serial_to_date(num: Column, date1904: Column) -> Column:
    """Serial number to a calendar date (rounded to the second, then truncated to the day).

    NULL when the serial is missing, below 1, below 61 in the 1900 system
    (the phantom 1900-02-29 region), or past 9999-12-31.
    """
    epoch = F.when(date1904, F.lit(EPOCH_1904).cast("date")).otherwise(F.lit(EPOCH_1900).cast("date"))
    max_days = F.datediff(F.lit(LAST_DAY).cast("date"), epoch)
    days = F.floor(F.round(num * F.lit(86400.0)) / F.lit(86400.0))
    valid = (
        num.isNotNull() & ~F.isnan(num) & (num >= 1)
        & (date1904 | (num >= 61)) & (days <= max_days)
    )
    return F.when(valid, F.date_add(epoch, F.least(days, max_days).cast("int")))


def serial_to_timestamp(num: Column, date1904: Column) -> Column:
    """Serial number to a moment without time zone, rounded to the second; NULL where :func:`serial_to_date` is."""
    seconds = F.pmod(F.round(num * F.lit(86400.0)), F.lit(86400.0))
    return serial_to_date(num, date1904).cast("timestamp_ntz") + F.make_dt_interval(secs=seconds.cast("decimal(18,6)"))


def format_timestamp(moment: Column) -> Column:
    """A whole-second moment without time zone as ``YYYY-MM-DD HH:MM:SS``."""
    return moment.cast("string")


def number_text(num: Column) -> Column:
    """A numeric cell as decimal text with at least one decimal: 123 -> '123.0', 1.25 -> '1.25'."""
    whole = num == F.floor(num)
    small = F.abs(num) < F.lit(1e16)
    return (
        F.when(whole & (F.abs(num) < F.lit(1e37)), F.concat(num.cast("decimal(38,0)").cast("string"), F.lit(".0")))
        .when(small, F.regexp_replace(num.cast("decimal(38,18)").cast("string"), "0+$", ""))
        .otherwise(num.cast("string"))
    )


def cell_text(text: Column, num: Column) -> Column:
    """A mixed cell as text: text as given, a number as decimal text, NULL when blank."""
    return F.when(text.isNotNull(), text).when(num.isNotNull(), number_text(num))


def to_decimal(text: Column, num: Column, dtype: T.DecimalType) -> Column:
    """A number or numeric text rounded to ``dtype``; NULL if blank, not numeric, or too large."""
    from_text = F.when(text.rlike(NUMERIC_TEXT), strip(text).try_cast("decimal(38,18)").try_cast(dtype))
    return F.when(num.isNotNull(), num.try_cast(dtype)).otherwise(from_text)


def number_problem(text: Column, num: Column, dtype: T.DecimalType, blank_allowed: bool) -> Column:
    """Why a cell cannot become ``dtype``: blank_value, bad_number, overflow, or NULL if it can."""
    blank = is_blank(text, num)
    return (
        F.when(blank, F.lit(None if blank_allowed else BLANK_VALUE).cast("string"))
        .when(num.isNull() & ~text.rlike(NUMERIC_TEXT), F.lit(BAD_NUMBER))
        .when(to_decimal(text, num, dtype).isNull(), F.lit(OVERFLOW))
    )


def measure(text: Column, num: Column, dtype: T.DecimalType, blank_as_zero: bool = True) -> Column:
    """A measure cell typed to ``dtype``: blank becomes 0 (or stays NULL), others as :func:`to_decimal`."""
    zero = F.lit(0).cast(dtype) if blank_as_zero else F.lit(None).cast(dtype)
    return F.when(is_blank(text, num), zero).otherwise(to_decimal(text, num, dtype))


def parse_double(text: Column, num: Column) -> Column:
    """A number, or numeric text parsed; blank gives 0; other text gives NULL."""
    return (
        F.when(num.isNotNull(), num)
        .when(is_blank(text, num), F.lit(0.0))
        .when(text.rlike(NUMERIC_TEXT), strip(text).try_cast("double"))
    )


def rounded_double(text: Column, num: Column, scale: int) -> Column:
    """As :func:`parse_double`, rounded half away from zero as a decimal column of that scale would store it."""
    return F.coalesce(to_decimal(text, num, T.DecimalType(38, scale)).cast("double"), parse_double(text, num))


def row_id(text: Column, num: Column) -> Column:
    """An id cell: a number or numeric text rounded half away from zero to a whole number."""
    return to_decimal(text, num, T.DecimalType(38, 0)).try_cast("long")


def payment_code(text: Column, num: Column) -> Column:
    """Payment code text: as given; a number as decimal text; blank or numeric 0 gives '0'."""
    return (
        F.when(text.isNotNull() & (text != ""), text)
        .when(num.isNull() | (num == 0), F.lit("0"))
        .otherwise(number_text(num))
    )


def parsed_number_columns(i: int, dtype: T.DecimalType, prefix: str = "") -> list[Column]:
    """Helper columns for cell ``i``: the rounded value, blank flag and numeric flag, computed once."""
    t, n = F.col(f"{prefix}t{i}"), F.col(f"{prefix}n{i}")
    return [
        to_decimal(t, n, dtype).alias(f"_v{i}"),
        is_blank(t, n).alias(f"_b{i}"),
        (n.isNotNull() | t.rlike(NUMERIC_TEXT)).alias(f"_ok{i}"),
    ]


def parsed_measure(i: int, dtype: T.DecimalType, blank_as_zero: bool = True) -> Column:
    zero = F.lit(0).cast(dtype) if blank_as_zero else F.lit(None).cast(dtype)
    return F.when(F.col(f"_b{i}"), zero).otherwise(F.col(f"_v{i}"))


def parsed_problem(i: int, blank_allowed: bool) -> Column:
    return (
        F.when(F.col(f"_b{i}"), F.lit(None if blank_allowed else BLANK_VALUE).cast("string"))
        .when(~F.col(f"_ok{i}"), F.lit(BAD_NUMBER))
        .when(F.col(f"_v{i}").isNull(), F.lit(OVERFLOW))
    )
