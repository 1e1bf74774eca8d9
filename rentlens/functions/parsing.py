"""Parse raw strings into typed columns. Invalid input returns null instead of raising."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    get,
    length,
    lit,
    lpad,
    ltrim,
    month,
    nvl,
    octet_length,
    regexp_replace,
    replace,
    substring,
    weekday,
    when,
    year,
)

# Spark's casts also accept 'nan', '1d', hexadecimal and '2023-7-4', so validate the format first.
_NUMBER = r"^ *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"
_INTEGER = r"^ *+[+-]?\d++ *+\z"
_DATE = r"^(?!0000)\d{4}-\d\d-\d\d\z"

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

# Deviations, heights and scaled values below this are floating-point noise and count as zero.
ZERO_TOLERANCE = 1e-9


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(value - value == 0, value)


def finite_or_null_sql(expr: str) -> str:
    """Build ``finite_or_null`` as a SQL string, which needs far fewer JVM calls on wide tables."""
    return f"if(({expr}) - ({expr}) = 0, {expr}, NULL)"


def zero_if_negligible(value: Column) -> Column:
    return when(F.abs(value) < ZERO_TOLERANCE, 0.0).otherwise(value)


def parse_number(text: Column) -> Column:
    """Parse ASCII digits with an optional sign, decimal point, exponent and surrounding spaces."""
    return finite_or_null(when(text.rlike(_NUMBER), text.try_cast("double")))


def parse_integer(text: Column) -> Column:
    """Parse a 64-bit integer without precision loss, also accepting forms such as 3.0 and 1e3."""
    digits = regexp_replace(replace(text, lit(".")), r"^[ +0-]+|0* *(?:[eE].*)?\z", "")
    # Values in this range with at most 19 significant digits cast to decimal without rounding.
    fits_decimal = F.abs(parse_number(text)).between(1, 2.0**63) & (
        length(digits) <= 19
    )
    decimal_value = text.try_cast("decimal(38,19)")
    return (
        when(text.rlike(_INTEGER), text.try_cast("bigint"))
        .when(text.rlike(_NUMBER) & (digits == ""), 0)
        .when(
            fits_decimal, when(decimal_value % 1 == 0, decimal_value.try_cast("bigint"))
        )
    )


def parse_money(text: Column) -> Column:
    """Parse an amount such as '$1,200.50' to 1200.5, stripping commas and leading dollar signs."""
    fallback = parse_number(replace(ltrim(text, lit("$")), lit(",")))
    return nvl(_parse_money_fast_path(text), fallback)


def parse_percent(text: Column) -> Column:
    """Parse a percentage such as '95%' to 95.0."""
    return parse_number(replace(text, lit("%")))


def parse_flag(text: Column, otherwise: int | None = None) -> Column:
    """Map exactly 't' to 1, exactly 'f' to 0 and any other value to ``otherwise``."""
    return when(text == "t", 1).when(text == "f", 0).otherwise(otherwise)


def parse_date(text: Column) -> Column:
    """Parse a valid date in strict yyyy-MM-dd format."""
    return when(text.rlike(_DATE), text.try_cast("date"))


def month_label(date: Column) -> Column:
    """Format a date as MM/yyyy for display. The result does not sort chronologically."""
    return concat(
        lpad(month(date).cast("string"), 2, "0"),
        lit("/"),
        lpad(year(date).cast("string"), 4, "0"),
    )


def weekday_number(date: Column) -> Column:
    """Return the ISO weekday number, from 1 (Monday) to 7 (Sunday)."""
    return weekday(date) + 1


def weekday_name(iso_weekday: Column) -> Column:
    """Return the full English name for an ISO weekday number."""
    return get(lit(list(WEEKDAYS)), iso_weekday - 1)


def _parse_money_fast_path(text: Column) -> Column:
    """Parse the standard '$1,200.50' format with an integer cast; return null for other formats.

    Price parsing dominates the cost of a calendar scan, and this fast path halves it. Appending
    a 0 makes the cast fail on trailing whitespace, which it would otherwise ignore.
    """
    byte_length = octet_length(text)
    has_valid_prefix = (text >= "$0") & (text < "$:")
    is_standard_format = (
        has_valid_prefix & (byte_length <= 16) & (substring(text, -3, 1) == ".")
    )
    dollars = replace(substring(text, 2, byte_length - 4), lit(","))
    thousandths = concat(dollars, substring(text, -2, 2), lit("0")).try_cast("bigint")
    return when(is_standard_format, thousandths / 1000)
