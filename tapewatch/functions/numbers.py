"""Numeric parsing, fixed-point prices, safe division and deterministic random sampling."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

PRICE_TYPE = "decimal(20,8)"
PRICE_LIMIT = 1e11

# Tasks represent prices as integer ticks. Ticks are offset from the middle of the price range,
# because the highest prices would otherwise overflow a signed 64-bit integer.
TICKS_PER_UNIT = 10**8
TICK_ORIGIN = 5 * 10**18

MICROS_PER_DAY = 86_400_000_000

DECIMAL_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"


def parse_double(text: Column, padding: str = " ") -> Column:
    """Parse an ASCII decimal string as a double. Return infinity on overflow and null for invalid input.

    A plain cast would also accept ``NaN``, ``inf``, ``1f`` and hexadecimal.
    """
    return F.when(
        text.rlike(rf"\A{padding}*+{DECIMAL_PATTERN}{padding}*+\z"), text.cast("double")
    )


def parse_number(text: Column, padding: str = " ") -> Column:
    """Parse an ASCII decimal string as a finite double, else null. ``padding`` is a regex for one padding character."""
    return F.when(
        F.abs(parse_double(text, padding)) < float("inf"), text.cast("double")
    )


def to_price(value: Column) -> Column:
    """Round half up to eight decimal places, so floating-point error and formatting never split a price level."""
    return value.try_cast(PRICE_TYPE)


def to_ticks(price: Column) -> Column:
    return (price * TICKS_PER_UNIT - TICK_ORIGIN).cast("long")


def double_to_ticks(value: Column) -> Column:
    """Compute ``to_ticks(to_price(value))``, using decimals only for very large prices or those near a rounding tie."""
    scaled = value * TICKS_PER_UNIT
    rounded = F.rint(scaled)
    use_fast_path = (scaled < 1e15) & (F.abs(scaled - rounded) < 0.25)
    return F.when(use_fast_path, rounded.cast("long") - TICK_ORIGIN).otherwise(
        to_ticks(to_price(value))
    )


def from_ticks(ticks: Column) -> Column:
    return (
        (ticks.cast("decimal(20,0)") + TICK_ORIGIN) * F.lit(1 / Decimal(TICKS_PER_UNIT))
    ).cast(PRICE_TYPE)


def six_decimals(value: Column) -> Column:
    """Format a non-negative value in fixed-point notation with six decimals, rounding its exact binary value."""
    millionths = F.rint(value * 1e6)
    use_fast_path = (value < 1e8) & (F.abs(value * 1e6 - millionths) < 0.25)
    # format_number is slow and keeps only 17 digits, so format the fractional part of large values separately.
    integer_part = F.floor(value)
    large_value_text = F.concat(
        integer_part.cast("string"),
        F.substring(F.format_number(value - integer_part, 6), 2, 7),
    )
    return (
        F.when(
            use_fast_path,
            (
                millionths.cast("long").cast("decimal(18,0)") * F.lit(Decimal("1e-6"))
            ).cast("string"),
        )
        .when(value.between(2**33, 2**62), large_value_text)
        .otherwise(F.replace(F.format_number(value, 6), F.lit(",")))
    )


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the result is undefined."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def percent(part: Column, total: Column) -> Column:
    return F.round(safe_divide(100 * part, total), 4)


def imbalance(bid: Column, ask: Column) -> Column:
    """Return the volume imbalance, from 0 for equal volumes to 1 when all volume is on one side."""
    return safe_divide(F.abs(bid - ask), bid + ask)


def utc_day(timestamp: Column) -> Column:
    """Return the UTC date, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(timestamp) / MICROS_PER_DAY).cast("int")
    )


def draw(seed: int, salt: str, *keys: Column | str) -> Column:
    """Hash the arguments to a deterministic uniform value in [0, 1). Unlike ``rand``, it is partition-independent."""
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), F.lit(salt), *keys), 11
    ) / float(2**53)


def integer_between(uniform: Column, low: Column | int, high: Column | int) -> Column:
    """Map a uniform value from ``draw`` to an integer between ``low`` and ``high``, inclusive."""
    return F.floor(uniform * (high - low + 1)) + low
