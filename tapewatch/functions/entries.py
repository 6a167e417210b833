"""Parsing and validation of the ``[price, quantity]`` entries in depth events."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tapewatch.functions.numbers import (
    PRICE_LIMIT,
    parse_double,
    parse_number,
    to_price,
)

LOTS_PER_UNIT = 100
QUANTITY_LIMIT = 1e11


def parse_entry(entry: Column) -> Column:
    """Parse an entry into a struct of the raw price ``text`` and the numeric ``price`` and ``quantity``."""
    price_text = F.get(entry, 0)
    return F.struct(
        price_text.alias("text"),
        parse_double(price_text).alias("price"),
        parse_double(F.get(entry, 1)).alias("quantity"),
    )


def is_valid_entry(parsed: Column) -> Column:
    """Check that a parsed entry's values are in range and its rounded price is positive."""
    price = parsed["price"]
    is_positive = F.when(price >= 1e-8, True).when(
        price >= 1e-9, to_price(parsed["text"]) > 0
    )
    return (
        (F.abs(parsed["quantity"]) < QUANTITY_LIMIT)
        & (price < PRICE_LIMIT)
        & is_positive
    )


def entry_lots(parsed: Column) -> Column:
    """Convert the quantity to lots, rounding half to even. Negative or tiny values become 0, which deletes a level."""
    return F.greatest(F.rint(parsed["quantity"] * LOTS_PER_UNIT), F.lit(0.0)).cast(
        "long"
    )


def mean_quantity(side: Column) -> Column:
    """Return the mean of a side's positive quantities, or 1 if there are none."""
    quantities = F.filter(
        F.transform(side, lambda entry: parse_number(F.get(entry, 1))), lambda q: q > 0
    )
    return F.aggregate(
        quantities,
        F.struct(F.lit(0.0).alias("total"), F.lit(0).alias("count")),
        lambda acc, q: F.struct(
            (acc["total"] + q).alias("total"), (acc["count"] + 1).alias("count")
        ),
        lambda acc: F.coalesce(F.try_divide(acc["total"], acc["count"]), F.lit(1.0)),
    )
