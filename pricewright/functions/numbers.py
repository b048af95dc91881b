"""Numeric parsing and cleaning, and the log transform applied to prices for training."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, expm1, lit, log1p, nanvl, when

PRICE_FLOOR = 0.01

# Spark's casts also accept "Infinity", "1d" and hexadecimal, so strings are validated before casting.
INTEGER_PATTERN = r"\A *+[+-]?[0-9]++ *+\z"
DECIMAL_PATTERN = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"


def is_finite(value: Column) -> Column:
    """Return whether `value` is finite, or null for null. NaN is false because Spark orders it above infinity."""
    return F.abs(value) < math.inf


def finite_or_default(value: Column, default: float | None = None) -> Column:
    """Return `value` if it is finite, otherwise `default`."""
    return when(is_finite(value), value).otherwise(default)


def coerce_numeric(text: Column) -> Column:
    """Parse a decimal string as a finite double, returning null for invalid input."""
    return finite_or_default(when(text.rlike(DECIMAL_PATTERN), text).cast("double"))


def coerce_integer(text: Column) -> Column:
    """Parse a string as a 64-bit integer, returning null for invalid input."""
    return when(text.rlike(INTEGER_PATTERN), text).try_cast("bigint")


def training_price(price: Column) -> Column:
    """Return the training label, replacing null, non-finite and negative prices with 0."""
    return when((price > 0) & (price < math.inf), price).otherwise(0.0)


def floor_price(price: Column, floor: float = PRICE_FLOOR) -> Column:
    """Clip a price to a minimum of `floor`. Unlike `greatest`, this preserves nulls."""
    return when(price < floor, floor).otherwise(price)


def to_log_price(price: Column) -> Column:
    """Return ln(1 + price)."""
    return log1p(price)


def from_log_price(log_price: Column) -> Column:
    """Convert a log price back to a price; the inverse of `to_log_price`."""
    return expm1(log_price)


def log_quantity(quantity: Column) -> Column:
    """Log-transform a skewed weight or volume, treating null as 0."""
    return to_log_price(coalesce(quantity, lit(0.0)))


def smape(actual: Column, predicted: Column, use_log: bool = False) -> Column:
    """Return an aggregate expression for the symmetric mean absolute percentage error, from 0 to 200.

    The error is 0 when both values are 0, and maximal when the prediction has overflowed.
    With `use_log`, both inputs are first converted back from the log scale.
    """
    if use_log:
        actual = from_log_price(actual)
        predicted = from_log_price(predicted)
    relative_error = F.abs(predicted - actual) / (F.abs(predicted) + F.abs(actual))
    return 200 * avg(
        when(predicted == actual, 0.0).otherwise(nanvl(relative_error, lit(1.0)))
    )
