"""Settlement prices and unit conversions as native Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from curveworks.functions.text import DECIMAL_PATTERN

# Gallons in one barrel; per-barrel prices are divided by it.
GALLONS_PER_BARREL = 42.0


def to_price(text: Column) -> Column:
    """Quoted price text to a double.

    Only text that reads as a decimal number converts (sign, digits, an
    optional fraction or leading point, an optional exponent, surrounding
    white space allowed). The dash, null, empty text, NaN, infinity and any
    other text give null, never NaN.
    """
    trimmed = F.regexp_replace(text, r"^\s+|\s+$", "")
    return F.when(text.rlike(DECIMAL_PATTERN), trimmed.try_cast("double"))


def barrel_to_gallon(price: Column) -> Column:
    """Per-barrel price to per-gallon price, unrounded."""
    return price / F.lit(GALLONS_PER_BARREL)
