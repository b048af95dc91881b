"""Extract pack sizes, weights and volumes from listing text.

Each rule matches the leftmost number followed by one of its units. Units match as prefixes, so
"5 lb" is parsed as five litres and "64GB" as 64 grams. The models are trained on exactly these values, so
making a rule stricter requires retraining them.
"""

from itertools import chain

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    create_map,
    lit,
    lower,
    regexp_extract,
    regexp_substr,
    try_element_at,
)

from pricewright.functions.numbers import finite_or_default
from pricewright.functions.text import WHITESPACE_PATTERN, extract_number_phrases

# Unit patterns, and conversion factors to grams or millilitres.
PACK_UNITS = "pcs|pack|x|unit"
PIECE_UNITS = "[pP][cC]|pack"
GRAMS_PER_UNIT = {"kg": 1000.0, "g": 1.0, "oz": 28.3495}
MILLILITRES_PER_UNIT = {"ml": 1.0, "l": 1000.0, "fl oz": 29.5735}

# Anchoring at the start of a digit run and using possessive quantifiers (no backtracking) keeps matching linear.
WHOLE_NUMBER_PATTERN = r"[0-9](?<![0-9]{2})[0-9]*+"
DECIMAL_NUMBER_PATTERN = WHOLE_NUMBER_PATTERN + r"(?:\.[0-9]++)?+"
OPTIONAL_WHITESPACE_PATTERN = f"{WHITESPACE_PATTERN}*+"


def pack_quantity(text: Column) -> Column:
    """Extract the items per pack, as in "6 Pack", "3 pcs", "2x" or "4 units"; null if there is no match."""
    return _extract_count(lower(extract_number_phrases(text)), PACK_UNITS)


def piece_count(text: Column) -> Column:
    """Extract a stricter pack size, matching only case-insensitive "pc" or lowercase "pack"; defaults to 1."""
    return coalesce(_extract_count(extract_number_phrases(text), PIECE_UNITS), lit(1))


def is_multipack(num_pieces: Column) -> Column:
    """Return 1 if there is more than one piece, otherwise 0."""
    return (num_pieces > 1).cast("int")


def weight_grams(text: Column) -> Column:
    """Extract the first weight and convert it to grams; null if there is no match."""
    return _extract_measurement(text, GRAMS_PER_UNIT)


def volume_ml(text: Column) -> Column:
    """Extract the first volume and convert it to millilitres; null if there is no match."""
    return _extract_measurement(text, MILLILITRES_PER_UNIT)


def _extract_count(text: Column, unit_pattern: str) -> Column:
    return regexp_substr(
        text,
        lit(
            f"{WHOLE_NUMBER_PATTERN}(?={OPTIONAL_WHITESPACE_PATTERN}(?:{unit_pattern}))"
        ),
    ).try_cast("bigint")


def _extract_measurement(text: Column, unit_factors: dict[str, float]) -> Column:
    unit_pattern = "|".join(unit_factors)
    phrase = regexp_extract(
        lower(extract_number_phrases(text)),
        f"{DECIMAL_NUMBER_PATTERN}{OPTIONAL_WHITESPACE_PATTERN}(?:{unit_pattern})",
        0,
    )
    amount = regexp_substr(phrase, lit("[0-9.]+")).cast("double")
    factor_map = create_map(*map(lit, chain.from_iterable(unit_factors.items())))
    return finite_or_default(
        amount * try_element_at(factor_map, regexp_extract(phrase, unit_pattern, 0))
    )
