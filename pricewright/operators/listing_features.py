"""Features extracted directly from listing text, in a single projection with no shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, lit

from pricewright.functions.numbers import log_quantity
from pricewright.functions.quantities import (
    is_multipack,
    pack_quantity,
    piece_count,
    volume_ml,
    weight_grams,
)
from pricewright.functions.text import first_token, num_digits, num_words, text_len

TEXT_COL = "catalog_content"

NUMERIC_FEATURES = {
    "text_len": text_len,
    "num_words": num_words,
    "num_digits": num_digits,
    "ipq": pack_quantity,
    "weight_g": weight_grams,
    "volume_ml": volume_ml,
}


def with_numeric_features(
    listings_df: DataFrame, text_col: str = TEXT_COL
) -> DataFrame:
    """Add the `NUMERIC_FEATURES` columns. A feature is null if the text is null or does not mention the quantity."""
    return listings_df.withColumns(
        {name: extract(col(text_col)) for name, extract in NUMERIC_FEATURES.items()}
    )


def with_pack_features(listings_df: DataFrame, text_col: str = TEXT_COL) -> DataFrame:
    """Add `first_token`, `piece_count`, `multipack`, `log_weight` and `log_volume`."""
    content = col(text_col)
    return listings_df.withColumns(
        {
            "first_token": first_token(content),
            "piece_count": piece_count(content),
            "multipack": is_multipack(piece_count(content)),
            "log_weight": log_quantity(weight_grams(content)),
            "log_volume": log_quantity(volume_ml(content)),
        }
    )


def numeric_vector(fill_value: float | None = 0.0) -> Column:
    """Combine the `NUMERIC_FEATURES` columns into one vector, replacing nulls with `fill_value`."""
    return array(
        *(
            coalesce(col(name).cast("double"), lit(fill_value))
            for name in NUMERIC_FEATURES
        )
    )
