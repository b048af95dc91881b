"""Distribution shift between out-of-fold and test price predictions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asinh,
    broadcast,
    col,
    count_if,
    floor,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from pricewright.execution import materialize
from pricewright.functions.numbers import from_log_price
from pricewright.operators.blending import Blend, score

# Prices are sorted within ranges of equal width on an asinh scale. Fewer than 100,000 ranges cover all doubles.
RANGES_PER_UNIT = 64
SIDES = ("oof", "test")


def compute_price_shift(
    oof_df: DataFrame, test_df: DataFrame, blend: Blend
) -> DataFrame:
    """Compare out-of-fold and test prices, rounded to cents, for each model and for the blend.

    Returns the count and mean price of each split, `ks_distance` (the Kolmogorov-Smirnov statistic, or largest
    difference between the two empirical CDFs) and `n_outside` (the number of test prices outside the out-of-fold
    range). Only products scored by every model are included.
    """
    stage_prices = {model: from_log_price(score(model)) for model in blend.weights} | {
        "blend": blend.price()
    }
    counts_df = _count_prices(oof_df, test_df, stage_prices).withColumn(
        "range", floor(asinh("price") * RANGES_PER_UNIT)
    )
    counts_df = materialize(counts_df)
    price = col("price")

    stage_window = Window.partitionBy("stage")
    ranges_df = counts_df.groupBy("stage", "range").agg(
        *(F.sum(split).alias(split) for split in SIDES)
    )
    ranges_df = ranges_df.select(
        "stage",
        "range",
        *(
            (F.sum(split).over(stage_window.orderBy("range")) - col(split)).alias(
                f"below_{split}"
            )
            for split in SIDES
        ),
        *(F.sum(split).over(stage_window).alias(f"n_{split}") for split in SIDES),
    )
    range_window = Window.partitionBy("stage", "range").orderBy("price")
    cumulative_counts = {
        f"up_to_{split}": col(f"below_{split}") + F.sum(split).over(range_window)
        for split in SIDES
    }
    cumulative_df = counts_df.join(
        broadcast(ranges_df), ["stage", "range"]
    ).withColumns(cumulative_counts)

    is_outside_oof_range = (col("oof") == 0) & col("up_to_oof").isin(
        lit(0), col("n_oof")
    )
    has_both_splits = (F.sum("oof") > 0) & (F.sum("test") > 0)
    shift_df = cumulative_df.groupBy("stage").agg(
        *(F.sum(split).alias(f"n_{split}") for split in SIDES),
        *(
            try_divide(F.sum(price * col(split)), F.sum(split)).alias(f"mean_{split}")
            for split in SIDES
        ),
        F.max(
            F.abs(try_divide("up_to_oof", "n_oof") - try_divide("up_to_test", "n_test"))
        ).alias("ks_distance"),
        when(
            has_both_splits, F.sum(when(is_outside_oof_range, col("test")).otherwise(0))
        ).alias("n_outside"),
    )
    stages_df = oof_df.sparkSession.tvf.explode(lit(list(stage_prices))).toDF("stage")
    return stages_df.join(shift_df, "stage", "left").fillna(0, ["n_oof", "n_test"])


def _count_prices(
    oof_df: DataFrame, test_df: DataFrame, stage_prices: dict[str, Column]
) -> DataFrame:
    """Count the out-of-fold and test products per `stage` and `price`."""
    price_structs = [
        struct(lit(name).alias("stage"), F.round(price, 2).alias("price"))
        for name, price in stage_prices.items()
    ]
    oof_prices_df, test_prices_df = (
        scores_df.filter(stage_prices["blend"].isNotNull()).select(
            lit(split).alias("side"), inline(array(*price_structs))
        )
        for split, scores_df in zip(SIDES, (oof_df, test_df))
    )
    count_aggs = (count_if(col("side") == split).alias(split) for split in SIDES)
    return (
        oof_prices_df.union(test_prices_df).groupBy("stage", "price").agg(*count_aggs)
    )
