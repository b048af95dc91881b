"""Cross-validation fold assignment, stored in a `fold` column.

Rows are ordered by a hash of the seed and the row key, so folds do not depend on partitioning or input order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat_ws,
    conv,
    count_if,
    inline,
    lit,
    md5,
    pmod,
    shiftright,
    struct,
    substring,
    when,
)

from pricewright.execution import task_count
from pricewright.functions.numbers import to_log_price, training_price
from pricewright.operators.bins import quantile_bins
from pricewright.operators.ranking import BUCKET_COL, BUCKETS_PER_TASK, with_row_number

N_FOLDS = 5
SEED = 42


def assign_stratified_folds(
    df: DataFrame,
    target_col: str = "price",
    n_folds: int = N_FOLDS,
    seed: int = SEED,
    key_col: str = "line_no",
) -> DataFrame:
    """Add `y_log`, `price_bin` and `fold`. Fold sizes differ by at most 1, overall and within each bin."""
    price = training_price(col(target_col))
    bins = quantile_bins(df, price, n_folds)
    binned_df = df.withColumns(
        {"y_log": to_log_price(price), "price_bin": bins.assign(price)}
    )
    return _assign_folds_round_robin(
        binned_df, col("price_bin"), n_folds, seed, key_col
    )


def assign_random_folds(
    df: DataFrame, n_folds: int = N_FOLDS, seed: int = SEED, key_col: str = "line_no"
) -> DataFrame:
    """Add `fold` without stratification. Fold sizes differ by at most 1."""
    return _assign_folds_round_robin(df, lit(0), n_folds, seed, key_col)


def assign_product_folds(df: DataFrame, n_folds: int = N_FOLDS) -> DataFrame:
    """Add `fold` based on the product ID. Needs no pass over the data and keeps a product's listings in one fold."""
    return df.withColumn("fold", pmod("sample_id", lit(n_folds)).cast("int"))


def split_by_fold(df: DataFrame, fold: int) -> tuple[DataFrame, DataFrame]:
    """Return the training and validation sets for `fold`. Rows with a null fold are excluded from both."""
    return df.filter(col("fold") != fold), df.filter(col("fold") == fold)


def summarize_folds(
    df: DataFrame, target_col: str = "price", n_folds: int = N_FOLDS
) -> DataFrame:
    """Compute the size, mean price and mean log price of each fold's training and validation sets in one pass."""

    def aggregate_split(fold: int, split_name: str, in_split: Column) -> Column:
        return struct(
            lit(fold).alias("fold"),
            lit(split_name).alias("side"),
            count_if(in_split).alias("n_rows"),
            avg(when(in_split, col("price"))).alias("mean_price"),
            avg(when(in_split, col("y_log"))).alias("mean_log"),
        )

    split_aggs = [
        aggregate_split(fold, "fit", col("fold") != fold) for fold in range(n_folds)
    ]
    split_aggs += [
        aggregate_split(fold, "validation", col("fold") == fold)
        for fold in range(n_folds)
    ]
    price = training_price(col(target_col))
    prices_df = df.select(
        "fold", price.alias("price"), to_log_price(price).alias("y_log")
    )
    return prices_df.agg(array(*split_aggs).alias("sides")).select(inline("sides"))


def _assign_folds_round_robin(
    df: DataFrame, stratum: Column, n_folds: int, seed: int, key_col: str
) -> DataFrame:
    """Order rows by stratum and then by a seeded hash of the key, and assign folds round-robin."""
    key_hash = md5(concat_ws(":", lit(seed), key_col))
    buckets_per_stratum = BUCKETS_PER_TASK * task_count(df.sparkSession)
    hash_bucket = shiftright(
        conv(substring(key_hash, 1, 8), 16, 10).cast("bigint") * buckets_per_stratum, 32
    )
    bucketed_df = df.withColumn(
        BUCKET_COL, (stratum * buckets_per_stratum + hash_bucket).cast("int")
    )
    numbered_df = with_row_number(bucketed_df, [key_hash, key_col], "fold")
    return numbered_df.withColumn("fold", (col("fold") % n_folds).cast("int"))
