"""Lookup joins on skewed keys, where one value (e.g. a placeholder image URL or a house brand) may dominate.

Adaptive query execution splits a skewed partition only if both join sides come directly from a shuffle. Lookup
tables are nearly always aggregated by the join key first, which prevents this, so hot keys are salted instead.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, explode, lit, pmod, sequence, when

from pricewright.execution import coalesce_splits, task_count

MAX_SALTS = 2048
MIN_SKETCH_ITEMS = 3000
# Keys with fewer rows than this are too small to slow down a task, regardless of their share of the table.
MIN_HOT_ROWS = 100


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    spread_by: str,
    how: str = "left",
) -> DataFrame:
    """Join `df` to `lookup_df`, which has one row per `join_key`, salting hot keys to split them across tasks.

    `spread_by` is a column that distinguishes rows with the same key. Salts are derived from it deterministically,
    so a retried task sends each row to the same partition.
    """
    hot_keys = find_hot_keys(df, join_key)
    if not hot_keys:
        return df.join(lookup_df, join_key, how)
    n_salts = min(4 * task_count(df.sparkSession), MAX_SALTS)
    is_hot = col(join_key).isin([value for value in hot_keys if value is not None])
    row_salt = when(
        is_hot | col(join_key).isNull(), pmod(F.hash(spread_by), lit(n_salts))
    ).otherwise(0)
    exploded_salts = explode(sequence(lit(0), when(is_hot, n_salts - 1).otherwise(0)))
    joined_df = df.withColumn("_salt", row_salt).join(
        lookup_df.withColumn("_salt", exploded_salts), [join_key, "_salt"], how
    )
    return joined_df.drop("_salt")


def find_hot_keys(df: DataFrame, key_col: str) -> list:
    """Return the values of `key_col`, including null, that each have more than half the rows of an average task."""
    # Fewer than this many keys can exceed the threshold, so the top-k sketch has room for all of them.
    max_hot_keys = 2 * task_count(df.sparkSession)
    top_keys = call_function(
        "approx_top_k",
        col(key_col),
        lit(max_hot_keys),
        lit(max(8 * max_hot_keys, MIN_SKETCH_ITEMS)),
    )
    n_rows, candidates = (
        coalesce_splits(df.select(key_col)).agg(F.count("*"), top_keys).first()
    )
    threshold = max(n_rows / max_hot_keys, MIN_HOT_ROWS)
    return [value for value, count in candidates if count > threshold]
