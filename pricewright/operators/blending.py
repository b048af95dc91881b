"""Blend per-model predictions, stored in `log_<model>` columns, into a single price."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, avg, col, count, posexplode

from pricewright.functions.numbers import (
    finite_or_default,
    floor_price,
    from_log_price,
    smape,
)
from pricewright.sources.tables import load_state, save_state

MODELS = ("a", "b", "c")


def score(model: str) -> Column:
    """Return a model's predicted log price, or null if it is not finite."""
    return finite_or_default(col(f"log_{model}"))


def filter_complete_scores(oof: DataFrame, models: Sequence[str] = MODELS) -> DataFrame:
    """Return the distinct out-of-fold rows scored by every model, filling missing `price_true` values with 0."""
    for model in models:
        oof = oof.filter(score(model).isNotNull())
    return oof.withColumn(
        "price_true", finite_or_default(col("price_true"), 0.0)
    ).distinct()


def average_fold_predictions(
    scores: DataFrame, models: Sequence[str] = MODELS
) -> DataFrame:
    """Average each model's finite fold predictions per product on the log scale, and add `n_folds`."""
    means = [avg(score(model)).alias(f"log_{model}") for model in models]
    return (
        scores.distinct()
        .groupBy("sample_id")
        .agg(count("*").cast("int").alias("n_folds"), *means)
    )


def blend_log_mean(scores: DataFrame, models: Sequence[str]) -> DataFrame:
    """Add the mean log prediction `log_ens` and the price-scale predictions `price_<model>` and `price_ens`."""
    mean = sum(map(score, models)) / len(models)
    prices = {f"price_{model}": from_log_price(score(model)) for model in models}
    return scores.withColumns(
        {"log_ens": mean, **prices, "price_ens": from_log_price(mean)}
    )


@dataclass(frozen=True)
class Blend:
    """Per-model ensemble weights, applied on the price scale."""

    weights: dict[str, float]

    def raw_price(self) -> Column:
        """Return the weighted sum of model prices, or null if any model has no score, even one with weight 0."""
        terms = (
            weight * from_log_price(score(model)) if weight else 0.0 * score(model)
            for model, weight in self.weights.items()
        )
        return sum(terms)

    def price(self) -> Column:
        """Return the blended price, clamped to the price floor."""
        return floor_price(self.raw_price())

    def save(self, spark: SparkSession, path: str) -> None:
        save_state(
            spark, path, model=list(self.weights), weight=list(self.weights.values())
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Blend":
        state = load_state(spark, path).to_pydict()
        return cls(dict(zip(state["model"], state["weight"])))


@dataclass(frozen=True)
class BlendSearchResult:
    """Candidate blends in ascending order of their weights, and the SMAPE of each."""

    blends: list[Blend]
    smapes: list[float | None]

    @property
    def best(self) -> Blend:
        """The first blend with the lowest SMAPE. Rounding prevents floating-point summation order from breaking ties."""
        rounded = [
            math.inf if value is None else round(value, 10) for value in self.smapes
        ]
        return self.blends[rounded.index(min(rounded))]

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return one row per candidate, with columns `w_<model>`, `smape` and `is_best`."""
        weights = {
            f"w_{model}": [blend.weights[model] for blend in self.blends]
            for model in self.best.weights
        }
        is_best = [blend == self.best for blend in self.blends]
        table = pa.table(
            weights | {"smape": pa.array(self.smapes, pa.float64()), "is_best": is_best}
        )
        return spark.createDataFrame(table)


def search_blend_weights(
    oof: DataFrame, models: Sequence[str] = MODELS, steps: int = 4
) -> BlendSearchResult:
    """Grid search all weights that are multiples of 1 / `steps` and sum to 1, in a single aggregation."""
    grid = [
        parts
        for parts in product(range(steps + 1), repeat=len(models))
        if sum(parts) == steps
    ]
    blends = [
        Blend({model: part / steps for model, part in zip(models, parts)})
        for parts in grid
    ]
    prices_df = oof.select(
        "price_true", posexplode(array(*(blend.raw_price() for blend in blends)))
    )
    smape_by_position = dict(
        prices_df.groupBy("pos").agg(smape(col("price_true"), col("col"))).collect()
    )
    return BlendSearchResult(
        blends, [smape_by_position.get(position) for position in range(len(blends))]
    )
