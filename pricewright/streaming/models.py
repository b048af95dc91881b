"""Streaming jobs for price models: early-stopping monitoring and scoring of new listings."""

from collections.abc import Iterator
from functools import cached_property

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from pricewright.execution import materialize, make_scratch_path, repartition_if_small
from pricewright.functions.numbers import is_finite
from pricewright.operators.alignment import get_latest_vectors, filter_valid_vectors
from pricewright.operators.early_stopping import FIT, PATIENCE, decide
from pricewright.plans.linear_pricing import LinearPricer
from pricewright.plans.repricing import MultimodalPricer
from pricewright.sources.tables import save_table
from pricewright.streaming.job import StreamJob, deduplicate_within_partitions
from pricewright.streaming.sinks import AppendTable, UpsertTable

DECISION_SCHEMA = "run_id bigint, model string, fold int, best_round int, best_rmse double, stop_round int"
ROUNDS_STATE_SCHEMA = "round_nos array<int>, losses array<double>"
PREDICTION_SCHEMA = "line_no bigint, sample_id bigint, has_image boolean, price double"


class EarlyStopping(StreamJob):
    """Update the best round and early-stopping decision for each model fit as losses are logged.

    A late-arriving round can invalidate any earlier decision, so all rounds of a fit are kept in state. Each
    micro-batch reads and re-evaluates only the fits it contains, regardless of the total log size.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, base_dir: str, patience: int = PATIENCE):
        super().__init__(spark, base_dir)
        self.patience = patience
        self.decisions = UpsertTable(
            spark,
            f"{base_dir}/decisions",
            f"{DECISION_SCHEMA}, batch_id bigint",
            _get_latest_decisions,
        )

    def transform(self, source_df: DataFrame) -> DataFrame:
        patience = self.patience

        def update_state(
            fit_key: tuple, pdf_iter: Iterator[pd.DataFrame], state: GroupState
        ) -> Iterator[pd.DataFrame]:
            rounds = set(zip(*state.get)) if state.exists else set()
            for pdf in pdf_iter:
                rounds.update(zip(pdf["round_no"].tolist(), pdf["val_rmse"].tolist()))
            state.update(tuple(map(list, zip(*rounds))))
            columns = [*FIT, "best_round", "best_rmse", "stop_round"]
            yield pd.DataFrame(
                [(*fit_key, *decide(sorted(rounds), patience))],
                columns=columns,
                dtype=object,
            )

        losses_df = source_df.where(is_finite(col("val_rmse"))).select(
            *FIT, "round_no", "val_rmse"
        )
        grouped_by_fit = deduplicate_within_partitions(losses_df).groupBy(*FIT)
        return grouped_by_fit.applyInPandasWithState(
            update_state,
            DECISION_SCHEMA,
            ROUNDS_STATE_SCHEMA,
            self.output_mode,
            GroupStateTimeout.NoTimeout,
        )

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        # Streaming state only advances when the batch is consumed, so materialize it even on replay.
        self.decisions.upsert(
            materialize(batch_df).withColumn("batch_id", lit(batch_id).cast("bigint")),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.decisions.read().drop("batch_id")


class PriceScoring(StreamJob):
    """Append a predicted price for each incoming listing, using a fitted pricer and a table of image vectors."""

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        pricer: LinearPricer | MultimodalPricer,
        image_vectors: DataFrame,
    ):
        super().__init__(spark, base_dir)
        self.pricer = pricer
        self.image_vectors = image_vectors
        self.table = AppendTable(spark, f"{base_dir}/prices", PREDICTION_SCHEMA)

    @cached_property
    def product_vectors(self) -> DataFrame:
        """The latest valid vector per product, computed once for all batches. Unique keys prevent join skew."""
        latest_df = get_latest_vectors(
            filter_valid_vectors(self.image_vectors, self.pricer.image_width)
        )
        return save_table(latest_df, make_scratch_path(self.spark, "product-vectors"))

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_vectors_df = self.product_vectors.join(
            batch_df.select("sample_id").distinct(), "sample_id", "left_semi"
        )
        self.table.append(
            self.pricer.price(repartition_if_small(batch_df), batch_vectors_df),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.table.read()


def _get_latest_decisions(decisions_df: DataFrame) -> DataFrame:
    latest_cols = [
        max_by(name, "batch_id").alias(name) for name in decisions_df.drop(*FIT).columns
    ]
    return decisions_df.groupBy(*FIT).agg(*latest_cols)
