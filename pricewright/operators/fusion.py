"""Feature fusion: combine feature blocks into one standardised matrix with named features."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat

from pricewright.execution import run_concurrently
from pricewright.operators.pca import Projection, fit_pca
from pricewright.operators.scaling import fit_scaler
from pricewright.sources.feature_store import FeatureMatrix


@dataclass(frozen=True)
class FeatureBlock:
    """A vector of `width` features, or zeros if `vector` is None. Reduced by PCA if wider than `max_width`."""

    prefix: str
    vector: Column | None
    width: int
    max_width: int | None = None

    @property
    def fused_width(self) -> int:
        return min(self.width, self.max_width or self.width)


def make_feature_names(prefix: str, width: int) -> list[str]:
    """Return a `<prefix>_<index>` name for each feature in a block."""
    return [f"{prefix}_{index}" for index in range(width)]


def assemble_features(
    rows: DataFrame,
    passthrough_cols: Sequence[str],
    parts: Sequence[tuple[Column, Sequence[str]]],
) -> FeatureMatrix:
    """Concatenate the `(vector, names)` parts in order into a feature matrix, keeping `passthrough_cols`."""
    features = concat(*(vector.cast("array<double>") for vector, _ in parts))
    return FeatureMatrix(
        rows.select(*passthrough_cols, features.alias("features")),
        [name for _, names in parts for name in names],
    )


def fit_fusion(rows: DataFrame, blocks: Sequence[FeatureBlock]) -> Projection:
    """Fit one linear projection that reduces and standardises all blocks.

    Each block is fitted on all of `rows`, which should be materialized.
    """
    projections = run_concurrently(
        rows.sparkSession, *(partial(_fit_block, rows, block) for block in blocks)
    )
    return Projection.side_by_side(projections)


def fuse_blocks(
    rows: DataFrame,
    passthrough_cols: Sequence[str],
    blocks: Sequence[FeatureBlock],
    projection: Projection,
) -> FeatureMatrix:
    """Apply the fitted `projection` to the blocks, keeping `passthrough_cols`."""
    input_vector = concat(
        *(block.vector for block in blocks if block.vector is not None)
    )
    names = [
        name
        for block in blocks
        for name in make_feature_names(block.prefix, block.fused_width)
    ]
    return FeatureMatrix(
        rows.select(
            *passthrough_cols, projection.apply(input_vector).alias("features")
        ),
        names,
    )


def _fit_block(rows: DataFrame, block: FeatureBlock) -> Projection:
    if block.vector is None:
        return Projection(np.empty(0), np.empty((0, block.fused_width)))
    if block.fused_width == block.width:
        scaler = fit_scaler(rows, block.vector, block.width)
        return Projection(scaler.mean, np.diag(1 / scaler.deviation))
    # PCA already computes each component's variance, so standardising the scores needs no second pass.
    return fit_pca(rows, block.vector, block.width, block.fused_width).standardized()
