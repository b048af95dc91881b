"""Assertion helpers and NumPy reference implementations for testing the Spark code."""

import csv
import math
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from pricewright.queries.inputs_sql import LABELLED_CTE
from pricewright.sources.versions import get_current_version

NAN, INF = math.nan, math.inf


def run_sql(sql: str, tables_dir: str) -> pa.Table:
    """Run a DuckDB query against a directory of input tables."""
    with duckdb.connect() as conn:
        for path in Path(tables_dir).glob("*.parquet"):
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return pa.table(conn.sql(sql).arrow())


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and comparing floats with a tolerance."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert len(actual) == len(expected)
    for name, left, right in zip(
        actual.column_names, _sort_table(actual).columns, _sort_table(expected).columns
    ):
        left = left.combine_chunks()
        right = right.combine_chunks()
        if pa.types.is_list(left.type):
            assert left.value_lengths() == right.value_lengths(), name
            left, right = left.flatten(), right.flatten()
        assert left.type == right.type, name
        assert left.is_null() == right.is_null(), name
        if pa.types.is_floating(left.type):
            np.testing.assert_allclose(
                left.fill_null(0),
                right.fill_null(0),
                rtol=1e-8,
                atol=1e-9,
                err_msg=name,
            )
        else:
            assert left.to_pylist() == right.to_pylist(), name


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples in ascending order."""
    columns = list(columns or df.columns)
    return [tuple(row) for row in df.select(columns).orderBy(columns).collect()]


def collect_matrix(df: DataFrame, column: str, *order_by: str) -> np.ndarray:
    """Collect a column as a NumPy array, sorted by `order_by` (`line_no` by default). Nulls become NaN."""
    return np.array(
        df.orderBy(*(order_by or ["line_no"])).toArrow()[column].to_pylist(), float
    )


def read_csv_rows(
    output_dir: Path | str, column_names: list[str] | None = None
) -> list[dict[str, str]]:
    """Read the current version of a CSV output in order. Files without a header require `column_names`."""
    records = []
    for path in sorted(
        Path(get_current_version(SparkSession.active(), str(output_dir))).glob("*.csv")
    ):
        with path.open(newline="", encoding="utf-8") as file:
            records += csv.DictReader(file, column_names)
    return records


def load_training_prices(tables_dir: str) -> np.ndarray:
    """Load the training catalog's labels, ordered by `line_no`."""
    return run_sql(
        f"WITH {LABELLED_CTE} SELECT y FROM labelled ORDER BY line_no", tables_dir
    )["y"].to_numpy()


def relative_smape(actual: np.ndarray, predicted: np.ndarray) -> float:
    """Return SMAPE relative to a baseline that always predicts the median."""
    return reference_smape(actual, predicted) / reference_smape(
        actual, np.median(actual)
    )


def reference_smape(actual: np.ndarray, predicted: np.ndarray | float) -> float:
    denominators = np.abs(actual) + np.abs(predicted)
    return float(
        np.mean(
            200
            * np.abs(actual - predicted)
            / np.where(denominators == 0, 1, denominators)
        )
    )


def reference_ridge(
    features: np.ndarray, labels: np.ndarray, penalty: float = 10.0
) -> tuple[np.ndarray, float]:
    """Return ridge coefficients and intercept, solved by least squares on a penalty-augmented design matrix."""
    num_rows, num_features = features.shape
    design = np.block(
        [
            [features, np.ones((num_rows, 1))],
            [math.sqrt(penalty) * np.eye(num_features), np.zeros((num_features, 1))],
        ]
    )
    solution = np.linalg.lstsq(
        design, np.concatenate([labels, np.zeros(num_features)])
    )[0]
    return solution[:-1], solution[-1]


def reference_isotonic(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct x values and their isotonic fit, repeatedly pooling the remaining prefix with the lowest mean."""
    unique_x, inverse, counts = np.unique(x, return_inverse=True, return_counts=True)
    totals, fitted = np.bincount(inverse, y), []
    while (num_fitted := len(fitted)) < len(unique_x):
        means = totals[num_fitted:].cumsum() / counts[num_fitted:].cumsum()
        fitted += [means.min()] * (means.argmin() + 1)
    return unique_x, np.array(fitted)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def _sort_table(table: pa.Table) -> pa.Table:
    scalar_fields = [
        field for field in table.schema if not pa.types.is_list(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])
