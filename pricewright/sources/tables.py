"""Parquet I/O for named input tables, job outputs and small tables of fitted state."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pricewright.schemas import TABLE_SCHEMAS
from pricewright.sources import storage
from pricewright.sources.versions import get_current_version, new_version

VECTOR_TYPES = ("array<double>", "array<float>")


def table_path(tables_dir: str, name: str) -> str:
    """Return the path of an input table, which may be a single file or a directory."""
    return f"{tables_dir}/{name}.parquet"


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(tables_dir, name))


def stream_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read an input table as a stream that picks up new files."""
    # The file source only accepts a single file, as well as a directory, when the path is a glob.
    return stream_parquet(
        spark, f"{tables_dir}/{{{name}.parquet}}", TABLE_SCHEMAS[name]
    )


def stream_parquet(
    spark: SparkSession, path: str, schema: str, max_files_per_trigger: int = 1000
) -> DataFrame:
    """Stream Parquet files from a directory and its subdirectories, such as another stream's output batches."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", max_files_per_trigger
    )
    return reader.parquet(get_current_version(spark, path), recursiveFileLookup=True)


def save_table(df: DataFrame, path: str) -> DataFrame:
    """Write a new version of a table and return a DataFrame that reads from it."""
    with new_version(df.sparkSession, path) as version_dir:
        write_parquet(df, version_dir)
    return df.sparkSession.read.schema(df.schema).parquet(version_dir)


def write_parquet(df: DataFrame, path: str) -> None:
    """Write Parquet to a new directory, with options tuned for vector and image columns."""
    df.write.options(**_write_options(df)).parquet(path)


def read_table(spark: SparkSession, path: str, description: str) -> DataFrame:
    """Read the current version of a table. If it is missing, raise with `description` in the message."""
    storage.require_exists(spark, path, description)
    return spark.read.parquet(get_current_version(spark, path))


def load_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read an append-only table, or return an empty DataFrame if it does not exist yet."""
    if storage.exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return create_local_table(spark, [], schema)


def create_local_table(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """Create a small DataFrame of known size, so the optimizer can eliminate joins when it is empty."""
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(struct_type)), struct_type
    )


def save_state(spark: SparkSession, path: str, **columns) -> None:
    """Save fitted state, passed as equal-length columns whose size is bounded by the model's settings."""
    table = pa.table(columns)
    table = table.add_column(0, "pos", pa.array(range(len(table)), pa.int32()))
    save_table(spark.createDataFrame(table), path)


def load_state(spark: SparkSession, path: str) -> pa.Table:
    """Load the state written by `save_state`, preserving row order."""
    return read_table(spark, path, "fitted state").toArrow().sort_by("pos")


def _write_options(df: DataFrame) -> dict:
    """Return Parquet options that skip unhelpful encoding for vector and image columns.

    Their values rarely repeat and images are already compressed, so encoding them only slows the write.
    """
    options = {}
    for name, dtype in df.dtypes:
        if dtype in VECTOR_TYPES:
            options[f"parquet.enable.dictionary#{name}.list.element"] = False
        elif dtype == "binary":
            options[f"parquet.enable.dictionary#{name}"] = False
            options[f"parquet.column.statistics.enabled#{name}"] = False
            options["compression"] = "none"
    return options
