"""Exports for users and downstream systems: CSV tables, reject logs and JSON reports."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pricewright.sources import storage
from pricewright.sources.versions import get_current_version, new_version

# Quotes are escaped by doubling. An explicit line separator stops CRLF inside a field from being rewritten as LF.
CSV_OPTIONS = {
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str, header: bool = True) -> None:
    """Write `df` as UTF-8 CSV files to a new version under `path`."""
    with new_version(df.sparkSession, path) as version_dir:
        df.write.options(**CSV_OPTIONS).csv(version_dir, header=header)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read the output of `write_csv`, failing on a malformed record or a header that does not match `schema`."""
    strict_options = {
        "header": True,
        "multiLine": True,
        "enforceSchema": False,
        "mode": "FAILFAST",
    }
    return spark.read.options(**CSV_OPTIONS, **strict_options).csv(
        get_current_version(spark, path), schema
    )


def write_reject_log(rejected_df: DataFrame, path: str) -> None:
    """Write rejected rows as headerless CSV. Skip empty output unless it must supersede an earlier run's log."""
    if storage.exists(rejected_df.sparkSession, path) or not rejected_df.isEmpty():
        write_csv(rejected_df, path, header=False)


def write_json_lines(df: DataFrame, path: str) -> None:
    """Write `df` as JSON Lines to a new version under `path`, omitting null fields."""
    with new_version(df.sparkSession, path) as version_dir:
        df.write.json(version_dir, ignoreNullFields=True)


def to_json(report: dict) -> str:
    """Serialize a nested report as indented JSON."""
    return json.dumps(report, indent=2, ensure_ascii=False)


def write_json_report(spark: SparkSession, report: dict, path: str) -> None:
    """Write a report as a single JSON file."""
    storage.write_bytes(spark, path, to_json(report).encode())
