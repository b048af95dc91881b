"""Data quality audit of a catalog and its image directory."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from pricewright.execution import run_concurrently, materialize
from pricewright.functions.numbers import finite_or_default
from pricewright.operators.coverage import (
    compute_file_coverage,
    missing_links,
    shared_files,
    with_image_file,
)
from pricewright.operators.delivery_profile import nest_profiles, profile_deliveries
from pricewright.operators.profiling import duplicate_counts, scalar_statistics
from pricewright.operators.quantiles import exact_median
from pricewright.sources.exports import write_csv, write_json_lines, write_json_report


def profile_catalog(catalog_df: DataFrame, files_df: DataFrame) -> dict:
    """Return the data quality report as a nested dict.

    `files_df` must have a `file_name` column. Sections that depend on missing catalog columns are skipped.
    """
    content_df = catalog_df.drop("line_no")
    actions = [
        lambda: {"columns": content_df.columns} | scalar_statistics(content_df),
        lambda: duplicate_counts(catalog_df),
        lambda: {"local_image_count_walk": files_df.count()},
    ]
    if "price" in catalog_df.columns:
        actions.append(
            lambda: {
                "price_median": exact_median(
                    catalog_df, finite_or_default(col("price"))
                )
            }
        )
    if "image_link" in catalog_df.columns:
        actions.append(
            lambda: compute_file_coverage(with_image_file(catalog_df), files_df)
        )
    sections = run_concurrently(catalog_df.sparkSession, *actions)
    return {name: value for section in sections for name, value in section.items()}


def audit_catalog(catalog_df: DataFrame, files_df: DataFrame, output_dir: str) -> dict:
    """Write `report.json` and the `missing_links` and `shared_files` issue lists, and return the report."""
    actions = [lambda: profile_catalog(catalog_df, files_df)]
    if "image_link" in catalog_df.columns:
        links_df = with_image_file(catalog_df)
        output_cols = [
            name
            for name in ("sample_id", "image_link", "image_file")
            if name in links_df.columns
        ]
        actions.append(
            lambda: write_csv(
                missing_links(links_df, files_df).select(output_cols),
                f"{output_dir}/missing_links",
            )
        )
        actions.append(
            lambda: write_csv(shared_files(links_df), f"{output_dir}/shared_files")
        )
    report, *_ = run_concurrently(catalog_df.sparkSession, *actions)
    write_json_report(catalog_df.sparkSession, report, f"{output_dir}/report.json")
    return report


def audit_deliveries(records_df: DataFrame, output_dir: str) -> DataFrame:
    """Write one nested profile per delivered file as JSON Lines, and return the profiles as a flat DataFrame."""
    profiles_df = materialize(profile_deliveries(records_df))
    write_json_lines(nest_profiles(profiles_df), output_dir)
    return profiles_df
