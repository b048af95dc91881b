"""Image download queries that replay recorded HTTP responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pricewright.execution import make_scratch_path
from pricewright.operators import fetching
from pricewright.plans.downloads import download_pictures, fetch_catalog_links
from pricewright.queries.inputs import build_replay_transport, load_training_catalog
from pricewright.sources.picture_store import PictureTable
from pricewright.sources.tables import load_table, table_path


def fetch_unique_links(spark: SparkSession, tables: str) -> DataFrame:
    """Fetch each distinct training catalog URL once, store the response bodies, and return each URL's outcome."""
    output_dir = make_scratch_path(spark, "bodies")
    return fetch_catalog_links(
        load_training_catalog(spark, tables),
        output_dir,
        build_replay_transport(spark, tables),
    ).drop("body")


def pending_downloads(spark: SparkSession, tables: str) -> DataFrame:
    """Return the image files that a resumed download still has to fetch."""
    return fetching.pending_downloads(
        load_training_catalog(spark, tables), load_table(spark, tables, "image_files")
    )


def download_product_images(spark: SparkSession, tables: str) -> DataFrame:
    """Download the training catalog's missing images and return the outcome for each required file."""
    return _run_download(spark, tables, make_scratch_path(spark, "pictures"), attempt=1)


def download_second_run(spark: SparkSession, tables: str) -> DataFrame:
    """Run the download twice against the same store and return the retry outcome of each first-run failure."""
    output_dir = make_scratch_path(spark, "pictures")
    first_run_df = _run_download(spark, tables, output_dir, attempt=1).select(
        "file_name", col("reason").alias("first_reason")
    )
    retried_df = _run_download(spark, tables, output_dir, attempt=2).filter(
        col("outcome") != "present"
    )
    return retried_df.join(first_run_df.dropna(), "file_name", "left").select(
        "file_name",
        "sample_id",
        "image_link",
        "first_reason",
        "outcome",
        "reason",
        "n_bytes",
    )


def download_failures_by_host(spark: SparkSession, tables: str) -> DataFrame:
    """Count the URLs and listings affected by download failures, grouped by host and failure reason."""
    return fetching.failures_by_host(
        load_training_catalog(spark, tables), build_replay_transport(spark, tables)
    )


def _run_download(
    spark: SparkSession, tables: str, output_dir: str, attempt: int
) -> DataFrame:
    store = PictureTable(
        spark, f"{output_dir}/store", earlier=table_path(tables, "image_files")
    )
    transport = build_replay_transport(spark, tables, attempt)
    return download_pictures(
        load_training_catalog(spark, tables),
        store,
        transport,
        f"{output_dir}/failed_downloads",
    )
