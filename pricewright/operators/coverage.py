"""Check which listings have a stored image file."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from pricewright.functions.links import image_file_name, url_basename
from pricewright.operators.lookup import lookup
from pricewright.sources.folders import select_files
from pricewright.sources.picture_store import BY_ID, BY_LINK


def with_image_file(listings: DataFrame, file_name: Column | None = None) -> DataFrame:
    """Add `image_file`, the expected file name. Defaults to the basename of `image_link`."""
    return listings.withColumn(
        "image_file",
        url_basename(col("image_link")) if file_name is None else file_name,
    )


def flag_local_files(listings: DataFrame, files: DataFrame, flag_col: str) -> DataFrame:
    """Add a boolean column `flag_col` that is true if the listing's `image_file` matches a `file_name` in `files`."""
    file_names = _distinct_file_names(files).withColumn(flag_col, lit(True))
    return lookup(listings, file_names, "image_file", spread_by="line_no").fillna(
        {flag_col: False}
    )


def flag_stored_images(listings: DataFrame, store_files: DataFrame) -> DataFrame:
    """Add `exists_by_link` and `exists_by_id`, one flag for each of the image store's naming schemes."""
    flagged_df = flag_local_files(
        with_image_file(listings), select_files(store_files, BY_LINK), "exists_by_link"
    )
    id_file_name = image_file_name(col("sample_id"), col("image_link"))
    files_by_id = select_files(store_files, BY_ID, recursive=False)
    return flag_local_files(
        with_image_file(flagged_df, id_file_name), files_by_id, "exists_by_id"
    ).drop("image_file")


def missing_links(listings: DataFrame, files: DataFrame) -> DataFrame:
    """Return the listings whose `image_file` is not in `files`, including those without a link."""
    return lookup(
        listings,
        _distinct_file_names(files),
        "image_file",
        spread_by="line_no",
        how="left_anti",
    )


def count_file_references(listings: DataFrame) -> DataFrame:
    """Count listings per file as `(image_file, n_rows)`. Listings with a null `image_file` form one group."""
    return listings.groupBy("image_file").agg(count("*").alias("n_rows"))


def shared_files(listings: DataFrame) -> DataFrame:
    """Return the file names referenced by more than one listing."""
    return count_file_references(listings).filter(
        col("image_file").isNotNull() & (col("n_rows") > 1)
    )


def compute_file_coverage(listings: DataFrame, files: DataFrame) -> dict[str, int]:
    """Count the distinct file names referenced, and the listings with and without a local file."""
    file_names = _distinct_file_names(files).withColumn("found", lit(True))
    reference_counts = count_file_references(listings).join(
        file_names, "image_file", "left"
    )
    totals = reference_counts.agg(
        count("image_file").alias("csv_image_unique_filenames"),
        F.sum(when(col("found"), col("n_rows"))).alias("csv_rows_with_local_file"),
        F.sum(when(col("found").isNull(), col("n_rows"))).alias(
            "csv_rows_missing_local_file"
        ),
    )
    return totals.fillna(0).first().asDict()


def _distinct_file_names(files: DataFrame) -> DataFrame:
    return files.select(col("file_name").alias("image_file")).distinct()
