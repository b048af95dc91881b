"""DuckDB reference SQL for the catalog audit queries."""

from pricewright.queries.inputs_sql import BASE_NAME, EXTENSION, LISTINGS_CTE

_LINK_FILES_CTE = """link_files AS (
    SELECT regexp_extract(file_path, '[^/]*$') AS name FROM image_files WHERE starts_with(file_path, 'by_link/')
)"""

_AUDIT_CTES = f"""finite AS (
    SELECT * REPLACE (CASE WHEN isfinite(price) THEN price END AS price), {BASE_NAME} AS image_file
    FROM catalog_train
),
audited AS (
    SELECT *, count(*) OVER (PARTITION BY sample_id, catalog_content, image_link, price, brand) AS copies
    FROM finite
)"""

CATALOG_CSV_EXPORT = """
SELECT line_no, sample_id, nullif(catalog_content, '') AS catalog_content, nullif(image_link, '') AS image_link,
       CASE WHEN isfinite(price) THEN price END AS price, nullif(brand, '') AS brand
FROM catalog_train
"""

CATALOG_QUALITY_REPORT = f"""
WITH {_LINK_FILES_CTE}, {_AUDIT_CTES}
SELECT count(*) AS row_count,
       count(price) AS price_count,
       min(price) AS price_min,
       quantile_cont(price, 0.5) AS price_median,
       max(price) AS price_max,
       avg(price) AS price_mean,
       stddev_samp(price) AS price_std,
       CASE WHEN count(price) < 3 THEN NULL
            WHEN min(price) = max(price) THEN 0
            ELSE skewness(price) END AS price_skew,
       count(*) - count(price) AS price_missing,
       count(*) - count(catalog_content) AS catalog_content_missing,
       count(*) - count(image_link) AS image_link_missing,
       count(*) - count(brand) AS brand_missing,
       min(length(catalog_content)) AS catalog_len_min,
       floor(quantile_cont(length(catalog_content), 0.5))::BIGINT AS catalog_len_median,
       count(*) FILTER (copies > 1) AS duplicate_rows,
       count(*) - count(DISTINCT sample_id) AS duplicate_sample_id,
       (SELECT count(*) FROM link_files) AS local_image_count_walk,
       count(DISTINCT image_file) AS csv_image_unique_filenames,
       count(name) AS csv_rows_with_local_file,
       count(*) - count(name) AS csv_rows_missing_local_file
FROM audited LEFT JOIN (SELECT DISTINCT name FROM link_files) ON name = image_file
"""

MISSING_VALUES_BY_COLUMN = f"""
WITH {LISTINGS_CTE},
cells AS (
    SELECT split,
           unnest(['sample_id', 'catalog_content', 'image_link', 'price', 'brand']) AS column_name,
           unnest([sample_id IS NULL, catalog_content IS NULL, image_link IS NULL,
                   isfinite(price) IS NOT TRUE, brand IS NULL]) AS is_missing
    FROM listings
)
SELECT split, column_name, count(*) AS n_rows, count(*) FILTER (is_missing) AS n_missing
FROM cells
WHERE split = 'train' OR column_name <> 'price'
GROUP BY ALL
"""

DUPLICATE_LISTINGS = f"""
WITH {_AUDIT_CTES}
SELECT sample_id,
       count(*) AS n_rows,
       min(line_no) AS first_line_no,
       count(DISTINCT (catalog_content, image_link, price, brand)) AS n_versions,
       count(*) FILTER (copies > 1) AS n_identical
FROM audited
GROUP BY sample_id
HAVING count(*) > 1
"""

MISSING_IMAGE_LINKS = f"""
WITH {_LINK_FILES_CTE}
SELECT line_no, sample_id, image_link, {BASE_NAME} AS image_file
FROM catalog_train ANTI JOIN link_files ON name = {BASE_NAME}
"""

SHARED_IMAGE_FILES = f"""
SELECT {BASE_NAME} AS image_file, count(*) AS n_rows
FROM catalog_train
WHERE image_link IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
"""

FLAG_LOCAL_IMAGES = f"""
WITH {LISTINGS_CTE}, {_LINK_FILES_CTE}
SELECT split, line_no, sample_id,
       coalesce({BASE_NAME} IN (SELECT name FROM link_files), false) AS exists_by_link,
       'by_id/' || sample_id || {EXTENSION} IN (SELECT file_path FROM image_files) AS exists_by_id
FROM listings
"""
