"""DuckDB reference SQL for the image download queries."""

from pricewright.queries.inputs_sql import EXTENSION

_REPLY_OUTCOMES_CTE = """judged AS (
    SELECT url, attempt,
           CASE WHEN status = 200 AND latency_ms <= 20000 THEN nullif(octet_length(body), 0) END AS n_bytes,
           CASE WHEN latency_ms > 20000 THEN 'timeout' ELSE coalesce(status::VARCHAR, error_text) END AS fault
    FROM link_replies
)"""
_FAILURE_REASON_EXPR = (
    "CASE WHEN judged.n_bytes IS NULL THEN coalesce(fault, 'no reply') END"
)

_FETCH_RESULTS_CTES = f"""{_REPLY_OUTCOMES_CTE},
links AS (SELECT image_link, count(*) AS uses FROM catalog_train WHERE image_link IS NOT NULL GROUP BY ALL),
fetched AS (
    SELECT image_link, uses, {_FAILURE_REASON_EXPR} AS reason, n_bytes
    FROM links LEFT JOIN judged ON url = image_link AND attempt = 1
)"""

_REQUIRED_FILES_CTE = f"""wanted AS (
    SELECT sample_id || {EXTENSION} AS file_name, sample_id, image_link,
           'by_id/' || file_name IN (SELECT file_path FROM image_files) AS present
    FROM catalog_train
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY line_no) = 1
)"""

_FIRST_RUN_CTES = f"""{_REPLY_OUTCOMES_CTE}, {_REQUIRED_FILES_CTE},
first_run AS (
    SELECT file_name, sample_id, image_link,
           CASE WHEN present THEN 'present' WHEN n_bytes IS NULL THEN 'failed' ELSE 'stored' END AS outcome,
           CASE WHEN NOT present THEN {_FAILURE_REASON_EXPR} END AS reason,
           CASE WHEN NOT present THEN n_bytes END AS n_bytes
    FROM wanted LEFT JOIN judged ON url = image_link AND attempt = 1
)"""

FETCH_UNIQUE_LINKS = f"WITH {_FETCH_RESULTS_CTES} SELECT image_link, reason IS NULL AS fetched, reason, n_bytes FROM fetched"

PENDING_DOWNLOADS = f"WITH {_REQUIRED_FILES_CTE} SELECT file_name, sample_id, image_link FROM wanted WHERE NOT present"

DOWNLOAD_PRODUCT_IMAGES = f"WITH {_FIRST_RUN_CTES} SELECT * FROM first_run"

DOWNLOAD_SECOND_RUN = f"""
WITH {_FIRST_RUN_CTES}
SELECT file_name, sample_id, image_link, first_run.reason AS first_reason,
       CASE WHEN judged.n_bytes IS NULL THEN 'failed' ELSE 'stored' END AS outcome,
       {_FAILURE_REASON_EXPR} AS reason,
       judged.n_bytes
FROM first_run LEFT JOIN judged ON url = image_link AND attempt IN (1, 2)
WHERE first_run.outcome = 'failed'
QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY attempt DESC) = 1
"""

DOWNLOAD_FAILURES_BY_HOST = f"""
WITH {_FETCH_RESULTS_CTES},
hosted AS (SELECT *, lower(regexp_extract(image_link, '://([^/:?#]*)', 1)) AS host FROM fetched)
SELECT host, reason, count(*) AS n_links, sum(uses)::BIGINT AS n_listings,
       count(*) / sum(count(*)) OVER (PARTITION BY host) AS link_share
FROM hosted
GROUP BY host, reason
QUALIFY reason IS NOT NULL
"""
