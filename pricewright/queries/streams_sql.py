"""DuckDB SQL for the final state of the streaming jobs that have no batch equivalent."""

from pricewright.queries.catalog_sql import CATALOG_QUALITY_REPORT
from pricewright.queries.text_sql import NUMERIC_FEATURE_CTES

STREAM_NUMERIC_FEATURES = f"""
WITH {NUMERIC_FEATURE_CTES}
SELECT sample_id, * EXCLUDE (split, sample_id)
FROM measured
WHERE split = 'train'
QUALIFY row_number() OVER (PARTITION BY sample_id ORDER BY line_no) = 1
"""

STREAM_CATALOG_PROFILE = f"""
SELECT row_count, price_count, price_min, price_max, price_mean, price_std,
       catalog_content_missing, image_link_missing, duplicate_sample_id
FROM ({CATALOG_QUALITY_REPORT})
"""
