"""DuckDB SQL for the vector alignment and scaling queries."""

from pricewright.queries.inputs_sql import LISTINGS_CTE
from pricewright.queries.text_sql import NUMERIC_FEATURE_CTES

_ZERO_VECTOR = "list_transform(range(160), lambda i: 0::DOUBLE)"

_NORMALIZATION_CTES = """normed AS (
    SELECT *,
           CASE WHEN len(list_filter(vec, lambda x: isfinite(x))) = len(vec)
                THEN sqrt(coalesce(list_sum(list_transform(vec, lambda x: x::DOUBLE ** 2)), 0)) END AS norm
    FROM image_vectors
),
normalized AS (
    SELECT vector_no, sample_id, norm,
           CASE WHEN norm = 0 THEN vec::DOUBLE[]
                WHEN norm > 0 THEN list_transform(vec, lambda x: x::DOUBLE / norm) END AS unit_vec
    FROM normed
)"""

_ATTACH_VECTORS_CTES = f"""{_NORMALIZATION_CTES},
usable AS (
    SELECT * FROM normalized WHERE len(unit_vec) = 160 AND norm > 0
    QUALIFY row_number() OVER (PARTITION BY sample_id ORDER BY vector_no DESC) = 1
),
attached AS (
    SELECT split, line_no, sample_id, vector_no IS NOT NULL AS has_image, vector_no,
           coalesce(unit_vec, {_ZERO_VECTOR}) AS image_vec
    FROM listings LEFT JOIN usable USING (sample_id)
)"""


def _standardize_sql(fit_filter: str) -> str:
    """Build the final CTEs and SELECT that standardize `unscaled.raw`, fitting on rows that match `fit_filter`."""
    return f"""cells AS (
    SELECT split, line_no, sample_id, unnest(raw) AS x, generate_subscripts(raw, 1) AS pos FROM unscaled
),
scaler AS (
    SELECT pos, avg(x) AS mean, CASE WHEN min(x) = max(x) THEN 1 ELSE stddev_pop(x) END AS deviation
    FROM cells WHERE {fit_filter} GROUP BY pos
)
SELECT split, line_no, sample_id, list((x - mean) / deviation ORDER BY pos) AS features
FROM cells JOIN scaler USING (pos)
GROUP BY ALL"""


CHECK_FEATURE_ROWS = f"""
WITH {LISTINGS_CTE},
listed AS (SELECT DISTINCT sample_id FROM listings),
featured AS (SELECT sample_id, count(*) AS n FROM image_vectors WHERE sample_id IS NOT NULL GROUP BY ALL)
SELECT (SELECT count(*) FROM catalog_train) AS train_rows,
       (SELECT count(*) FROM catalog_test) AS test_rows,
       count(*) AS feature_rows,
       count(*) = (SELECT count(*) FROM listings) AS counts_match,
       (SELECT count(*) FROM listed ANTI JOIN featured USING (sample_id)) AS ids_without_features,
       (SELECT count(*) FROM featured ANTI JOIN listed USING (sample_id)) AS stray_ids,
       (SELECT count(*) FROM featured WHERE n > 1) AS repeated_ids,
       count(*) - count(sample_id) AS null_id_rows
FROM image_vectors
"""

FEATURE_STORE_RELOAD = """
WITH cells AS (
    SELECT generate_subscripts(vec, 1) - 1 AS pos, unnest(vec)::DOUBLE AS x FROM image_vectors WHERE len(vec) = 160
),
finite AS (SELECT pos, CASE WHEN isfinite(x) THEN x END AS x FROM cells)
SELECT pos::INTEGER AS pos, 'clip_' || pos AS feature, count(x) AS n_finite, count(finite.pos) - count(x) AS n_other,
       min(x) AS min_value, max(x) AS max_value, avg(x) AS mean_value
FROM range(160) positions(pos) LEFT JOIN finite USING (pos)
GROUP BY ALL
"""

NORMALIZE_IMAGE_VECTORS = f"WITH {_NORMALIZATION_CTES} SELECT * FROM normalized"

ATTACH_IMAGE_VECTORS = (
    f"WITH {LISTINGS_CTE}, {_ATTACH_VECTORS_CTES} SELECT * FROM attached"
)

MISSING_IMAGE_VECTORS = f"""
WITH {LISTINGS_CTE}, {_ATTACH_VECTORS_CTES}
SELECT split, row_number() OVER (PARTITION BY split ORDER BY line_no) - 1 AS row_position, sample_id
FROM attached
QUALIFY NOT has_image
"""

ALIGN_VECTORS_BY_POSITION = f"""
WITH {LISTINGS_CTE},
numbered AS (SELECT *, row_number() OVER (ORDER BY split DESC, line_no) - 1 AS row_position FROM listings),
vectors AS (SELECT vector_no, vec, row_number() OVER (ORDER BY vector_no) - 1 AS row_position FROM image_vectors)
SELECT split, line_no, sample_id, row_position, vector_no, coalesce(vec, {_ZERO_VECTOR}::FLOAT[]) AS vec
FROM numbered LEFT JOIN vectors USING (row_position)
"""

SANITIZE_AND_SCALE_ON_TRAIN = f"""
WITH {LISTINGS_CTE},
latest AS (
    SELECT sample_id, arg_max(vec, vector_no)::DOUBLE[] AS vec FROM image_vectors WHERE len(vec) = 160 GROUP BY ALL
),
unscaled AS (
    SELECT split, line_no, sample_id,
           list_transform(coalesce(vec, {_ZERO_VECTOR}),
                          lambda x: CASE WHEN isfinite(x) THEN least(greatest(x, -1e6), 1e6) ELSE 0 END) AS raw
    FROM listings LEFT JOIN latest USING (sample_id)
),
{_standardize_sql("split = 'train'")}
"""

FUSE_WITHOUT_TEXT_EMBEDDINGS = f"""
WITH {NUMERIC_FEATURE_CTES}, {_ATTACH_VECTORS_CTES},
unscaled AS (
    SELECT split, line_no, sample_id,
           list_transform([text_len, num_words, num_digits, ipq, weight_g, volume_ml], lambda x: coalesce(x, 0))
               || {_ZERO_VECTOR}[1:64] || image_vec AS raw
    FROM measured JOIN attached USING (split, line_no, sample_id)
),
{_standardize_sql("true")}
"""
