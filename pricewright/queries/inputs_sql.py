"""DuckDB expressions and CTEs shared by the reference SQL modules."""

# Expressions that parse the `image_link` URL.
BASE_NAME = "regexp_extract(rtrim(image_link, '/'), '[^/]*$')"
_URL_PATH = "regexp_extract(image_link, '^(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://[^/?#]*)?([^?#]*)', 1)"
_URL_FILE_NAME = f"split_part(regexp_extract({_URL_PATH}, '[^/]*$'), ';', 1)"
EXTENSION = rf"coalesce(nullif(regexp_extract({_URL_FILE_NAME}, '(?s)[^.].*(\.[^.]{{0,4}})$', 1), ''), '.jpg')"

# Aggregate expression over predictions `p` and true prices `y`.
SMAPE = "avg(CASE WHEN p = 0 AND y = 0 THEN 0 ELSE 200 * abs(p - y) / (abs(p) + abs(y)) END)"

LISTINGS_CTE = """listings AS (
    SELECT 'train' AS split, * FROM catalog_train
    UNION ALL BY NAME
    SELECT 'test' AS split, * FROM catalog_test
)"""

LABELLED_CTE = """labelled AS (
    SELECT *,
           CASE WHEN isfinite(price) AND price > 0 THEN price ELSE 0 END AS y,
           ((sample_id % 5 + 5) % 5)::INTEGER AS fold
    FROM catalog_train
)"""

# Requires a `labelled` table or CTE with prices in column `y`.
QUANTILE_BINS_CTES = """edges AS (
    SELECT DISTINCT unnest(quantile_cont(y, [0, 0.2, 0.4, 0.6, 0.8, 1])) AS edge FROM labelled
),
binned AS (
    SELECT *, greatest((SELECT count(*) FROM edges WHERE edge < y) - 1, 0)::INTEGER AS price_bin FROM labelled
)"""
