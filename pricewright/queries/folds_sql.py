"""DuckDB reference SQL for the price binning, fold and brand target encoding queries."""

from pricewright.queries.inputs_sql import LABELLED_CTE, QUANTILE_BINS_CTES, SMAPE

# Final CTE and SELECT that count rows per bin. Requires the CTEs `edges` (distinct bin edges) and `labelled` (prices).
_BIN_SIZES_SQL = """bins AS (
    SELECT (row_number() OVER (ORDER BY edge) - 1)::INTEGER AS price_bin,
           edge AS lower_edge,
           lead(edge, 1, edge) OVER (ORDER BY edge) AS upper_edge
    FROM edges
    QUALIFY lower_edge < upper_edge OR price_bin = 0
)
SELECT *, (SELECT count(*) FROM labelled WHERE (y > lower_edge OR price_bin = 0) AND y <= upper_edge) AS n_rows
FROM bins"""

_TARGET_ENCODING_CTES = f"""{LABELLED_CTE},
branded AS (SELECT * REPLACE (coalesce(brand, 'unknown') AS brand) FROM labelled),
elsewhere AS (
    SELECT own.brand, own.fold, avg(other.y) AS mean
    FROM (SELECT DISTINCT brand, fold FROM branded) own
    JOIN branded other ON other.brand = own.brand AND other.fold <> own.fold
    GROUP BY ALL
),
encoded AS (
    SELECT *, coalesce(mean, avg(y) OVER ()) AS p FROM branded LEFT JOIN elsewhere USING (brand, fold)
)"""

PRICE_QUANTILE_BINS = f"WITH {LABELLED_CTE}, {QUANTILE_BINS_CTES}, {_BIN_SIZES_SQL}"

PRICE_EQUAL_WIDTH_BINS = f"""
WITH {LABELLED_CTE},
steps AS (SELECT min(y) AS lowest, max(y) AS highest, unnest(range(6)) AS i FROM labelled),
edges AS (SELECT DISTINCT CASE i WHEN 5 THEN highest ELSE lowest + i * (highest - lowest) / 5 END AS edge FROM steps),
{_BIN_SIZES_SQL}
"""

STRATIFIED_FOLDS = f"""
WITH {LABELLED_CTE}, {QUANTILE_BINS_CTES}
SELECT line_no, sample_id, ln(1 + y) AS y_log, price_bin,
       ((row_number() OVER (ORDER BY price_bin, md5('42:' || line_no)) - 1) % 5)::INTEGER AS fold
FROM binned
"""

PLAIN_FOLDS = """
SELECT line_no, sample_id, ((row_number() OVER (ORDER BY md5('42:' || line_no)) - 1) % 5)::INTEGER AS fold
FROM catalog_train
"""

FOLD_SPLIT_SUMMARY = f"""
WITH {LABELLED_CTE},
sides AS (SELECT range::INTEGER AS fold, unnest(['fit', 'validation']) AS side FROM range(5))
SELECT sides.fold, side, count(y) AS n_rows, avg(y) AS mean_price, avg(ln(1 + y)) AS mean_log
FROM sides LEFT JOIN labelled ON (labelled.fold = sides.fold) = (side = 'validation')
GROUP BY ALL
"""

BRAND_TARGET_ENCODING = f"""
WITH {_TARGET_ENCODING_CTES}
SELECT line_no, sample_id, fold, p AS brand_mean, ln(1 + p) AS brand_enc, mean IS NULL AS is_fallback FROM encoded
"""

BRAND_ONLY_SMAPE = f"""
WITH {_TARGET_ENCODING_CTES}
SELECT coalesce(fold, -1) AS fold, count(*) AS n_rows, {SMAPE} AS smape FROM encoded GROUP BY ROLLUP (encoded.fold)
"""
