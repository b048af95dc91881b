"""DuckDB reference SQL for the evaluation, blending and calibration queries."""

from pricewright.queries.inputs_sql import QUANTILE_BINS_CTES, SMAPE

_FINITE_SCORES = ", ".join(
    f"CASE WHEN isfinite(log_{model}) THEN log_{model} END AS log_{model}"
    for model in "abc"
)
_BLEND_PRICE_EXPR = (
    "w_a * (exp(log_a) - 1) + w_b * (exp(log_b) - 1) + w_c * (exp(log_c) - 1)"
)

# A null row does not affect the metrics, but keeps every group in the output when there are no predictions.
_UNION_NULL_ROW = "UNION ALL BY NAME SELECT NULL AS y"

_OOF_CTE = f"""oof AS (
    SELECT DISTINCT sample_id, fold, CASE WHEN isfinite(price_true) THEN price_true ELSE 0 END AS y, {_FINITE_SCORES}
    FROM oof_scores
)"""

_FOLD_AVERAGE_CTE = f"""averaged AS (
    SELECT sample_id, count(*)::INTEGER AS n_folds, avg(log_a) AS log_a, avg(log_b) AS log_b, avg(log_c) AS log_c
    FROM (SELECT DISTINCT sample_id, fold, {_FINITE_SCORES} FROM test_scores)
    GROUP BY sample_id
)"""

_WEIGHT_SEARCH_CTES = f"""{_OOF_CTE},
complete AS (SELECT * FROM oof WHERE log_a + log_b + log_c IS NOT NULL),
candidates AS (
    SELECT *, (cell // 5) / 4 AS w_a, (cell % 5) / 4 AS w_b, 1 - w_a - w_b AS w_c, {_BLEND_PRICE_EXPR} AS p
    FROM (SELECT *, unnest(range(25)) AS cell FROM (FROM complete {_UNION_NULL_ROW}))
    WHERE w_c >= 0
),
searched AS (
    SELECT *, row_number() OVER (ORDER BY round(smape, 10), w_a, w_b) = 1 AS is_best
    FROM (SELECT w_a, w_b, w_c, {SMAPE} AS smape FROM candidates GROUP BY ALL)
)"""

_BUCKETS_CTE = "buckets AS (SELECT range::INTEGER AS bucket, 2 ** range AS lower_edge FROM range(-1074, 1024))"


def _blend_price_subquery(scores_table: str) -> str:
    """Build a subquery over `scores_table` that adds the best blend's price as `p`, clipped to at least 0.01."""
    return f"""(
    SELECT *, CASE WHEN {_BLEND_PRICE_EXPR} < 0.01 THEN 0.01 ELSE {_BLEND_PRICE_EXPR} END AS p FROM {scores_table} JOIN searched ON is_best
)"""


# The isotonic regression fit is the slope of the lower convex hull of the cumulative prices. From each hull
# vertex, the recursion steps to the subsequent point with the minimum slope.
_CALIBRATION_CTES = f"""RECURSIVE {_WEIGHT_SEARCH_CTES},
priced AS {_blend_price_subquery("complete")},
cumulative AS MATERIALIZED (
    SELECT p, (sum(count(*)) OVER (ORDER BY p))::DOUBLE AS n, sum(sum(y)) OVER (ORDER BY p) AS total
    FROM priced GROUP BY p
),
hull (n, total, slope) AS (
    SELECT 0::DOUBLE, 0::DOUBLE, NULL::DOUBLE
    UNION ALL
    SELECT later.n, later.total, (later.total - hull.total) / (later.n - hull.n) AS rise
    FROM hull JOIN cumulative later ON later.n > hull.n
    QUALIFY row_number() OVER (ORDER BY rise, later.n DESC) = 1
),
curve AS (SELECT p, slope AS fitted FROM cumulative ASOF JOIN hull ON cumulative.n <= hull.n),
calibrated AS (SELECT *, greatest(fitted, 0.01) AS price_ens_cal FROM priced JOIN curve USING (p))"""

CV_SCORES = f"""
WITH {_OOF_CTE},
scores AS (SELECT fold, y, unnest(['a', 'b', 'c']) AS model, exp(unnest([log_a, log_b, log_c])) - 1 AS p FROM oof)
SELECT model, coalesce(fold, -1) AS fold, count(*) AS n_rows, {SMAPE} AS smape
FROM scores
WHERE p IS NOT NULL
GROUP BY model, ROLLUP (scores.fold)
"""

AVERAGE_FOLD_PREDICTIONS = f"WITH {_FOLD_AVERAGE_CTE} SELECT * FROM averaged"

BLEND_LOG_MEAN = f"""
WITH {_OOF_CTE}
SELECT sample_id, (log_a + log_b) / 2 AS log_ens,
       exp(log_a) - 1 AS price_a, exp(log_b) - 1 AS price_b, exp(log_ens) - 1 AS price_ens
FROM oof
"""

BLEND_WEIGHT_SEARCH = f"WITH {_WEIGHT_SEARCH_CTES} SELECT * FROM searched"

BLEND_TEST_PRICES = f"WITH {_WEIGHT_SEARCH_CTES}, {_FOLD_AVERAGE_CTE} SELECT sample_id, p AS price FROM {_blend_price_subquery('averaged')}"

CALIBRATE_OOF_PRICES = f"""
WITH {_CALIBRATION_CTES} SELECT sample_id, y AS price_true, p AS price_ens, price_ens_cal FROM calibrated
"""

CALIBRATE_TEST_PRICES = f"""
WITH {_CALIBRATION_CTES}, {_FOLD_AVERAGE_CTE},
interpolated AS (
    SELECT sample_id, test.p,
           coalesce(below.fitted + (above.fitted - below.fitted) * (test.p - below.p) / nullif(above.p - below.p, 0),
                    below.fitted, above.fitted, test.p) AS fitted
    FROM {_blend_price_subquery("averaged")} test
    ASOF LEFT JOIN curve below ON test.p >= below.p
    ASOF LEFT JOIN curve above ON test.p <= above.p
)
SELECT sample_id, p AS price_ens, CASE WHEN fitted < 0.01 THEN 0.01 ELSE fitted END AS price_ens_cal
FROM interpolated
"""

ENSEMBLE_SCORECARD = f"""
WITH {_CALIBRATION_CTES},
stages AS (
    SELECT y, unnest(['a', 'b', 'c', 'blend', 'calibrated']) AS stage,
           unnest([exp(log_a) - 1, exp(log_b) - 1, exp(log_c) - 1, p, price_ens_cal]) AS p
    FROM (FROM calibrated {_UNION_NULL_ROW})
)
SELECT stage, count(y) AS n_rows, {SMAPE} AS smape, stage IN ('blend', 'calibrated') AS optimistic
FROM stages
GROUP BY stage
"""

ERROR_BY_PRICE_BIN = f"""
WITH {_WEIGHT_SEARCH_CTES}, labelled AS {_blend_price_subquery("complete")}, {QUANTILE_BINS_CTES}
SELECT price_bin, count(*) AS n_rows, avg(y) AS mean_true, avg(p) AS mean_pred, {SMAPE} AS smape
FROM binned
GROUP BY price_bin
"""

PREDICTED_VS_TRUE_PRICES = f"""
WITH {_WEIGHT_SEARCH_CTES}, {_BUCKETS_CTE}
SELECT actual.bucket AS true_bucket, predicted.bucket AS predicted_bucket, count(*) AS n_rows, {SMAPE} AS smape
FROM {_blend_price_subquery("complete")}
ASOF LEFT JOIN buckets actual ON y >= actual.lower_edge
ASOF LEFT JOIN buckets predicted ON p >= predicted.lower_edge
GROUP BY ALL
"""

PREDICTED_PRICE_HISTOGRAM = f"""
WITH {_WEIGHT_SEARCH_CTES}, {_FOLD_AVERAGE_CTE},
prices AS (
    SELECT p AS price, true AS is_predicted FROM {_blend_price_subquery("averaged")}
    UNION ALL
    SELECT y, false FROM oof
),
{_BUCKETS_CTE}
SELECT bucket, lower_edge, count(*) FILTER (is_predicted) AS n_predicted, count(*) FILTER (NOT is_predicted) AS n_true
FROM prices ASOF JOIN buckets ON price >= lower_edge
GROUP BY ALL
"""

OOF_TO_TEST_SHIFT = f"""
WITH {_WEIGHT_SEARCH_CTES}, {_FOLD_AVERAGE_CTE},
scores AS (
    SELECT true AS is_oof, log_a, log_b, log_c FROM complete
    UNION ALL SELECT false, log_a, log_b, log_c FROM averaged WHERE log_a + log_b + log_c IS NOT NULL
),
prices AS (
    SELECT is_oof, unnest(['a', 'b', 'c', 'blend']) AS stage,
        round(unnest([exp(log_a) - 1, exp(log_b) - 1, exp(log_c) - 1, p]), 2) AS price
    FROM {_blend_price_subquery("scores")}
),
running AS (
    SELECT *,
        count_if(is_oof) OVER so_far / nullif(count_if(is_oof) OVER whole, 0)
            - count_if(NOT is_oof) OVER so_far / nullif(count_if(NOT is_oof) OVER whole, 0) AS gap,
        price NOT BETWEEN min(price) FILTER (is_oof) OVER whole AND max(price) FILTER (is_oof) OVER whole AS outside
    FROM prices WINDOW whole AS (PARTITION BY stage), so_far AS (PARTITION BY stage ORDER BY price)
)
SELECT stage, count(*) FILTER (is_oof) AS n_oof, count(*) FILTER (NOT is_oof) AS n_test,
    avg(price) FILTER (is_oof) AS mean_oof, avg(price) FILTER (NOT is_oof) AS mean_test, max(abs(gap)) AS ks_distance,
    CASE WHEN ks_distance IS NOT NULL THEN count(*) FILTER (outside) END AS n_outside
FROM (SELECT unnest(['a', 'b', 'c', 'blend']) AS stage) LEFT JOIN running USING (stage)
GROUP BY stage
"""
