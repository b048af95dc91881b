"""DuckDB SQL for the early stopping and feature importance queries."""

_SPLITS_CTE = """splits AS (
    SELECT model, feature, CASE WHEN isfinite(gain) THEN gain ELSE 0 END AS gain
    FROM (SELECT DISTINCT * FROM tree_nodes)
    WHERE feature IS NOT NULL
)"""

EARLY_STOPPING_ROUNDS = """
WITH losses AS (SELECT DISTINCT run_id, model, fold, round_no, val_rmse FROM loss_log WHERE isfinite(val_rmse)),
lows AS (SELECT *, min(val_rmse) OVER (PARTITION BY run_id, model, fold ORDER BY round_no) AS best_rmse FROM losses),
bests AS (SELECT *, min(round_no) OVER (PARTITION BY run_id, model, fold, best_rmse) AS best_round FROM lows)
SELECT run_id, model, fold, best_round, best_rmse,
       CASE WHEN round_no - best_round >= 50 THEN round_no END AS stop_round
FROM bests
QUALIFY row_number() OVER (PARTITION BY run_id, model, fold ORDER BY stop_round NULLS LAST, round_no DESC) = 1
"""

FEATURE_IMPORTANCES = f"""
WITH {_SPLITS_CTE}
SELECT feature,
       count(*) FILTER (model = 'a') / 5 AS splits_a,
       count(*) FILTER (model = 'b') / 5 AS splits_b,
       coalesce(sum(gain) FILTER (model = 'a'), 0) / 5 AS gain_a,
       coalesce(sum(gain) FILTER (model = 'b'), 0) / 5 AS gain_b
FROM splits
WHERE model IN ('a', 'b')
GROUP BY feature
"""

TOP_FEATURES = f"""
WITH {_SPLITS_CTE},
measured AS (
    SELECT model, feature, 'splits' AS measure, count(*) / 5 AS importance FROM splits GROUP BY ALL
    UNION ALL
    SELECT model, feature, 'gain', sum(gain) / 5 FROM splits GROUP BY ALL
)
SELECT model, measure,
       row_number() OVER (PARTITION BY model, measure ORDER BY round(importance, 9) DESC, feature)::INTEGER AS place,
       feature, importance
FROM measured
QUALIFY place <= 20
"""

IMPORTANCE_BY_MODALITY = f"""
WITH {_SPLITS_CTE}
SELECT model, split_part(feature, '_', 1) AS block, count(DISTINCT feature) AS n_features, count(*) AS n_splits,
       sum(gain) / nullif(sum(sum(gain)) OVER (PARTITION BY model), 0) AS gain_share
FROM splits
GROUP BY model, block
"""
