"""SQL equivalents of the quote and experiment evaluation plans."""

from ratelane.plans.shared_sql import LOADS, cells, nullify_non_finite, histogram

PAST_RUNS = nullify_non_finite("past_runs")
QUOTE_PAIRS = f"""(
    SELECT *, posted_rate AS y, quoted_rate AS p, y - p AS value
    FROM (SELECT DISTINCT * FROM {nullify_non_finite("rate_quotes")}) JOIN {LOADS} USING (load_id) WHERE value IS NOT NULL)"""
ERRORS = "count(*) AS n, avg(abs(y - p)) AS mae, sqrt(avg((y - p) ^ 2)) AS rmse"
MAPE = "100 * avg(abs((y - p) / (y + 1e-9))) AS mape"

QUOTE_METRICS = f"""
SELECT pricer, {ERRORS}, 1 - avg((y - p) ^ 2) / nullif(var_pop(y), 0) AS r2, {MAPE},
       min(p) AS pred_min, max(p) AS pred_max, avg(p) AS pred_mean, stddev_pop(p) AS pred_std
FROM {QUOTE_PAIRS} GROUP BY pricer
"""

QUOTE_METRICS_BY_SEGMENT = f"""
SELECT pickup, equipment, pricer, {ERRORS}, {MAPE},
       row_number() OVER (PARTITION BY pickup, equipment ORDER BY round(mae, 6), pricer)::INT AS place
FROM {QUOTE_PAIRS} WHERE pickup IS NOT NULL AND equipment IS NOT NULL GROUP BY pickup, equipment, pricer
"""

RESIDUAL_HISTOGRAMS = f"""
SELECT * EXCLUDE (density) FROM {histogram(QUOTE_PAIRS, "pricer", "60")}
JOIN (SELECT pricer, min(least(y, p)) AS price_min, max(greatest(y, p)) AS price_max FROM {QUOTE_PAIRS} GROUP BY pricer)
USING (pricer)
"""

QUOTE_SCATTER_GRIDS = f"""
SELECT column_name AS y_name, floor(p / 100)::BIGINT AS x_cell, floor(value / 100)::BIGINT AS y_cell,
       count(*) AS n, avg(p) AS mean_x, avg(value) AS mean_y
FROM {cells(f"(SELECT p, posted_rate, y - p AS residual FROM {QUOTE_PAIRS})", ["posted_rate", "residual"], "p,")}
GROUP BY ALL
"""

METRIC_PIVOT = f"""
SELECT experiment_id, model, column_name AS metric,
       coalesce(first(value ORDER BY line_no) FILTER (split = '80_20' AND value IS NOT NULL), 0) AS value_80_20,
       coalesce(first(value ORDER BY line_no) FILTER (split = '70_30' AND value IS NOT NULL), 0) AS value_70_30
FROM {cells(PAST_RUNS, ["r2", "rmse", "mae", "mape"], "experiment_id, model, split, line_no,")} GROUP BY ALL
"""

TOP_MODELS_NORMALISED = f"""
WITH scaled AS (
    SELECT *, 1 - rmse / nullif(max(rmse) OVER experiment, 0) AS rmse_score,
           1 - mae / nullif(max(mae) OVER experiment, 0) AS mae_score
    FROM {PAST_RUNS} WINDOW experiment AS (PARTITION BY experiment_id))
SELECT experiment_id, row_number() OVER (PARTITION BY experiment_id ORDER BY r2 DESC NULLS LAST, line_no)::INT AS place,
       line_no, model, r2, cv_r2_mean, rmse_score, mae_score
FROM scaled WHERE split = '80_20' QUALIFY place <= 5
"""
