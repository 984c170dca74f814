"""SQL equivalents of the batch jobs whose results are exactly specified."""

from ratelane import schemas
from ratelane.jobs.engineering import CODED, NEW_COLUMNS
from ratelane.operators.features import MODEL_FEATURES
from ratelane.plans.audits_sql import JUDGED_LINES, VERDICTS
from ratelane.plans.evaluation_sql import PAST_RUNS
from ratelane.plans.features_sql import (
    MEDIAN_FILLED,
    with_category_codes,
    with_quality_flags,
)
from ratelane.plans.imputation_sql import FILLED_LOADS
from ratelane.plans.profiling_sql import JUDGED_CELLS, MEASURES
from ratelane.plans.shared_sql import (
    ALL_LOADS,
    LOADS,
    cells,
    nullify_non_finite,
    with_features,
)

LOAD_COLUMNS = ", ".join(schemas.LOADS.names)

PROFILE_LOADS = f"""
SELECT column_name, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
       quantile_cont(value, 0.25) AS q25, median(value) AS q50, quantile_cont(value, 0.75) AS q75, max(value) AS max,
       if(n > 2 AND min = max, 0, skewness(value - centre)) AS skewness,
       if(n > 3 AND min = max, 0, kurtosis(value - centre)) AS kurtosis
FROM (SELECT *, avg(value) OVER (PARTITION BY column_name) AS centre FROM {MEASURES}) GROUP BY column_name
"""

EXPLORE_LOADS = f"""
SELECT column_name, count(value) AS n, iqr_lower, iqr_upper,
       count(*) FILTER (iqr_outlier) AS iqr_outliers, 100 * iqr_outliers / nullif(n, 0) AS iqr_pct,
       count(*) FILTER (z_outlier) AS z_outliers, 100 * z_outliers / nullif(n, 0) AS z_pct
FROM {JUDGED_CELLS} GROUP BY column_name, iqr_lower, iqr_upper
"""

ENGINEER_LOADS = f"""
WITH derived AS MATERIALIZED {with_quality_flags(with_features(FILLED_LOADS))}
SELECT {LOAD_COLUMNS}, {", ".join(NEW_COLUMNS)} FROM {with_category_codes("derived", "derived", CODED)}
"""

CATEGORY_CODES = f"""
SELECT column_name, label AS value, (row_number() OVER (PARTITION BY column_name ORDER BY label) - 1)::INT AS code,
       count(*) FILTER (source = 'loads') AS n_priced, count(*) FILTER (source = 'open_loads') AS n_open
FROM (SELECT *, coalesce(value, 'nan') AS label FROM {cells(ALL_LOADS, schemas.CATEGORICAL_COLUMNS, "source,", "VARCHAR")})
GROUP BY column_name, label
"""

TRAINING_MATRIX = f"""
WITH usable AS (FROM {LOADS} WHERE posted_rate > -1),
cutoff AS (SELECT list(date ORDER BY date)[count(*) * 80 // 100 + 1] AS first_held_out FROM usable),
sided AS MATERIALIZED (
    SELECT *, if(date < (FROM cutoff), 'train', 'holdout') AS side
    FROM {with_category_codes(with_features("usable"), "usable")}),
train AS (FROM sided WHERE side = 'train')
SELECT load_id, date, side, ln(1 + posted_rate) AS target, {MEDIAN_FILLED} FROM sided
"""

_SCALED = ", ".join(
    f"""("{name}" - (SELECT avg("{name}") FROM fitted))
        / (SELECT coalesce(nullif(stddev_pop("{name}"), 0), 1) FROM fitted) AS "{name}" """
    for name in MODEL_FEATURES
)
STANDARDIZE_FEATURES = f"""
WITH matrix AS MATERIALIZED ({TRAINING_MATRIX}), fitted AS (FROM matrix WHERE side = 'train')
SELECT load_id, side, {_SCALED} FROM matrix WHERE EXISTS (FROM fitted)
"""

INGEST_LOAD_FILES = (
    f"SELECT file_id, line_no, {LOAD_COLUMNS} FROM {JUDGED_LINES} WHERE reason IS NULL"
)

VALIDATE_SUBMISSIONS = VERDICTS

COMPARE_MODELS = f"""
SELECT experiment_id, line_no,
       row_number() OVER (PARTITION BY experiment_id ORDER BY r2 DESC NULLS LAST, line_no)::INT AS place,
       family, model, split, {", ".join(schemas.SCORES.names)}, place = 1 AND r2 IS NOT NULL AS is_best
FROM {PAST_RUNS}
"""

NEWEST_UPDATES = f"""
SELECT {LOAD_COLUMNS}, update_id, count(*) OVER versions AS n_versions
FROM (SELECT DISTINCT * FROM {nullify_non_finite("load_updates")})
WHERE load_id IS NOT NULL AND date IS NOT NULL AND posted_rate IS NOT NULL
WINDOW versions AS (PARTITION BY load_id)
QUALIFY row_number() OVER (versions ORDER BY received_at DESC, update_id DESC) = 1
"""

MERGE_LOAD_UPDATES = f"""
WITH newest AS ({NEWEST_UPDATES})
SELECT {LOAD_COLUMNS}, if(load_id IN (SELECT load_id FROM loads), 'updated', 'inserted') AS action, update_id
FROM newest
UNION ALL SELECT {LOAD_COLUMNS}, 'kept', NULL FROM {LOADS} ANTI JOIN newest USING (load_id)
"""

GROWN_LOADS = f"""
SELECT {LOAD_COLUMNS}
FROM (FROM {LOADS} UNION ALL BY NAME ({INGEST_LOAD_FILES}) UNION ALL BY NAME ({NEWEST_UPDATES}))
QUALIFY row_number() OVER (PARTITION BY load_id ORDER BY update_id DESC, file_id DESC, line_no DESC) = 1
"""

REFRESH_MONTHLY_FEATURES = f"""
SELECT strftime(date, '%Y-%m') AS load_month, count(*) AS n_loads, count(update_id) AS n_changed,
       avg(posted_rate) AS mean_rate, avg(haversine_miles) AS mean_haversine_miles,
       avg(weight_per_mile) AS mean_weight_per_mile
FROM {with_features(f"({MERGE_LOAD_UPDATES})")} GROUP BY load_month
"""
