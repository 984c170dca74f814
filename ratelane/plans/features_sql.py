"""SQL equivalents of the feature engineering plans: derived columns, lookup tables and splits."""

from collections.abc import Sequence

from ratelane.operators.features import FLAGS, MODEL_FEATURES, UNCODED_FEATURES
from ratelane.operators.features import ROW_FEATURES as ROW_FEATURE_NAMES
from ratelane.plans.imputation_sql import FILLED_LOADS, FILLED_OPEN_LOADS
from ratelane.plans.shared_sql import (
    ALL_LOADS,
    LOADS,
    OPEN_LOADS,
    cells,
    nullify_non_finite,
    with_features,
)
from ratelane.schemas import CATEGORICAL_COLUMNS, OPEN_LOAD_MEASURES


def with_quality_flags(relation: str) -> str:
    """Return SQL that adds the log rate, rate per mile and both quality flags to ``relation``."""
    return f"""(
        SELECT *, coalesce(weight < 0, false)::INT AS weight_neg_flag,
               posted_rate / nullif(distance, 0) AS rate_per_mile,
               coalesce(abs(log_rate - avg(log_rate) OVER ()) > 3 * nullif(stddev_samp(log_rate) OVER (), 0),
                        false)::INT AS target_outlier_flag
        FROM (SELECT *, CASE WHEN posted_rate > -1 THEN ln(1 + posted_rate) END AS log_rate FROM {relation}))"""


def with_category_codes(
    relation: str, reference: str, columns: Sequence[str] = tuple(CATEGORICAL_COLUMNS)
) -> str:
    """Return SQL that label-encodes ``columns`` of ``relation`` using the categories in ``reference``."""
    lookup_joins = " ".join(
        f"""LEFT JOIN (SELECT label, (row_number() OVER (ORDER BY label) - 1)::INT AS {name}_enc
                       FROM (SELECT DISTINCT coalesce({name}, 'nan') AS label FROM {reference})) {name}_page
            ON coalesce(coded.{name}, 'nan') = {name}_page.label"""
        for name in columns
    )
    return f"(SELECT coded.*, {', '.join(f'{name}_enc' for name in columns)} FROM {relation} coded {lookup_joins})"


# Requires a relation named ``train``, whose medians are used to impute nulls.
MEDIAN_FILLED = ", ".join(
    f'coalesce("{name}", (SELECT median("{name}"::DOUBLE) FROM train), 0)::DOUBLE AS "{name}"'
    for name in MODEL_FEATURES
)

ROW_FEATURES = f"SELECT source, load_id, {', '.join(ROW_FEATURE_NAMES)} FROM {with_features(ALL_LOADS)}"

QUALITY_FLAGS = f"SELECT load_id, weight_neg_flag, log_rate, target_outlier_flag FROM {with_quality_flags(LOADS)}"

FEATURE_SUMMARY = f"""
WITH derived AS {with_quality_flags(with_features(LOADS))}
SELECT column_name AS feature, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std,
       NULL::BIGINT AS n_distinct, if(column_name LIKE '%flag', sum(value), NULL)::BIGINT AS n_flagged
FROM {cells("derived", [*ROW_FEATURE_NAMES[:-1], *FLAGS, "rate_per_mile"])} GROUP BY column_name
UNION ALL SELECT 'weight_bucket', count(weight_bucket), NULL, NULL, count(DISTINCT weight_bucket), NULL FROM derived
"""

FEATURES_BEYOND_TRAINING = f"""
WITH ranges AS (
    SELECT column_name, min(value) AS low, max(value) AS high
    FROM {cells(with_features(LOADS), UNCODED_FEATURES)} WHERE value IS NOT NULL GROUP BY column_name)
SELECT column_name, low, high, count(*) AS n,
       count(*) FILTER (value < low) AS n_below, count(*) FILTER (value > high) AS n_above
FROM {cells(with_features(OPEN_LOADS), UNCODED_FEATURES)} JOIN ranges USING (column_name)
WHERE value IS NOT NULL GROUP BY column_name, low, high
"""

CITY_COORDINATES = f"""
WITH ends AS (
    SELECT source, load_id, 'pickup' AS role, pickup AS city, pickup_lat AS y, pickup_lon AS x FROM {ALL_LOADS}
    UNION ALL SELECT source, load_id, 'delivery', delivery, delivery_lat, delivery_lon FROM {ALL_LOADS})
SELECT role, city, first(y ORDER BY source, load_id) FILTER (y IS NOT NULL) AS lat,
       first(x ORDER BY source, load_id) FILTER (x IS NOT NULL) AS lon, count(*) AS n,
       count(DISTINCT (y, x)) FILTER (x + y IS NOT NULL) AS n_points
FROM ends WHERE city IS NOT NULL GROUP BY role, city
"""

TRAILING_MARKET_LEVELS = f"""
SELECT window_end, count(*) AS n, median(market_index) AS market_index, median(quote_signal) AS quote_signal
FROM (SELECT DISTINCT date AS window_end FROM open_loads)
JOIN {OPEN_LOADS} ON date BETWEEN window_end - 30 AND window_end
GROUP BY window_end
"""

RECENT_MARKET = f"""
SELECT window_end - 30 AS window_start, * FROM ({TRAILING_MARKET_LEVELS}) ORDER BY window_end DESC LIMIT 1
"""

_SIDES = """(
    WITH ordered AS (
        SELECT load_id, date, row_number() OVER (ORDER BY date, load_id) - 1 AS position, count(*) OVER () AS total
        FROM loads),
    per_split AS (SELECT *, unnest(['80_20', '70_30']) AS split, unnest([80, 70]) AS share FROM ordered)
    SELECT *, max(date) FILTER (position = total * share // 100) OVER (PARTITION BY split) AS cutoff FROM per_split)"""

CHRONOLOGICAL_SPLITS = f"""
SELECT split, if(date < cutoff, 'train', 'holdout') AS side, cutoff, count(*) AS n,
       min(date) AS first_date, max(date) AS last_date
FROM {_SIDES} GROUP BY ALL
"""

CONTIGUOUS_FOLDS = f"""
SELECT split, load_id, date, position, (ntile(5) OVER (PARTITION BY split ORDER BY position) - 1)::INT AS fold
FROM {_SIDES} WHERE date < cutoff
"""

SCORING_MATRIX = f"""
WITH filled AS MATERIALIZED {FILLED_LOADS}, train AS MATERIALIZED {with_category_codes(with_features("filled"), ALL_LOADS)}
SELECT load_id, {MEDIAN_FILLED} FROM {with_category_codes(with_features(FILLED_OPEN_LOADS), ALL_LOADS)}
"""

SCENARIO_FEATURES = f"""
WITH cities AS ({CITY_COORDINATES}), level AS ({RECENT_MARKET}),
located AS (
    SELECT s.*, p.city AS known_pickup, p.lat AS pickup_lat, p.lon AS pickup_lon,
           d.city AS known_delivery, d.lat AS delivery_lat, d.lon AS delivery_lon,
           (SELECT market_index FROM level) AS market_index, (SELECT quote_signal FROM level) AS quote_signal
    FROM {nullify_non_finite("scenarios")} s
    LEFT JOIN cities p ON p.role = 'pickup' AND p.city = s.pickup
    LEFT JOIN cities d ON d.role = 'delivery' AND d.city = s.delivery)
SELECT scenario_id, date,
       CASE WHEN known_pickup IS NULL THEN 'unknown_pickup' WHEN known_delivery IS NULL THEN 'unknown_delivery'
            WHEN equipment_enc IS NULL THEN 'unknown_equipment' ELSE 'ok' END AS status,
       {", ".join(MODEL_FEATURES)}
FROM {with_category_codes(with_features("located"), ALL_LOADS)}
"""


def _drift_sql(columns: Sequence[str], as_type: str, distance: str) -> str:
    """Return SQL for the per-column distribution distance between each month's open loads and all priced loads."""
    return f"""(
        WITH months AS (SELECT DISTINCT strftime(date, '%Y-%m') AS month FROM open_loads),
        counts AS (
            SELECT month, column_name, value, count(value) FILTER (source = 'loads') AS priced,
                   count(value) FILTER (source != 'loads') AS unpriced
            FROM months JOIN {cells(ALL_LOADS, columns, "source, date,", as_type)}
                ON source = 'loads' OR month = strftime(date, '%Y-%m')
            GROUP BY ALL),
        shares AS (
            SELECT *, unpriced / sum(unpriced) OVER side - priced / sum(priced) OVER side AS excess
            FROM counts WINDOW side AS (PARTITION BY month, column_name))
        SELECT month, column_name, sum(priced)::BIGINT AS n_priced, sum(unpriced)::BIGINT AS n_open,
               if(n_priced * n_open > 0, {distance}, NULL) AS drift
        FROM (SELECT *, sum(excess) OVER (PARTITION BY month, column_name ORDER BY value) AS so_far FROM shares)
        GROUP BY month, column_name)"""


OPEN_LOAD_DRIFT = f"""
{_drift_sql(OPEN_LOAD_MEASURES, "DOUBLE", "max(abs(so_far))")}
UNION ALL {_drift_sql(CATEGORICAL_COLUMNS, "VARCHAR", "sum(abs(excess)) / 2")}
"""
