"""DuckDB SQL reference queries for the data profiling results."""

from ratelane import schemas
from ratelane.plans.shared_sql import LOADS, OPEN_LOADS, cells, histogram, with_features

MEASURES = cells(LOADS, schemas.LOAD_MEASURES, "load_id,")
_QUARTILES = "quantile_cont(value, 0.25) AS q1, median(value) AS median, quantile_cont(value, 0.75) AS q3"

MISSING_SUMMARY = f"""
SELECT source, column_name,
       CASE WHEN column_name = 'date' THEN 'date'
            WHEN column_name IN ('load_id', 'pickup', 'delivery', 'equipment') THEN 'string'
            ELSE 'double' END AS data_type,
       count(*) - count(value) AS missing_count, count(value) AS present_count,
       100 * missing_count / count(*) AS missing_pct, missing_count > 0 AS has_gaps,
       row_number() OVER (PARTITION BY source ORDER BY missing_count DESC, column_name)::INT AS place
FROM (FROM {cells(LOADS, schemas.LOADS.names, "'loads' AS source,", "VARCHAR")}
      UNION ALL FROM {cells(OPEN_LOADS, schemas.OPEN_LOADS.names, "'open_loads' AS source,", "VARCHAR")})
GROUP BY source, column_name
"""

MISSING_BY_DAY = f"""
SELECT date, column_name, count(*) AS n_loads, n_loads - count(value) AS missing_count,
       100 * missing_count / n_loads AS missing_pct
FROM {cells(LOADS, schemas.LOADS.names, "date,", "VARCHAR")} GROUP BY date, column_name HAVING missing_count > 0
"""

DESCRIBE_CATEGORIES = f"""
WITH counts AS (
    SELECT column_name, value, count(value) AS times
    FROM {cells(LOADS, schemas.LOAD_NON_NUMERIC_COLUMNS, "", "VARCHAR")} GROUP BY ALL)
SELECT column_name, sum(times)::BIGINT AS n, count(value) AS n_distinct,
       first(value ORDER BY times DESC, value) AS top_value, max(times) AS top_count
FROM counts GROUP BY column_name
"""

TOP_CATEGORIES = f"""
SELECT column_name, value, count(*) AS n,
       row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value)::INT AS place
FROM {cells(LOADS, schemas.CATEGORICAL_COLUMNS, "", "VARCHAR")} WHERE value IS NOT NULL
GROUP BY column_name, value QUALIFY place <= 20
"""

NUMERIC_HISTOGRAMS = f"""
SELECT * EXCLUDE (density) FROM {histogram(MEASURES, "column_name", "50")}
JOIN (SELECT column_name, avg(value) AS column_mean, median(value) AS column_median FROM {MEASURES} GROUP BY ALL)
USING (column_name)
"""

RATE_HISTOGRAMS = f"""
WITH rates AS (
    SELECT 'raw' AS series, posted_rate AS value FROM {LOADS}
    UNION ALL SELECT 'log', ln(1 + posted_rate) FROM {LOADS} WHERE posted_rate > -1),
shapes AS (
    SELECT series, if(count(value) > 2 AND min(value) = max(value), 0, skewness(value)) AS skewness
    FROM rates GROUP BY ALL)
SELECT * EXCLUDE (density) FROM {histogram("rates", "series", "80")} JOIN shapes USING (series)
"""

RATE_DENSITY = f"""
WITH rates AS (SELECT posted_rate AS x FROM {LOADS} WHERE x IS NOT NULL),
shape AS (
    SELECT min(x) AS low, max(x) AS high, stddev_samp(x) * pow(count(*), -0.2) AS bandwidth, median(x) AS median_rate
    FROM rates),
points AS (SELECT *, unnest(range(100))::INT AS point FROM shape WHERE low < high),
summed AS (
    SELECT point, low + point * (high - low) / 99 AS rate, bandwidth, median_rate,
           (SELECT avg(exp(-0.5 * ((low + point * (high - low) / 99 - x) / bandwidth) ^ 2)) FROM rates)
               / bandwidth / sqrt(2 * pi()) AS height
    FROM points)
SELECT point, rate, if(height < 1e-30, 0, height) AS density, bandwidth, median_rate FROM summed
"""

CORRELATION_MATRIX = f"""
WITH pairs AS (
    SELECT a.column_name AS column_a, b.column_name AS column_b, count(a.value + b.value) AS n,
           nullif(corr(a.value, b.value), 'NaN') AS r
    FROM {MEASURES} a JOIN {MEASURES} b USING (load_id) GROUP BY ALL)
SELECT *,
       list_position({schemas.LOAD_MEASURES}, column_a) > list_position({schemas.LOAD_MEASURES}, column_b)
           AS in_lower_triangle,
       row_number() OVER (PARTITION BY column_a ORDER BY r DESC NULLS LAST, column_b)::INT AS place
FROM pairs
"""


def _box_plot_stats_sql(values: str, group_by: str) -> str:
    return f"""(
        WITH fences AS (
            SELECT {group_by}, count(value) AS n, {_QUARTILES}, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
            FROM {values} GROUP BY {group_by})
        SELECT {group_by}, n, q1, median, q3,
               least(min(value) FILTER (value >= low), q1) AS whisker_low,
               greatest(max(value) FILTER (value <= high), q3) AS whisker_high,
               count(*) FILTER (value < low) AS fliers_low, count(*) FILTER (value > high) AS fliers_high
        FROM {values} JOIN fences USING ({group_by}) GROUP BY {group_by}, n, q1, median, q3)"""


NUMERIC_BOX_STATS = f"SELECT * FROM {_box_plot_stats_sql(MEASURES, 'column_name')}"

RATE_BOX_BY_GROUP = f"""
WITH grouped AS (
    SELECT column_name AS group_by, value AS group_value, posted_rate AS value
    FROM {cells(with_features(LOADS), ["equipment", "weight_bucket"], "posted_rate,", "VARCHAR")}
    WHERE value IS NOT NULL AND posted_rate IS NOT NULL)
SELECT * EXCLUDE (fliers_low, fliers_high), fliers_low + fliers_high AS fliers
FROM {_box_plot_stats_sql("grouped", "group_by, group_value")}
"""

JUDGED_CELLS = f"""(
    WITH limits AS (
        SELECT column_name, {_QUARTILES}, q1 - 1.5 * (q3 - q1) AS iqr_lower, q3 + 1.5 * (q3 - q1) AS iqr_upper,
               avg(value) AS mean, nullif(stddev_pop(value), 0) AS std
        FROM {MEASURES} GROUP BY column_name)
    SELECT *, abs(value - mean) / std AS abs_z, value < iqr_lower OR value > iqr_upper AS iqr_outlier,
           coalesce(abs_z > 3, false) AS z_outlier
    FROM {MEASURES} JOIN limits USING (column_name))"""

OUTLIER_LOADS = f"""
SELECT load_id, column_name, value, abs_z, iqr_outlier, z_outlier FROM {JUDGED_CELLS} WHERE iqr_outlier OR z_outlier
"""

SEASONAL_RATES = f"""
SELECT column_name AS period, value AS period_no, count(*) AS n, avg(posted_rate) AS mean_rate
FROM {cells(with_features(LOADS), ["month", "dayofweek"], "posted_rate,", "INT")}
WHERE posted_rate IS NOT NULL GROUP BY ALL
"""

DISTANCE_SCATTER_GRIDS = f"""
SELECT column_name AS y_name, floor(distance / 100)::BIGINT AS x_cell, floor(value / 100)::BIGINT AS y_cell,
       count(*) AS n, avg(distance) AS mean_x, avg(value) AS mean_y
FROM {cells(with_features(LOADS), ["posted_rate", "haversine_miles"], "distance,")}
WHERE distance IS NOT NULL AND value IS NOT NULL GROUP BY ALL
"""

LANE_RATE_SUMMARY = f"""
SELECT pickup, delivery, equipment, count(*) AS n, min(date) AS first_date, max(date) AS last_date,
       avg(value) AS mean_rate, {_QUARTILES}, avg(value / nullif(distance, 0)) AS mean_rate_per_mile
FROM (SELECT *, posted_rate AS value FROM {LOADS})
WHERE value IS NOT NULL AND pickup IS NOT NULL AND delivery IS NOT NULL AND equipment IS NOT NULL GROUP BY ALL
"""
