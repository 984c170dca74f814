"""Batch SQL equivalents of the streaming jobs' results after all input has been processed."""

from ratelane.jobs.results_sql import EXPLORE_LOADS, NEWEST_UPDATES
from ratelane.plans.audits_sql import JUDGED_LINES, SPLIT_LINES
from ratelane.plans.evaluation_sql import ERRORS, MAPE, QUOTE_PAIRS
from ratelane.plans.features_sql import TRAILING_MARKET_LEVELS
from ratelane.plans.shared_sql import LOADS, cells, nullify_non_finite
from ratelane.schemas import LOAD_MEASURES

STREAM_INGEST_LOAD_FILES = f"""
SELECT file_id, bool_or(s.is_header) AS header_ok, count(*) AS n_lines,
       count(*) FILTER (coalesce(s.text, '') = '') AS n_skipped,
       count(j.text) - count(reason) AS n_accepted, count(reason) AS n_rejected
FROM {SPLIT_LINES} s LEFT JOIN {JUDGED_LINES} j USING (file_id, line_no) GROUP BY file_id
"""

STREAM_LATEST_LOADS = NEWEST_UPDATES

STREAM_DAILY_RATES = f"""
SELECT date, equipment, count(*) AS n, avg(posted_rate) AS mean_rate, min(posted_rate) AS min_rate,
       max(posted_rate) AS max_rate, avg(posted_rate / nullif(distance, 0)) AS mean_rate_per_mile
FROM {LOADS} WHERE posted_rate IS NOT NULL AND equipment IS NOT NULL GROUP BY ALL
"""

STREAM_QUALITY_MONITOR = f"""
WITH messages AS (
    SELECT DISTINCT *, make_timestamp(epoch_us(received_at))::DATE AS received_day FROM {nullify_non_finite("load_updates")})
SELECT received_day, column_name, count(*) AS n_messages, count(*) - count(value) AS n_missing,
       count(*) FILTER (value < iqr_lower OR value > iqr_upper) AS n_outside,
       avg(value) AS mean, min(value) AS min, max(value) AS max
FROM {cells("messages", LOAD_MEASURES, "received_day,")} LEFT JOIN ({EXPLORE_LOADS}) USING (column_name) GROUP BY ALL
"""

STREAM_MARKET_LEVEL = TRAILING_MARKET_LEVELS

STREAM_QUOTE_ERRORS = (
    f"SELECT pricer, date, {ERRORS}, {MAPE} FROM {QUOTE_PAIRS} GROUP BY pricer, date"
)
