"""SQL equivalents of the data quality checks on ingested files, submissions and load IDs."""

from ratelane import schemas
from ratelane.operators.submissions import DAY_CHECKS, RATE_CHECKS
from ratelane.plans.shared_sql import cells, day, nullify_non_finite, number

_FIELD = '("([^"]|"")*"|[^",]*)'


def csv_fields_sql(text: str) -> str:
    """Return SQL that parses a CSV line into unquoted fields, or null if the line is malformed."""
    return f"""CASE WHEN regexp_full_match({text}, '{_FIELD}(,{_FIELD})*') THEN [
        if(field[1] = '"', replace(field[2:-2], '""', '"'), field)
        FOR field IN regexp_extract_all({text} || ',', '{_FIELD},', 1)] END"""


SPLIT_LINES = f"""(
    SELECT *, if(ends_with(line, chr(13)), line[:-2], line) AS text, {csv_fields_sql("text")} AS fields,
           coalesce(line_no = 1 AND text = '{",".join(schemas.LOADS.names)}', false) AS is_header
    FROM (SELECT DISTINCT * FROM load_lines))"""

_TEXTS = {
    name: f"nullif(fields[{index}], '')"
    for index, name in enumerate(schemas.LOADS.names, start=1)
}
_TYPED = (
    _TEXTS
    | {name: number(_TEXTS[name]) for name in schemas.LOAD_MEASURES}
    | {"date": day(_TEXTS["date"])}
)
JUDGED_LINES = f"""(
    SELECT *, CASE
        WHEN NOT header_ok THEN 'bad_header'
        WHEN fields IS NULL THEN 'bad_quotes'
        WHEN len(fields) != 14 THEN 'field_count'
        WHEN {" OR ".join(f"{name} IS NULL AND {_TEXTS[name]} != 'NaN'" for name in schemas.LOAD_MEASURES)}
            THEN 'bad_number'
        WHEN date IS NULL AND {_TEXTS["date"]} IS NOT NULL THEN 'bad_date'
        WHEN load_id IS NULL OR date IS NULL OR posted_rate IS NULL THEN 'missing_required' END AS reason
    FROM (SELECT *, bool_or(is_header) OVER (PARTITION BY file_id) AS header_ok,
                 {", ".join(f"{expr} AS {name}" for name, expr in _TYPED.items())} FROM {SPLIT_LINES})
    WHERE text != '' AND NOT is_header)"""

REJECTED_LOAD_LINES = f"SELECT file_id, line_no, reason, line FROM {JUDGED_LINES} WHERE reason IS NOT NULL"

INFER_FILE_TYPES = f"""
WITH cells AS (
    SELECT file_id, line_no, len(fields) AS width,
           generate_subscripts(fields, 1)::INT AS field_no, unnest(fields) AS field
    FROM {SPLIT_LINES} WHERE text != ''),
body AS (SELECT *, nullif(nullif(field, ''), 'NaN') AS value FROM cells WHERE line_no > 1)
SELECT file_id, field_no, header.field AS column_name,
       CASE WHEN count(value) = 0 THEN 'empty'
            WHEN bool_and(regexp_full_match(value, '[+-]?[0-9]{{1,18}}')) THEN 'bigint'
            WHEN count({number("value")}) = count(value) THEN 'double' ELSE 'string' END AS inferred_type,
       count(value) AS n_present, count(body.field) - count(value) AS n_missing
FROM (FROM cells WHERE line_no = 1) header LEFT JOIN body USING (file_id, width, field_no)
GROUP BY file_id, field_no, header.field
"""

_ID_COUNTS = """(
    SELECT submission_id, load_id, sum(times)::BIGINT AS n, bool_or(times = 0) AS expected
    FROM (SELECT submission_id, load_id, 1 AS times FROM submission_rates WHERE load_id IS NOT NULL
          UNION ALL SELECT submission_id, load_id, 0 FROM submissions JOIN rate_template USING (batch_id))
    GROUP BY ALL)"""

_RATE_VIOLATIONS = f"""(
    WITH rated AS (SELECT submission_id AS file, load_id, {number("predicted_rate")} AS rate FROM submission_rates)
    SELECT submission_id, (rate_header IS NULL)::INT AS rates_absent,
           (rate_header IS NOT NULL AND rate_header IS DISTINCT FROM {schemas.RATE_FILE.names})::INT AS rates_header,
           abs(count(file) - (SELECT count(*) FROM rate_template t WHERE t.batch_id = s.batch_id)) AS row_count,
           count(file) - count(DISTINCT load_id) AS bad_ids,
           (SELECT count(*) FROM {_ID_COUNTS} c WHERE c.submission_id = s.submission_id AND (n = 0 OR NOT expected))
               AS id_mismatch,
           count(file) - count(rate) AS bad_rate, count(*) FILTER (rate <= 0) AS rate_not_positive
    FROM submissions s LEFT JOIN rated ON file = submission_id GROUP BY submission_id, rate_header, batch_id)"""

_TYPED_DAYS = f"""(
    SELECT submission_id AS file, pickup, delivery, equipment, {day("date")} AS date, {number("distance")} AS distance,
           {number("weight")} AS weight, {number("predicted_rate")} AS rate
    FROM submission_days)"""
_IN_DECEMBER = "date BETWEEN DATE '2025-12-01' AND DATE '2025-12-31'"

_DAY_VIOLATIONS = f"""(
    SELECT submission_id, (day_header IS NULL)::INT AS days_absent,
           (day_header IS NOT NULL AND day_header IS DISTINCT FROM {schemas.SCENARIO_FILE.names})::INT AS days_header,
           count(file) - count(date) AS bad_date, count(file) - count(d.distance) AS bad_distance,
           count(file) - count(d.weight) AS bad_weight, count(file) - count(rate) AS bad_day_rate,
           count(date) - count(DISTINCT date) AS repeated_date,
           31 - count(DISTINCT date) FILTER ({_IN_DECEMBER})
               + count(DISTINCT date) FILTER (NOT {_IN_DECEMBER}) AS calendar,
           count(file) FILTER (d.pickup IS DISTINCT FROM s.pickup) AS wrong_pickup,
           count(file) FILTER (d.delivery IS DISTINCT FROM s.delivery) AS wrong_delivery,
           count(file) FILTER (d.equipment IS DISTINCT FROM s.equipment) AS wrong_equipment,
           count(d.distance) FILTER ((abs(d.distance - s.distance) <= 1e-8 + 1e-5 * abs(s.distance)) IS NOT true)
               AS wrong_distance,
           count(d.weight) FILTER ((abs(d.weight - s.weight) <= 1e-8 + 1e-5 * abs(s.weight)) IS NOT true)
               AS wrong_weight,
           count(*) FILTER (rate <= 0) AS day_rate_not_positive
    FROM {nullify_non_finite("submissions")} s LEFT JOIN {_TYPED_DAYS} d ON file = submission_id
    GROUP BY submission_id, day_header)"""

_CHECK_LIST = "SELECT submission_id, column_name AS check_name, value AS violations, value = 0 AS passed FROM "
RATE_FILE_CHECKS = _CHECK_LIST + cells(
    _RATE_VIOLATIONS, list(RATE_CHECKS), "submission_id,", "BIGINT"
)
SCENARIO_FILE_CHECKS = _CHECK_LIST + cells(
    _DAY_VIOLATIONS, list(DAY_CHECKS), "submission_id,", "BIGINT"
)

VERDICTS = f"""
SELECT submission_id,
       CASE {" ".join(f"WHEN {name} > 0 THEN '{name}'" for name in RATE_CHECKS | DAY_CHECKS)}
            ELSE 'accepted' END AS verdict
FROM {_RATE_VIOLATIONS} JOIN {_DAY_VIOLATIONS} USING (submission_id)
"""

_PROBLEM = "CASE WHEN n = 0 THEN 'missing' WHEN NOT expected THEN 'extra' WHEN n > 1 THEN 'repeated' END AS problem"

SUBMISSION_ID_DIFFERENCES = f"""
SELECT submission_id, load_id, {_PROBLEM}, n FROM {_ID_COUNTS} JOIN submissions USING (submission_id)
WHERE rate_header IS NOT NULL AND problem IS NOT NULL
"""

SUBMISSION_CALENDAR_DIFFERENCES = f"""
WITH days AS (
    SELECT submission_id, date, sum(times)::BIGINT AS n, {_IN_DECEMBER} AS expected
    FROM (SELECT file AS submission_id, date, 1 AS times FROM {_TYPED_DAYS} WHERE date IS NOT NULL
          UNION ALL SELECT submission_id, DATE '2025-12-01' + unnest(range(31))::INT, 0 FROM submissions)
    GROUP BY submission_id, date)
SELECT submission_id, date, {_PROBLEM}, n FROM days JOIN submissions USING (submission_id)
WHERE day_header IS NOT NULL AND problem IS NOT NULL
"""

ACCEPTED_SCENARIO_CURVES = f"""
SELECT submission_id, date, row_number() OVER (curve ORDER BY date)::INT AS day_no, rate AS predicted_rate,
       min(rate) OVER curve - greatest(10, 0.02 * min(rate) OVER curve) AS chart_floor
FROM ({VERDICTS}) JOIN {_TYPED_DAYS} ON file = submission_id WHERE verdict = 'accepted'
WINDOW curve AS (PARTITION BY submission_id)
"""

LOAD_ID_GAPS = """
WITH steps AS (
    SELECT number, lag(number, 1, 0) OVER (ORDER BY number) AS previous
    FROM (SELECT try_cast(load_id[4:] AS BIGINT) AS number
          FROM open_loads WHERE regexp_full_match(load_id, 'TE-[0-9]{9}')))
SELECT printf('TE-%09d', previous + 1) AS first_id, printf('TE-%09d', number - 1) AS last_id,
       number - previous - 1 AS n_missing
FROM steps WHERE n_missing > 0
"""

REPEATED_LOAD_KEYS = f"""
SELECT load_id, if(load_id IS NULL, 'missing', 'repeated') AS problem, count(*) AS n_rows,
       count(DISTINCT update_id) AS n_messages, count(DISTINCT posted_rate) AS n_rates
FROM {nullify_non_finite("load_updates")} GROUP BY load_id HAVING load_id IS NULL OR n_rows > 1
"""
