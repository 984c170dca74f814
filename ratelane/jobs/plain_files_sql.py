"""SQL equivalents of the CSV import and validation jobs."""

from ratelane.operators.plain_files import REQUIRED_COLUMNS, COLUMNS_BY_SIDE
from ratelane.plans.audits_sql import csv_fields_sql
from ratelane.plans.shared_sql import day, nullify_non_finite, number


def _lines(relation: str, content: str) -> str:
    """Build a subquery with one row per line: ``line_no``, ``line``, ``text`` (trailing CR stripped) and ``fields``."""
    return f"""(
        SELECT *, if(ends_with(line, chr(13)), line[:-2], line) AS text, {csv_fields_sql("text")} AS fields
        FROM (SELECT * EXCLUDE (pieces, {content}), generate_subscripts(pieces, 1) AS line_no, unnest(pieces) AS line,
                     len(pieces) AS n_pieces
              FROM (SELECT *, string_split({content}[if(starts_with({content}, chr(65279)), 2, 1):], chr(10)) AS pieces
                    FROM {relation}))
        WHERE line != '' OR line_no < n_pieces)"""


_TEXTS = {
    name: f"if(kind = '{kind}', nullif(fields[list_position(header, '{name}')], ''), NULL)"
    for kind, names in REQUIRED_COLUMNS.items()
    for name in names
}
_TYPED = (
    _TEXTS
    | {name: number(_TEXTS[name]) for name in ("distance", "weight")}
    | {"date": day(_TEXTS["date"])}
)

IMPORT_PLAIN_FILES = f"""
WITH lines AS (
    SELECT *, first(fields) OVER (PARTITION BY file_id ORDER BY line_no) AS header,
           if(kind = 'form', {REQUIRED_COLUMNS["form"]}, {REQUIRED_COLUMNS["what_if"]}) AS needed
    FROM {_lines("plain_files", "content")} WHERE kind IN ('delivery', 'form', 'what_if'))
SELECT file_id, kind, line_no, line,
       CASE WHEN kind = 'delivery' THEN 'imported'
            WHEN text = '' THEN 'skipped'
            WHEN list_sort([name FOR name IN header IF name IN needed]) IS DISTINCT FROM list_sort(needed)
                THEN 'bad_header'
            WHEN line_no = 1 THEN 'header'
            WHEN len(fields) IS DISTINCT FROM len(header) OR {_TYPED["load_id"]} IS NULL AND {_TYPED["date"]} IS NULL
                OR {_TYPED["distance"]} IS NULL AND {_TEXTS["distance"]} != 'NaN'
                OR {_TYPED["weight"]} IS NULL AND {_TEXTS["weight"]} != 'NaN' THEN 'rejected'
            ELSE 'imported' END AS status,
       {", ".join(f"if(status = 'imported', {value}, NULL) AS {name}" for name, value in _TYPED.items())}
FROM lines
"""


def _file_tables_sql(side: str) -> str:
    """Build the CTEs ``<side>_lines``, ``<side>_files`` (readable files) and ``<side>_rows`` (data rows)."""
    lines = _lines(
        f"(SELECT pair_id, batch_id, scenario_id, {side}_text FROM prediction_files)",
        f"{side}_text",
    )
    columns = ", ".join(
        f"nullif(fields[{position}], '') AS {name}"
        for position, name in enumerate(COLUMNS_BY_SIDE[side], start=1)
    )
    return f"""
        {side}_lines AS MATERIALIZED (FROM {lines} WHERE text != ''),
        {side}_files AS (
            SELECT pair_id, first(fields ORDER BY line_no) AS {side}_header, count(*) - 1 AS n_{side} FROM {side}_lines
            GROUP BY pair_id HAVING count(fields) = count(*) AND max(len(fields)) = len({side}_header)),
        {side}_rows AS (
            SELECT pair_id, batch_id, scenario_id, {columns} FROM {side}_lines
            QUALIFY line_no > min(line_no) OVER (PARTITION BY pair_id))"""


def _mismatch_sql(column: str) -> str:
    return f"bool_or((abs({number(f'd.{column}')} - s.{column}) <= 1e-8 + 1e-5 * abs(s.{column})) IS NOT true)"


VALIDATE_FILES = f"""
WITH {_file_tables_sql("rates")}, {_file_tables_sql("days")},
forms AS (SELECT batch_id, count(*) AS n_lines FROM rate_template GROUP BY batch_id),
rates AS (
    SELECT pair_id, count(DISTINCT load_id) AS n_ids, count(line_no) AS n_matched,
           count({number("r.predicted_rate")}) AS n_numbers, min({number("r.predicted_rate")}) AS least_rate
    FROM rates_rows r LEFT JOIN rate_template USING (batch_id, load_id) GROUP BY pair_id),
days AS (
    SELECT pair_id, CASE
        WHEN count(day) < count(*) THEN 'bad_date'
        WHEN count({number("d.distance")}) < count(*) THEN 'bad_distance'
        WHEN count({number("d.weight")}) < count(*) THEN 'bad_weight'
        WHEN count({number("d.predicted_rate")}) < count(*) THEN 'bad_day_rate'
        WHEN count(DISTINCT day) < count(*) THEN 'repeated_date'
        WHEN count(*) != 31 OR min(day) != DATE '2025-12-01' OR max(day) != DATE '2025-12-31' THEN 'calendar'
        WHEN bool_or((d.pickup = s.pickup) IS NOT true) THEN 'wrong_pickup'
        WHEN bool_or((d.delivery = s.delivery) IS NOT true) THEN 'wrong_delivery'
        WHEN {_mismatch_sql("distance")} THEN 'wrong_distance'
        WHEN bool_or((d.equipment = s.equipment) IS NOT true) THEN 'wrong_equipment'
        WHEN {_mismatch_sql("weight")} THEN 'wrong_weight'
        WHEN min({number("d.predicted_rate")}) <= 0 THEN 'day_rate_not_positive' ELSE 'accepted' END AS day_verdict
    FROM (SELECT *, {day("date")} AS day FROM days_rows) d
    LEFT JOIN {nullify_non_finite("scenarios")} s ON s.scenario_id = d.scenario_id AND s.date = day GROUP BY pair_id)
SELECT pair_id, CASE
           WHEN rates_text IS NULL THEN 'rates_absent'
           WHEN n_rates IS NULL THEN 'rates_unreadable'
           WHEN rates_header != {COLUMNS_BY_SIDE["rates"]} THEN 'rates_header'
           WHEN n_rates != coalesce(n_lines, 0) THEN 'row_count'
           WHEN n_ids < n_rates THEN 'bad_ids'
           WHEN n_matched < n_rates THEN 'id_mismatch'
           WHEN n_numbers < n_rates THEN 'bad_rate'
           WHEN least_rate <= 0 THEN 'rate_not_positive'
           WHEN days_text IS NULL THEN 'days_absent'
           WHEN n_days IS NULL THEN 'days_unreadable'
           WHEN days_header != {COLUMNS_BY_SIDE["days"]} THEN 'days_header'
           ELSE coalesce(day_verdict, 'calendar') END AS verdict,
       n_rates AS rate_rows, n_days AS day_rows,
       if(verdict = 'id_mismatch', n_lines - n_matched, NULL) AS missing_ids,
       if(verdict = 'id_mismatch', n_ids - n_matched, NULL) AS extra_ids
FROM prediction_files LEFT JOIN forms USING (batch_id) LEFT JOIN rates_files USING (pair_id)
LEFT JOIN days_files USING (pair_id) LEFT JOIN rates USING (pair_id) LEFT JOIN days USING (pair_id)
"""
