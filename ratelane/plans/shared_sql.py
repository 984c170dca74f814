"""Shared SQL fragments for the ``*_sql`` modules.

Those modules hold DuckDB reference queries over views named after the input tables. The queries favor clarity over
scalability: they define the expected results, and the tests compare Spark's output against them.
"""

from collections.abc import Sequence

from ratelane.schemas import DOUBLE, TABLES


def nullify_non_finite(table: str) -> str:
    """Build a subquery that replaces a table's NaN and infinite values with null."""
    double_columns = [field.name for field in TABLES[table] if field.dataType == DOUBLE]
    replacements = ", ".join(
        f"CASE WHEN isfinite({name}) THEN {name} END AS {name}"
        for name in double_columns
    )
    return f"(SELECT * REPLACE ({replacements}) FROM {table})"


def cells(
    relation: str, columns: Sequence[str], id_columns: str = "", as_type: str = "DOUBLE"
) -> str:
    """Build a subquery that unpivots ``columns`` into (column_name, value) rows, keeping nulls.

    ``id_columns`` lists the columns to pass through, each followed by a comma.
    """
    names = ", ".join(f"'{name}'" for name in columns)
    values = ", ".join(f'CAST("{name}" AS {as_type})' for name in columns)
    return f"(SELECT {id_columns} unnest([{names}]) AS column_name, unnest([{values}]) AS value FROM {relation})"


def histogram(relation: str, group_by: str, bins: str) -> str:
    """Build a subquery that computes an equal-width histogram of ``value`` per group, ignoring nulls."""
    return f"""(
        WITH known AS (SELECT * FROM {relation} WHERE value IS NOT NULL),
        spans AS (
            SELECT {group_by}, count(*) AS total, min(value) AS low, {bins} AS bins, (max(value) - low) / bins AS bin_width
            FROM known GROUP BY {group_by}),
        placed AS (
            SELECT {group_by}, if(bin_width = 0, 0, least(floor((value - low) / bin_width), bins - 1))::INT AS bin, value
            FROM known JOIN spans USING ({group_by})),
        slots AS (SELECT *, unnest(range(if(bin_width = 0, 1, bins)))::INT AS bin FROM spans)
        SELECT {group_by}, bin, low + bin * bin_width AS bin_lower, bin_width, count(value) AS n,
               n / nullif(total * bin_width, 0) AS density
        FROM slots LEFT JOIN placed USING ({group_by}, bin) GROUP BY {group_by}, bin, low, bin_width, total)"""


def with_features(relation: str) -> str:
    """Build a subquery that adds row-level features to loads."""
    return f"""(
        SELECT *, year(date)::INT AS year, month(date)::INT AS month, day(date)::INT AS day,
            (isodow(date) - 1)::INT AS dayofweek, week(date)::INT AS weekofyear, quarter(date)::INT AS quarter,
            (isodow(date) > 5)::INT AS is_weekend,
            2 * 6371 * 0.621371 * asin(sqrt(
                sin(radians(delivery_lat - pickup_lat) / 2) ^ 2
                + cos(radians(pickup_lat)) * cos(radians(delivery_lat))
                    * sin(radians(delivery_lon - pickup_lon) / 2) ^ 2
            )) AS haversine_miles,
            distance - haversine_miles AS distance_diff,
            delivery_lat - pickup_lat AS lat_diff, delivery_lon - pickup_lon AS lon_diff,
            weight / nullif(distance, 0) AS weight_per_mile, market_index * quote_signal AS mkt_x_quote,
            CASE WHEN weight <= 10000 THEN 'lt10k' WHEN weight <= 20000 THEN '10_20k' WHEN weight <= 30000 THEN '20_30k'
                 WHEN weight <= 40000 THEN '30_40k' WHEN weight > 40000 THEN 'gt40k' END AS weight_bucket
        FROM {relation})"""


def number(expr: str) -> str:
    """Build an expression that parses a decimal string as a finite double, or null if it is invalid."""
    parsed = f"try_cast(trim({expr}) AS DOUBLE)"
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    return f"(CASE WHEN regexp_full_match({expr}, '{pattern}') AND isfinite({parsed}) THEN {parsed} END)"


def day(expr: str) -> str:
    """Build an expression that parses a strict yyyy-MM-dd string as a date, or null if it is invalid."""
    parsed = f"try_cast({expr} AS DATE)"
    return f"(CASE WHEN length({expr}) = 10 AND {parsed}::VARCHAR = {expr} THEN {parsed} END)"


LOADS = nullify_non_finite("loads")
OPEN_LOADS = nullify_non_finite("open_loads")
ALL_LOADS = f"""(
    SELECT 'loads' AS source, * FROM {LOADS} UNION ALL BY NAME SELECT 'open_loads' AS source, * FROM {OPEN_LOADS})"""
