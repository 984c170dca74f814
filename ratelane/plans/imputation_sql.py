"""SQL equivalents of the imputation plans. Nearest neighbours are found by brute-force search."""

from collections.abc import Sequence

from ratelane.plans.shared_sql import LOADS, OPEN_LOADS, cells, histogram
from ratelane.schemas import IMPUTABLE_MEASURES, LOAD_MEASURES, OPEN_LOAD_MEASURES

_MARKS = (
    "weight IS NULL AS weight_missing, market_index IS NULL AS market_index_missing"
)
_RESULT = "load_id, weight, market_index, weight_missing, market_index_missing"


def _constant_imputation_sql(name: str) -> str:
    mode = f"SELECT {name} FROM {LOADS} WHERE {name} IS NOT NULL GROUP BY {name} ORDER BY count(*) DESC, {name} LIMIT 1"
    return f"""coalesce({name}, avg({name}) OVER ()) AS {name}_by_mean,
               coalesce({name}, (SELECT median({name}) FROM {LOADS})) AS {name}_by_median,
               coalesce({name}, ({mode})) AS {name}_by_mode"""


IMPUTE_CONSTANTS = f"SELECT load_id, {_constant_imputation_sql('weight')}, {_constant_imputation_sql('market_index')}, {_MARKS} FROM {LOADS}"


def _knn_imputation_sql(
    relation: str,
    features: Sequence[str],
    scale: str = "1",
    join_condition: str = "true",
) -> str:
    squared_diffs = [
        f"((gap.{feature} - donor.{feature}) / {scale.format(feature)}) ^ 2"
        for feature in features
    ]
    squared_distance = " + ".join(f"coalesce({term}, 0)" for term in squared_diffs)
    n_shared_features = " + ".join(
        f"({term} IS NOT NULL)::INT" for term in squared_diffs
    )

    def impute_sql(name: str) -> str:
        return f"""(
            SELECT load_id, list_avg(min_by(value, (total / shared, donor_id), 5)) AS fill FROM (
                SELECT gap.load_id, donor.load_id AS donor_id, donor.{name} AS value,
                       {squared_distance} AS total, {n_shared_features} AS shared
                FROM (FROM {relation} WHERE {name} IS NULL) gap
                JOIN (FROM {LOADS} WHERE {name} IS NOT NULL) donor ON {join_condition})
            WHERE shared > 0 GROUP BY load_id)"""

    return f"""(
        SELECT given.* REPLACE (
                   coalesce(weight, w.fill, (SELECT avg(weight) FROM {LOADS})) AS weight,
                   coalesce(market_index, m.fill, (SELECT avg(market_index) FROM {LOADS})) AS market_index)
        FROM (SELECT *, {_MARKS} FROM {relation}) given
        LEFT JOIN {impute_sql("weight")} w USING (load_id) LEFT JOIN {impute_sql("market_index")} m USING (load_id))"""


FILLED_LOADS = _knn_imputation_sql(LOADS, LOAD_MEASURES)

IMPUTE_NEIGHBOURS = f"SELECT {_RESULT} FROM {FILLED_LOADS}"

_DEVIATION = f"(SELECT nullif(stddev_pop({{}}), 0) FROM {LOADS})"
IMPUTE_NEIGHBOURS_SCALED = f"""
SELECT {_RESULT} FROM {_knn_imputation_sql(OPEN_LOADS, OPEN_LOAD_MEASURES, _DEVIATION, "gap.equipment = donor.equipment")}
"""

# Requires a relation named ``filled`` containing the KNN-imputed priced loads.
FILLED_OPEN_LOADS = f"""(
    SELECT * REPLACE (coalesce(weight, (SELECT median(weight) FROM filled)) AS weight,
                      coalesce(market_index, (SELECT median(market_index) FROM filled)) AS market_index)
    FROM (SELECT *, {_MARKS} FROM {OPEN_LOADS}))"""

IMPUTE_OPEN_LOADS = f"WITH filled AS MATERIALIZED {FILLED_LOADS} SELECT {_RESULT} FROM {FILLED_OPEN_LOADS}"

IMPUTATION_DENSITIES = f"""
WITH sorted AS MATERIALIZED (
    SELECT column_name, value,
           if(if(column_name = 'weight', weight_missing, market_index_missing), 'imputed', 'observed') AS series
    FROM {cells(FILLED_LOADS, IMPUTABLE_MEASURES, "weight_missing, market_index_missing,")})
SELECT * FROM {histogram("sorted", "column_name, series", "if(series = 'observed', 40, 20)")}
"""
