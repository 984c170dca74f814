"""Test helpers for building small tables and comparing results."""

import contextlib
import io
import math
from datetime import date
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from ratelane.operators.columns import nullify_non_finite
from ratelane.schemas import TABLES
from ratelane.sources.scratch import create_local_df

DEFAULT_LOAD = {
    "pickup": "Ashby",
    "delivery": "Brent",
    "pickup_lat": 38.0,
    "pickup_lon": -84.5,
    "delivery_lat": 41.0,
    "delivery_lon": -85.0,
    "distance": 250.0,
    "equipment": "Dry Van",
    "weight": 30_000.0,
    "date": date(2025, 1, 15),
    "market_index": 1.0,
    "quote_signal": 2.0,
    "posted_rate": 800.0,
}


def load(load_id, **overrides):
    """Build a load record from the default values and the given overrides."""
    return {"load_id": load_id, **DEFAULT_LOAD, **overrides}


def write_table(input_dir, name, rows, part="part-0"):
    """Write dicts or an Arrow table as one Parquet part file of an input table and return ``input_dir``."""
    table = (
        rows
        if isinstance(rows, pa.Table)
        else pa.Table.from_pylist(rows, to_arrow_schema(TABLES[name]))
    )
    table_dir = Path(input_dir) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, table_dir / f"{part}.parquet")
    return str(input_dir)


def create_input_df(spark, name, rows):
    """Create a DataFrame from dicts with an input table's schema, nullifying non-finite values as the readers do."""
    schema = TABLES[name]
    values = [[row.get(column) for column in schema.names] for row in rows]
    return nullify_non_finite(create_local_df(spark, values, schema))


def read_pandas(input_dir, name):
    """Read an input table into pandas, replacing infinities with NaN."""
    return (
        pq.read_table(f"{input_dir}/{name}.parquet")
        .to_pandas()
        .replace([np.inf, -np.inf], np.nan)
    )


def published_folder(output_dir, name):
    """Return the directory of an output's latest published version."""
    return max(
        marker.parent for marker in (Path(output_dir) / name).glob("v*/_PUBLISHED")
    )


def read_published_csv(output_dir, name):
    """Read an output's latest published CSV files in filename order, as a downstream consumer would."""
    parts = [
        pd.read_csv(part)
        for part in sorted(published_folder(output_dir, name).glob("*.csv"))
    ]
    return pd.concat(
        [part for part in parts if len(part)] or parts[:1], ignore_index=True
    )


def run_sql(input_dir, sql):
    """Run a DuckDB query over the Parquet tables in ``input_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(input_dir).glob("*.parquet"):
            pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{pattern}')"
            )
        return connection.execute(sql).to_arrow_table()


def _sorted_rows(table):
    def sort_key(row):
        non_float_values = [
            repr(value) for value in row if not isinstance(value, float)
        ]
        return non_float_values, [
            float(f"{value:.6g}") for value in row if isinstance(value, float)
        ]

    return sorted(zip(*table.to_pydict().values()), key=sort_key)


def assert_same_rows(actual, expected):
    """Assert that two DataFrames or Arrow tables have the same columns, types and rows, ignoring row order."""
    actual, expected = (
        table if isinstance(table, pa.Table) else table.toArrow()
        for table in (actual, expected)
    )
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        for name, actual_value, expected_value in zip(
            actual.column_names, actual_row, expected_row
        ):
            both_floats = isinstance(actual_value, float) and expected_value is not None
            is_close = both_floats and math.isclose(
                actual_value, expected_value, rel_tol=1e-9, abs_tol=1e-9
            )
            assert (
                is_close or actual_value == expected_value
            ), f"{name}: {actual_row} != {expected_row}"


def physical_plan(df):
    """Return the physical plan printed by ``df.explain()``."""
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def fail_on_call(monkeypatch, target, name, when=lambda *args, **kwargs: True):
    """Patch a function to raise ``SimulatedInterruption`` whenever its arguments satisfy ``when``."""
    original = getattr(target, name)

    def wrapper(*args, **kwargs):
        if when(*args, **kwargs):
            raise SimulatedInterruption(name)
        return original(*args, **kwargs)

    monkeypatch.setattr(target, name, wrapper)


class SimulatedInterruption(Exception):
    """Raised by tests to simulate a job being interrupted."""


def reference_regression_metrics(actual, predicted):
    """Compute MAE, RMSE, R2 and MAPE with NumPy. R2 is undefined (None) when the actual values are constant."""
    errors = np.asarray(actual) - np.asarray(predicted)
    mse = np.mean(errors**2)
    relative_errors = np.abs(errors / (np.asarray(actual) + 1e-9))
    r2 = 1 - mse / np.var(actual) if np.ptp(actual) else None
    return [np.abs(errors).mean(), np.sqrt(mse), r2, 100 * relative_errors.mean()]
