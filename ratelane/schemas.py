"""Input table schemas and column groups shared across jobs."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
DOUBLE = DoubleType()
LONG = LongType()
DATE = DateType()
TIMESTAMP = TimestampType()


def schema_of(**column_types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


OPEN_LOADS = schema_of(
    load_id=STRING,
    pickup=STRING,
    delivery=STRING,
    pickup_lat=DOUBLE,
    pickup_lon=DOUBLE,
    delivery_lat=DOUBLE,
    delivery_lon=DOUBLE,
    distance=DOUBLE,
    equipment=STRING,
    weight=DOUBLE,
    date=DATE,
    market_index=DOUBLE,
    quote_signal=DOUBLE,
)
LOADS = StructType([*OPEN_LOADS, *schema_of(posted_rate=DOUBLE)])
RATE_FILE = schema_of(load_id=STRING, predicted_rate=DOUBLE)
SCENARIO_FILE = schema_of(
    pickup=STRING,
    delivery=STRING,
    distance=DOUBLE,
    equipment=STRING,
    weight=DOUBLE,
    date=DATE,
    predicted_rate=DOUBLE,
)
SCORES = schema_of(
    cv_r2_mean=DOUBLE, cv_r2_std=DOUBLE, mae=DOUBLE, rmse=DOUBLE, r2=DOUBLE, mape=DOUBLE
)

TABLES = {
    "loads": LOADS,
    "open_loads": OPEN_LOADS,
    "rate_template": StructType([*RATE_FILE, *schema_of(batch_id=LONG, line_no=LONG)]),
    "scenarios": StructType([*schema_of(scenario_id=LONG), *SCENARIO_FILE]),
    "load_lines": schema_of(file_id=LONG, line_no=LONG, line=STRING),
    "load_updates": StructType(
        [*schema_of(update_id=LONG, received_at=TIMESTAMP), *LOADS]
    ),
    "rate_quotes": schema_of(
        load_id=STRING, pricer=STRING, quoted_rate=DOUBLE, quoted_at=TIMESTAMP
    ),
    "past_runs": StructType(
        [
            *schema_of(
                experiment_id=LONG,
                line_no=LONG,
                family=STRING,
                model=STRING,
                split=STRING,
                best_params=STRING,
            ),
            *SCORES,
        ]
    ),
    "submissions": schema_of(
        submission_id=LONG,
        batch_id=LONG,
        rate_header=ArrayType(STRING),
        day_header=ArrayType(STRING),
        pickup=STRING,
        delivery=STRING,
        distance=DOUBLE,
        equipment=STRING,
        weight=DOUBLE,
    ),
    "submission_rates": schema_of(
        submission_id=LONG, **dict.fromkeys(RATE_FILE.names, STRING)
    ),
    "submission_days": schema_of(
        submission_id=LONG, **dict.fromkeys(SCENARIO_FILE.names, STRING)
    ),
    "plain_files": schema_of(file_id=LONG, kind=STRING, content=STRING),
    "prediction_files": schema_of(
        pair_id=LONG,
        batch_id=LONG,
        scenario_id=LONG,
        rates_text=STRING,
        days_text=STRING,
    ),
}

# All columns that a score file may contain, in any order.
SCORE_SHEET_TYPES = StructType(
    [
        *TABLES["past_runs"],
        *schema_of(train_rows=LONG, holdout_rows=LONG, alpha=DOUBLE, l1_ratio=DOUBLE),
    ]
)

LOAD_MEASURES = [field.name for field in LOADS if field.dataType == DOUBLE]
OPEN_LOAD_MEASURES = [field.name for field in OPEN_LOADS if field.dataType == DOUBLE]
LOAD_NON_NUMERIC_COLUMNS = [field.name for field in LOADS if field.dataType != DOUBLE]
CATEGORICAL_COLUMNS = ["equipment", "pickup", "delivery"]
IMPUTABLE_MEASURES = ["weight", "market_index"]
MARKET_MEASURES = ["market_index", "quote_signal"]
