"""Tests for the final model, its prediction files, and the pipeline that generates and validates them."""

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from ratelane.errors import DataQualityError
from ratelane.jobs.forms import fill_stored_forms, store_forms
from ratelane.models.boosting import Boosting
from ratelane.plans.features_sql import SCENARIO_FEATURES, SCORING_MATRIX
from ratelane.schemas import RATE_FILE, SCENARIO_FILE
from ratelane.sources import versions
from ratelane.sources.csv_files import read_csv
from ratelane.sources.outputs import Outputs
from ratelane.sources.scratch import create_local_df
from ratelane.sources.tables import read_table
from tests.support import (
    SimulatedInterruption,
    assert_same_rows,
    fail_on_call,
    create_input_df,
    load,
    read_published_csv,
    write_table,
)

FAST_BOOSTING_PARAMS = Boosting(
    n_trees=15, max_depth=4, learning_rate=0.25, row_share=0.7, feature_share=0.7
)


def test_stored_forms_are_replaced_atomically(spark, tmp_path, monkeypatch):
    lines = [("a", 1), ("b", 1), ("c", 2)]
    template = [
        {"load_id": load_id, "batch_id": batch, "line_no": 1, "predicted_rate": 9.0}
        for load_id, batch in lines
    ]
    stored = store_forms(
        spark, create_input_df(spark, "rate_template", template), str(tmp_path)
    )
    predictions = create_local_df(
        spark, [("a", 100.0), ("c", 300.0), ("on no form", 5.0)], RATE_FILE
    )

    with pytest.raises(DataQualityError, match="repeat a load_id"):
        fill_stored_forms(spark, predictions.union(predictions.limit(1)), str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(SimulatedInterruption):
        fail_on_call(patch, versions, "finish")
        fill_stored_forms(spark, predictions, str(tmp_path))
    assert_same_rows(Outputs(spark, str(tmp_path)).stored_table("forms"), stored)

    for _ in range(2):
        filled = sorted(
            map(tuple, fill_stored_forms(spark, predictions, str(tmp_path)).collect())
        )
        assert filled == [
            ("a", 1, 1, 100.0, False),
            ("b", 1, 1, None, False),
            ("c", 2, 1, 300.0, True),
        ]
    assert read_published_csv(tmp_path, "incomplete_batches").values.tolist() == [
        [1, 1]
    ]
