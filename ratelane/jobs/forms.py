"""Store rate forms and populate them in place with predictions."""

from pyspark.sql import DataFrame, SparkSession

from ratelane.errors import InputError
from ratelane.operators.forms import fill_forms, incomplete_batches
from ratelane.operators.keys import require_unique
from ratelane.sources.outputs import Outputs

FORMS = "forms"


def store_forms(spark: SparkSession, template: DataFrame, forms_dir: str) -> DataFrame:
    """Write blank forms to ``forms_dir`` to be filled later."""
    return Outputs(spark, forms_dir).table(FORMS, template)


def fill_stored_forms(
    spark: SparkSession, predictions: DataFrame, forms_dir: str
) -> DataFrame:
    """Fill the stored forms with predictions, publish and return the new version, and report incomplete batches.

    The previous version remains current until the new one is validated and fully written.
    """
    publisher = Outputs(spark, forms_dir)
    forms = publisher.stored_table(FORMS)
    if forms is None:
        raise InputError(f"the forms are missing from {forms_dir}")
    require_unique(predictions, "load_id", "the predictions")
    filled = publisher.table(FORMS, fill_forms(forms, predictions))
    publisher.report("incomplete_batches", incomplete_batches(filled))
    return filled
