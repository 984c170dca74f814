"""Score document quality with an additive model over text features."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelane.llm import additive_model
from ratelane.llm.additive_model import AdditiveModel, BoostingConfig
from ratelane.llm.batches import map_slices
from ratelane.llm.expressions import utf8
from ratelane.llm.frames import unique_column_name
from ratelane.llm.text_features import FEATURES, feature_matrix

MAX_TRAINING_ROWS = 50_000
MIN_SCORE = 0.7


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    config: BoostingConfig = BoostingConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> AdditiveModel:
    """Fit a model on at most ``max_rows`` labelled documents, sampled by id hash.

    ``max_rows`` also bounds everything that is broadcast or collected. Features come from the text only. Null ids and
    labels other than 0 or 1 are ignored, and multiple labels for a document are averaged. With no training examples,
    the model scores every text 0.9 and so rejects none.
    """
    valid_labels = labels.filter(
        F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull()
    )
    mean_labels = valid_labels.groupBy(F.col(id_col).alias("id")).agg(
        F.avg(label_col).alias("label")
    )
    sampled_labels = mean_labels.orderBy(F.xxhash64("id"), "id").limit(max_rows)
    texts = docs.select(F.col(id_col).alias("id"), utf8(text_col).alias("data")).join(
        F.broadcast(sampled_labels), "id"
    )
    features = texts.select(
        "id",
        "label",
        map_slices(feature_matrix, "array<double>", F.col("data")).alias("features"),
    )
    # Reapply the limit, since duplicate document ids can fan out the join.
    examples = (
        features.orderBy(F.xxhash64("id"), "id", "features").limit(max_rows).toArrow()
    )
    feature_rows = (
        examples["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    return additive_model.fit(feature_rows, examples["label"].to_numpy(), config)


def with_scores(
    docs: DataFrame,
    model: AdditiveModel,
    text_col: str = "text",
    score_col: str = "score",
) -> DataFrame:
    """Add the predicted probability that each document is high quality, based on its full text.

    Null text is scored as empty text, and identical texts get the same score. All rows and columns are preserved,
    except that an existing ``score_col`` is overwritten. Empty input yields empty output.
    """
    score = map_slices(
        lambda texts: model.probabilities(feature_matrix(texts)),
        "double",
        utf8(text_col),
    )
    return docs.withColumn(score_col, score)


def filter_by_quality(
    docs: DataFrame,
    model: AdditiveModel,
    min_score: float = MIN_SCORE,
    text_col: str = "text",
) -> DataFrame:
    """Return the unmodified rows whose ``with_scores`` score is at least ``min_score``."""
    score_col = unique_column_name(docs, "score")
    return (
        with_scores(docs, model, text_col, score_col)
        .filter(F.col(score_col) >= min_score)
        .drop(score_col)
    )
