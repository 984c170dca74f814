"""Gradient-boosted trees with squared error loss in Spark ML. Each tree fits the residuals of the preceding trees."""

import math
import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame

from ratelane.errors import InputError
from ratelane.sources.scratch import checkpoint

SEED = 42
# Minimum, target and maximum rows per partition. Sizes stay between the first two while there are idle cores.
PARTITION_ROWS = (20_000, 500_000, 2_000_000)
# Per-core cache budget for concurrent fits. Each fit caches its own copy of the data, at a few hundred bytes per row.
CACHED_ROWS_PER_CORE = 1_000_000


@dataclass(frozen=True)
class Boosting:
    """Hyperparameters for a gradient-boosted model."""

    n_trees: int
    max_depth: int
    learning_rate: float
    """Shrinkage applied to each tree's residual fit. The first tree is the initial estimate and has full weight."""
    row_share: float = 1.0
    """Fraction of rows sampled without replacement for each tree."""
    feature_share: float = 1.0
    """Fraction of features sampled for each split."""
    max_leaves: int | None = None
    """Enforced by requiring at least 1 / max_leaves of a tree's rows in each leaf; does not constrain depth."""
    max_bins: int = 64
    """Maximum number of quantile bins per feature when choosing split candidates."""
    min_leaf_rows: int = 20
    """Minimum rows per leaf, which prevents a single mistyped rate from getting its own leaf."""

    @property
    def leaf_limit(self) -> int | None:
        """``max_leaves``, or None if ``max_depth`` already enforces the limit."""
        return (
            self.max_leaves
            if self.max_leaves and self.max_leaves < 2**self.max_depth
            else None
        )

    def lineage(self) -> "Boosting":
        """Return a key shared by configurations that produce the same tree sequence, ignoring the number of trees."""
        return replace(self, n_trees=0, max_leaves=self.leaf_limit)


# Hyperparameters of the production pricing model.
SELECTED_PARAMS = Boosting(
    n_trees=300, max_depth=4, learning_rate=0.03, row_share=0.7, feature_share=0.7
)


@dataclass(frozen=True)
class BoostedTrees:
    """A fitted model that expects a ``features`` vector column."""

    model: GBTRegressionModel

    @property
    def n_trees(self) -> int:
        """The number of trees, one per boosting round."""
        return self.model.getNumTrees

    def with_output(self, df: DataFrame) -> DataFrame:
        """Add the predicted log rate as ``output`` to a batch or streaming DataFrame."""
        return self.model.transform(df)

    def rmse_by_round(self, df: DataFrame) -> list[float]:
        """Compute the RMSE against ``target`` after each boosting round, in a single scan."""
        return [
            math.sqrt(mse) for mse in self.model.evaluateEachIteration(df, "squared")
        ]

    def split_counts(self, features: Sequence[str]) -> dict[str, int]:
        """Count the splits on each feature across all trees."""
        counts = Counter(
            map(int, re.findall(r"If \(feature (\d+)", self.model.toDebugString))
        )
        return {name: counts[index] for index, name in enumerate(features)}

    def largest_shape(self) -> tuple[int, int]:
        """Return the maximum leaf count and maximum depth across all trees."""
        trees = self.model.trees
        return max(tree.numNodes // 2 + 1 for tree in trees), max(
            tree.depth for tree in trees
        )

    def save(self, path: str) -> None:
        """Save the model to a new directory."""
        self.model.save(path)

    @classmethod
    def load(cls, path: str) -> "BoostedTrees":
        """Load a model written by ``save``."""
        return cls(GBTRegressionModel.load(path))


def with_feature_vector(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add the ``features`` vector column required by Spark ML."""
    return VectorAssembler(inputCols=list(features), outputCol="features").transform(df)


def training_vectors(
    df: DataFrame, features: Sequence[str], n_rows: int, concurrent_fits: int = 1
) -> DataFrame:
    """Replace the feature columns with a vector column and checkpoint the result for repeated scans.

    Partitioning and sorting by id makes samples and models reproducible on a given cluster, whatever the input layout.
    """
    min_rows, target_rows, max_rows = PARTITION_ROWS
    cores = df.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(
        1,
        min(cores // concurrent_fits, n_rows // min_rows),
        math.ceil(n_rows / target_rows),
    )
    if n_partitions > cores:
        # Each tree level blocks on its last task, so use as few full task waves as possible.
        n_partitions = cores * math.ceil(n_rows / (cores * max_rows))
    partitioned_df = df.repartition(n_partitions, "load_id").sortWithinPartitions(
        "load_id"
    )
    return checkpoint(with_feature_vector(partitioned_df, features).drop(*features))


def max_concurrent_fits(train_df: DataFrame, requested_fits: int) -> int:
    """Return how many of the requested fits can run concurrently without spilling cached rows to disk."""
    row_budget = (
        CACHED_ROWS_PER_CORE * train_df.sparkSession.sparkContext.defaultParallelism
    )
    return max(1, min(requested_fits, row_budget // max(train_df.count(), 1)))


def require_rows(train_df: DataFrame) -> DataFrame:
    """Return the training data, raising ``InputError`` if it is empty."""
    if train_df.isEmpty():
        raise InputError("there are no loads to train on")
    return train_df


def fit(train_df: DataFrame, params: Boosting) -> BoostedTrees:
    """Fit gradient-boosted trees on a DataFrame with ``features`` and ``target`` columns."""
    regressor = GBTRegressor(
        labelCol="target",
        predictionCol="output",
        maxIter=params.n_trees,
        maxDepth=params.max_depth,
        # Spark fits its trees to the gradient of the squared error, which is twice the residual.
        stepSize=params.learning_rate / 2,
        subsamplingRate=params.row_share,
        featureSubsetStrategy=str(float(params.feature_share)),
        minWeightFractionPerNode=(
            params.row_share / params.leaf_limit if params.leaf_limit else 0.0
        ),
        maxBins=params.max_bins,
        minInstancesPerNode=params.min_leaf_rows,
        seed=SEED,
    )
    return BoostedTrees(regressor.fit(require_rows(train_df)))
