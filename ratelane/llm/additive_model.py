"""A generalised additive classifier with pairwise interactions (Lou, Caruana, Gehrke and Hooker, 2013).

The log odds are a sum of table lookups, with one table per feature and one per selected feature pair. Cyclic gradient
boosting adds one shallow tree to each table in turn, so the model can be visualised as curves and heat maps.
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np

# Positive rate of the pseudo-observation added to every fit, so a model with no training data accepts every row.
PRIOR = 0.9


@dataclass(frozen=True)
class BoostingConfig:
    """Binning and boosting hyperparameters. ``smoothing`` is an L2 penalty that shrinks leaves with few samples."""

    bins: int = 128
    pair_bins: int = 16
    n_pairs: int = 8
    rounds: int = 40
    pair_rounds: int = 20
    learning_rate: float = 0.1
    smoothing: float = 1.0


@dataclass(frozen=True)
class Term:
    """A lookup table of log odds over the bins of one or two features."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    @classmethod
    def blank(cls, features: tuple[int, ...], all_edges: list[np.ndarray]) -> "Term":
        """Create a term with a zero-initialised table."""
        edges = tuple(all_edges[feature] for feature in features)
        return cls(
            features, edges, np.zeros([len(bin_edges) + 1 for bin_edges in edges])
        )

    def cells(self, x: np.ndarray) -> np.ndarray:
        """Return each sample's index into the flattened table."""
        bins = [
            np.searchsorted(edges, x[:, feature])
            for feature, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model. Its size depends only on the boosting config."""

    intercept: float
    terms: list[Term]

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each row of the feature matrix."""
        log_odds = np.full(len(x), self.intercept)
        for term in self.terms:
            log_odds += term.table.take(term.cells(x))
        return _logistic(log_odds)


def fit(
    x: np.ndarray, labels: np.ndarray, config: BoostingConfig = BoostingConfig()
) -> AdditiveModel:
    """Fit the main effects, then the pairwise interactions with the highest gain on the residuals."""
    positive_rate = (labels.sum() + PRIOR) / (len(labels) + 1)
    intercept = float(np.log(positive_rate / (1 - positive_rate)))
    if not len(labels):
        return AdditiveModel(intercept, [])
    log_odds = np.full(len(labels), intercept)
    features = range(x.shape[1])
    main_edges, pair_edges = (
        [_bin_edges(column, bins) for column in x.T]
        for bins in (config.bins, config.pair_bins)
    )

    main_terms = [Term.blank((feature,), main_edges) for feature in features]
    _boost(main_terms, x, labels, log_odds, config.rounds, config)
    predicted = _logistic(log_odds)
    pair_terms = [Term.blank(pair, pair_edges) for pair in combinations(features, 2)]
    pair_terms.sort(
        key=lambda term: -_fit_best_tree(
            term, term.cells(x), labels, predicted, config.smoothing
        )[0]
    )
    pair_terms = pair_terms[: config.n_pairs]
    _boost(pair_terms, x, labels, log_odds, config.pair_rounds, config)
    return AdditiveModel(intercept, main_terms + pair_terms)


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _bin_edges(values: np.ndarray, bins: int) -> np.ndarray:
    """Return bin edges between observed values: half quantile-based, and half equal-width to capture gaps."""
    distinct = np.unique(values)
    steps = np.linspace(0, 1, bins // 2, endpoint=False)
    candidates = np.concatenate(
        [np.quantile(values, steps), distinct[0] + steps * (distinct[-1] - distinct[0])]
    )
    upper_idx = np.unique(np.searchsorted(distinct, candidates, side="right"))
    upper_idx = upper_idx[upper_idx < len(distinct)]
    return (distinct[upper_idx - 1] + distinct[upper_idx]) / 2


def _boost(
    terms: list[Term],
    x: np.ndarray,
    labels: np.ndarray,
    log_odds: np.ndarray,
    rounds: int,
    config: BoostingConfig,
) -> None:
    """Add one tree per round to each term's table, updating ``log_odds`` in place."""
    term_cells = [(term, term.cells(x)) for term in terms]
    for _ in range(rounds):
        for term, cells in term_cells:
            _, tree = _fit_best_tree(
                term, cells, labels, _logistic(log_odds), config.smoothing
            )
            term.table[...] += config.learning_rate * tree
            log_odds += config.learning_rate * tree.take(cells)


def _fit_best_tree(
    term: Term,
    cells: np.ndarray,
    labels: np.ndarray,
    predicted: np.ndarray,
    smoothing: float,
) -> tuple[float, np.ndarray]:
    """Return the gain and per-cell Newton step of the best tree that splits once on each of the term's features."""
    shape = term.table.shape

    def sum_by_leaf(weights: np.ndarray) -> np.ndarray:
        leaves = [np.bincount(cells, weights, term.table.size).reshape(shape)]
        for axis in range(len(shape)):
            prefix_sums = [leaf.cumsum(axis) for leaf in leaves]
            leaves = [
                child
                for left in prefix_sums
                for child in (left, left.take([-1], axis) - left)
            ]
        return np.stack(leaves, axis=-1)

    gradients = sum_by_leaf(labels - predicted)
    hessians = sum_by_leaf(predicted * (1 - predicted)) + smoothing
    gains = (gradients**2 / hessians).sum(axis=-1)
    splits = np.unravel_index(gains.argmax(), shape)
    steps = (gradients[splits] / hessians[splits]).reshape((2,) * len(shape))
    return (
        gains[splits],
        steps[
            np.ix_(
                *(
                    (np.arange(size) > split).astype(int)
                    for size, split in zip(shape, splits)
                )
            )
        ],
    )
