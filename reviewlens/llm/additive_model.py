"""A logistic additive model with pairwise interactions, stored as lookup tables.

Based on Lou, Caruana, Gehrke and Hooker, "Accurate Intelligible Models with Pairwise Interactions",
2013. Cyclic boosting fits a shallow tree over each term's bins and adds it to that term's table.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations
from typing import Any

import numpy as np

Features = Mapping[str, np.ndarray]
# The names of the one or two features that index a lookup table.
Term = tuple[str, ...]

# Bins per feature, keyed by the number of features in the term.
_BINS = {1: 256, 2: 32}


@dataclass(frozen=True)
class BoostingConfig:
    """Boost main effects for `rounds`, then the top `pairs` interactions for `pair_rounds`."""

    rounds: int = 100
    pairs: int = 8
    pair_rounds: int = 50
    step: float = 0.1
    ridge: float = 2.0


DEFAULT_BOOSTING = BoostingConfig()


@dataclass(frozen=True)
class AdditiveModel:
    """Models log odds as `intercept` plus one entry per table, with features binned by `edges`."""

    edges: dict[str, np.ndarray]
    intercept: float
    tables: dict[Term, np.ndarray]

    @classmethod
    def fit(
        cls,
        features: Features,
        labels: np.ndarray,
        config: BoostingConfig = DEFAULT_BOOSTING,
    ) -> "AdditiveModel":
        """Fit the model to labels in [0, 1]. With no training rows, it always predicts 0.5."""
        if not len(labels):
            return cls({}, 0.0, {})
        quantiles = np.arange(1, _BINS[1]) / _BINS[1]
        edges = {
            name: np.quantile(values, quantiles) for name, values in features.items()
        }
        intercept = float(np.log((labels.sum() + 1) / ((1 - labels).sum() + 1)))
        logits = np.full(len(labels), intercept)
        booster = _Booster(_bin_features(features, edges), labels, logits, config)
        tables = booster.cycle([(name,) for name in features], config.rounds)
        pairs = sorted(
            combinations(features, 2), key=lambda pair: -booster.grow(pair)[0]
        )
        tables |= booster.cycle(pairs[: config.pairs], config.pair_rounds)
        return cls(edges, intercept, tables)

    def probabilities(self, features: Features) -> np.ndarray:
        """Predict the probability of label 1 for each row."""
        bins = _bin_features(features, self.edges)
        logits = np.full(len(next(iter(features.values()))), self.intercept)
        for term, table in self.tables.items():
            logits += table[_cells(bins, term)]
        return _sigmoid(logits)

    def to_json(self) -> dict[str, Any]:
        return {
            "edges": {name: edges.tolist() for name, edges in self.edges.items()},
            "intercept": self.intercept,
            "tables": [[term, table.tolist()] for term, table in self.tables.items()],
        }

    @classmethod
    def from_json(cls, data: Mapping[str, Any]) -> "AdditiveModel":
        edges = {name: np.array(edges) for name, edges in data["edges"].items()}
        tables = {tuple(term): np.array(table) for term, table in data["tables"]}
        return cls(edges, data["intercept"], tables)


@dataclass
class _Booster:
    """Boosting state: the binned training rows and their current log odds (`odds`)."""

    bins: Features
    labels: np.ndarray
    odds: np.ndarray
    boosting: BoostingConfig

    def cycle(self, terms: Sequence[Term], rounds: int) -> dict[Term, np.ndarray]:
        tables = {term: np.zeros(_BINS[len(term)] ** len(term)) for term in terms}
        for term in [*terms] * rounds:
            update = self.boosting.step * self.grow(term)[1]
            tables[term] += update
            self.odds += update[_cells(self.bins, term)]
        return tables

    def grow(self, term: Term) -> tuple[float, np.ndarray]:
        """Fit the best tree with one split per feature; return its gain and per-cell Newton step."""
        shape = (_BINS[len(term)],) * len(term)
        cells = _cells(self.bins, term)
        probs = _sigmoid(self.odds)
        derivatives = self.labels - probs, probs * (1 - probs)
        sums = np.reshape(
            [np.bincount(cells, d, np.prod(shape)) for d in derivatives], (2, 1, *shape)
        )
        for axis in range(2, sums.ndim):
            left_sums = sums.cumsum(axis)
            sums = np.concatenate(
                [left_sums, left_sums.take([-1], axis) - left_sums], axis=1
            )
        steps = sums[0] / (sums[1] + self.boosting.ridge)
        gains = (sums[0] * steps).sum(axis=0)
        splits = np.unravel_index(gains.argmax(), shape)
        leaves = sum(
            (bins > splits[axis]) << axis for axis, bins in enumerate(np.indices(shape))
        )
        return gains[splits], steps[:, *splits][leaves].ravel()


def _bin_features(features: Features, edges: Features) -> Features:
    return {
        name: np.searchsorted(bin_edges, features[name])
        for name, bin_edges in edges.items()
    }


def _cells(bins: Features, term: Term) -> np.ndarray:
    """Return each row's index into the term's flattened lookup table."""
    if len(term) == 1:
        return bins[term[0]]
    first, second = (bins[name] // (_BINS[1] // _BINS[2]) for name in term)
    return first * _BINS[2] + second


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
