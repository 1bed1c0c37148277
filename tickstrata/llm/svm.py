"""Linear support vector machines with one-vs-one multiclass prediction."""

from collections.abc import Sequence
from itertools import combinations

import numpy as np

_MAX_EPOCHS = 50
_TOLERANCE = 0.1


def fit_svm(
    features: Sequence[np.ndarray], labels: Sequence[int], cost: float = 1.0
) -> np.ndarray:
    """Fit weights that minimize the hinge loss using dual coordinate descent (Hsieh et al., 2008).

    Labels must be 1 or -1 and feature rows must be L2-normalized. The result is deterministic for a given row order.
    """
    weights = np.zeros(len(features[0]), np.float32)
    duals = [0.0] * len(labels)
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_step = 0.0
        for index in rng.permutation(len(labels)):
            row = features[index].astype(np.float32)
            label = int(labels[index])
            step = (
                min(max(duals[index] + 1 - label * float(weights @ row), 0.0), cost)
                - duals[index]
            )
            if step:
                duals[index] += step
                weights += step * label * row
                max_step = max(max_step, abs(step))
        if max_step < _TOLERANCE:
            break
    return weights


def predict_one_vs_one(
    classes: Sequence[str], weights: np.ndarray, features: np.ndarray
) -> tuple[str, float]:
    """Return the class with the highest minimum pairwise margin, and that margin (infinite for a single class).

    ``weights`` has one row per pair in ``combinations(classes, 2)``, where a positive margin favors the first class.
    A class that wins all its pairwise comparisons is always chosen. Ties go to the earlier class.
    """
    min_margins = dict.fromkeys(classes, np.inf)
    for (first, second), margin in zip(
        combinations(classes, 2), (weights @ features).tolist(), strict=True
    ):
        min_margins[first], min_margins[second] = min(min_margins[first], margin), min(
            min_margins[second], -margin
        )
    return max(min_margins.items(), key=lambda entry: entry[1])
