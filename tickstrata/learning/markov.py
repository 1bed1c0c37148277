"""A hidden Markov model with Gaussian emissions, trained with Baum-Welch on many sequences of bounded length.

Each row holds one sequence as an array of observations, and each observation is an array of nullable features. Tasks
run the forward-backward algorithm on their sequences, and Spark sums the small set of expected counts they return.
"""

import logging
import sys
from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, posexplode

# Variance floor that stops a state from collapsing onto one repeated value. Assumes roughly unit-scale features.
_MIN_VARIANCE = 0.1
# Additive smoothing, so that unseen events never get zero probability.
_PSEUDO_COUNT = 1e-6

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class MarkovModel:
    """HMM parameters. Each array has one row per state; ``means`` and ``variances`` have one column per feature."""

    shares: np.ndarray
    transitions: np.ndarray
    means: np.ndarray
    variances: np.ndarray


def fit(
    sequences: DataFrame,
    model: MarkovModel,
    tolerance: float = 1e-3,
    max_steps: int = 30,
) -> MarkovModel:
    """Run Baum-Welch on a column of sequences until the mean log likelihood improves by less than ``tolerance``."""
    prev_log_likelihood = -np.inf
    for _ in range(max_steps):
        counts = sequences.mapInArrow(
            partial(_expected_counts, model), "name string, counts array<double>"
        )
        totals = defaultdict(list)
        for name, _, total in sorted(
            counts.select("name", posexplode("counts"))
            .groupBy(1, 2)
            .sum("col")
            .collect()
        ):
            totals[name].append(total)
        if not totals:
            break
        model = _maximization_step(totals, states=len(model.shares))
        log_likelihood = totals["likelihood"][0] / sum(totals["visits"])
        if log_likelihood - prev_log_likelihood < tolerance:
            break
        prev_log_likelihood = log_likelihood
    else:
        logging.getLogger(__name__).warning(
            "the Markov model was still improving after %d steps", max_steps
        )
    return model


def state_probabilities(sequence: Column, model: MarkovModel, state: int) -> Column:
    """Return the posterior probability of ``state`` at each time step, given the whole sequence."""

    @arrow_udf("array<double>")
    def probabilities(sequences: pa.Array) -> pa.Array:
        observations, lengths = _unpack_sequences(sequences)
        posterior, _, _ = _forward_backward(model, observations, lengths)
        return pa.ListArray.from_arrays(
            np.append(0, lengths.cumsum()), posterior[:, state]
        )

    return probabilities(sequence)


def _unpack_sequences(sequences: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix with one row per time step (nulls become NaN) and the length of each sequence."""
    steps = sequences.flatten()
    return (
        steps.flatten().to_numpy(zero_copy_only=False).reshape(len(steps), -1),
        sequences.value_lengths().to_numpy(),
    )


def _forward_backward(
    model: MarkovModel, observations: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the state posteriors per time step, the expected transition counts and the log likelihood.

    Vectorized across sequences, so the number of iterations depends only on the longest sequence.
    """
    squared_errors = (observations[:, None, :] - model.means) ** 2 / model.variances
    density = (
        np.exp(-0.5 * np.nansum(squared_errors + np.log(model.variances), axis=2))
        + np.finfo(float).tiny
    )
    starts = lengths.cumsum() - lengths
    successors = [
        starts[lengths > offset] + offset for offset in range(1, lengths.max())
    ]

    # ``scaled_density`` is each state's emission density divided by the observation's likelihood given earlier ones.
    forward = np.empty_like(density)
    scaled_density = np.empty_like(density)
    log_likelihood = 0.0
    for rows in (starts, *successors):
        predicted = (
            model.shares if rows is starts else forward[rows - 1] @ model.transitions
        )
        normalizer = (predicted * density[rows]).sum(axis=1, keepdims=True)
        scaled_density[rows] = density[rows] / normalizer
        forward[rows] = predicted * scaled_density[rows]
        log_likelihood += np.log(normalizer).sum()

    backward = np.ones_like(density)
    transition_weights = np.zeros_like(model.transitions)
    for rows in reversed(successors):
        weighted_backward = scaled_density[rows] * backward[rows]
        backward[rows - 1] = weighted_backward @ model.transitions.T
        transition_weights += forward[rows - 1].T @ weighted_backward
    return (
        np.minimum(forward * backward, 1),
        transition_weights * model.transitions,
        log_likelihood,
    )


def _expected_counts(
    model: MarkovModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        observations, lengths = _unpack_sequences(batch.column(0))
        posterior, transition_counts, log_likelihood = _forward_backward(
            model, observations, lengths
        )
        counts = {
            "likelihood": log_likelihood,
            "visits": posterior.sum(axis=0),
            "moves": transition_counts,
            "observed": posterior.T @ ~np.isnan(observations),
            "sums": posterior.T @ np.nan_to_num(observations),
            "squares": posterior.T @ np.nan_to_num(observations**2),
        }
        yield pa.record_batch(
            {
                "name": list(counts),
                "counts": [np.ravel(values) for values in counts.values()],
            }
        )


def _maximization_step(totals: Mapping[str, list[float]], states: int) -> MarkovModel:
    visits, transitions, observed_counts, sums, sum_squares = (
        np.reshape(totals[name], (states, -1)) + _PSEUDO_COUNT
        for name in ("visits", "moves", "observed", "sums", "squares")
    )
    means = sums / observed_counts
    variances = np.maximum(sum_squares / observed_counts - means**2, _MIN_VARIANCE)
    return MarkovModel(
        visits.ravel() / visits.sum(),
        transitions / transitions.sum(axis=1, keepdims=True),
        means,
        variances,
    )
