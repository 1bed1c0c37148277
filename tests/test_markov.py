"""Test the hidden Markov model against brute-force path enumeration and known generating parameters."""

import math
from itertools import pairwise, product
from statistics import NormalDist

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.compare import collect_tuples
from tickstrata.learning import markov
from tickstrata.session import create_small_dataframe

SEQUENCE_SCHEMA = "steps array<array<double>>"
TRUE_MODEL = markov.MarkovModel(
    shares=np.array([0.75, 0.25]),
    transitions=np.array([[0.95, 0.05], [0.15, 0.85]]),
    means=np.array([[0.0, -1.0], [0.0, 1.0]]),
    variances=np.array([[1.0, 1.0], [9.0, 0.5]]),
)


def path_likelihood(
    path: tuple[int, ...], observations: list[list[float | None]]
) -> float:
    emission_densities = [
        NormalDist(
            TRUE_MODEL.means[state, feature],
            math.sqrt(TRUE_MODEL.variances[state, feature]),
        ).pdf(value)
        for state, observation in zip(path, observations, strict=True)
        for feature, value in enumerate(observation)
        if value is not None
    ]
    transition_probs = [
        TRUE_MODEL.transitions[transition] for transition in pairwise(path)
    ]
    return math.prod(
        [TRUE_MODEL.shares[path[0]], *transition_probs, *emission_densities]
    )


def test_state_probabilities_match_path_enumeration(spark):
    sequences = [
        [[0.1, -1.0], [5.0, 0.5], [None, 1.0], [-0.3, 0.0], [0.2, -2.0]],
        [[None, None]],
        [[4.0, 1.0], [0.0, 0.0]],
    ]
    df = create_small_dataframe(
        spark, [(observations,) for observations in sequences], SEQUENCE_SCHEMA
    ).coalesce(1)

    for observations, actual in collect_tuples(
        df.withColumn("found", markov.state_probabilities(col("steps"), TRUE_MODEL, 1))
    ):
        paths = list(product((0, 1), repeat=len(observations)))
        assert actual == pytest.approx(
            np.average(
                paths,
                axis=0,
                weights=[path_likelihood(path, observations) for path in paths],
            )
        )


def test_fit_recovers_true_model_parameters(spark):
    rng = np.random.default_rng(12)

    def sample_sequence() -> list[list[float]]:
        states = [rng.choice(2, p=TRUE_MODEL.shares)]
        for _ in range(rng.integers(200)):
            states.append(rng.choice(2, p=TRUE_MODEL.transitions[states[-1]]))
        return rng.normal(
            TRUE_MODEL.means[states], np.sqrt(TRUE_MODEL.variances[states])
        ).tolist()

    initial_model = markov.MarkovModel(
        np.full(2, 0.5),
        np.full((2, 2), 0.5),
        np.zeros((2, 2)),
        np.array([[2, 1], [4, 1]]),
    )
    fitted_model = markov.fit(
        create_small_dataframe(
            spark, [(sample_sequence(),) for _ in range(200)], SEQUENCE_SCHEMA
        ).coalesce(2),
        initial_model,
    )

    assert fitted_model.transitions == pytest.approx(TRUE_MODEL.transitions, abs=0.02)
    assert fitted_model.means == pytest.approx(TRUE_MODEL.means, abs=0.1)
    assert fitted_model.variances == pytest.approx(TRUE_MODEL.variances, rel=0.1)
