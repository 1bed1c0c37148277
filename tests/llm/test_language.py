"""Tests for language identification: held-out accuracy, hierarchical classification and edge cases."""

import random

import numpy as np
import pytest

from tests.compare import records, collect_tuples
from tests.llm.corpus import documents, with_conflicting_columns
from tickstrata.llm import plans
from tickstrata.llm.language import (
    fit_language_model,
    identify_language,
    filter_by_language,
)
from tickstrata.llm.svm import fit_svm, predict_one_vs_one

LABELLED_SCHEMA = "doc_id long, text string, lang string"

# Synthetic languages. Languages in the same family differ by only two syllables.
SYLLABLES = {
    "es": "la de ra co mi ta ción ñe",
    "pt": "la de ra co mi ta ção nh",
    "it": "la de ra co mi ta zio gli",
    "da": "sk er en ig st hv øj æl",
    "sv": "sk er en ig st hv ök äl",
    "zz": "ка ро ми ту не ба",
}


def generate_text(rng: random.Random, lang: str, num_words: int = 30) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang].split(), k=rng.randint(1, 3)))
        for _ in range(num_words)
    )


def generate_labelled_docs(spark, seed: int):
    rng = random.Random(seed)
    return documents(
        spark,
        [
            (n, generate_text(rng, lang), lang)
            for n, lang in enumerate([*SYLLABLES] * 60)
        ],
        LABELLED_SCHEMA,
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(generate_labelled_docs(spark, 1), sample_size=300)


def test_svm_maximizes_margin():
    features = np.array([[1, 0], [0.6, 0.8], [0, 1], [-0.6, 0.8]], np.float32)
    weights = fit_svm(features[[0, 1, 3]], np.array([1, 1, -1]), cost=100)
    assert weights == pytest.approx([1 / 0.6, 0], abs=0.1)


def test_one_vs_one_returns_winning_class_and_its_minimum_margin():
    assert predict_one_vs_one("abc", np.array([[-0.25], [9.0], [0.5]]), np.ones(1)) == (
        "b",
        0.25,
    )


def test_distinguishes_languages_within_a_family(spark, model):
    assert model.classes[None] == ["germanic", "other", "romance"] and model.classes[
        "romance"
    ] == ["es", "it", "pt"]
    assert [
        len(model.machines[family]) for family in (None, "germanic", "other", "romance")
    ] == [3, 1, 0, 3]
    predictions = collect_tuples(
        identify_language(generate_labelled_docs(spark, 2), model), "lang", "lang_pred"
    )
    assert sum(lang == lang_pred for lang, lang_pred in predictions) >= 0.99 * len(
        predictions
    )


def test_training_ignores_row_order_duplicates_and_unusable_rows(spark, model):
    unusable_df = documents(
        spark,
        [(1, None, "es"), (2, "123", "fi"), (3, "word", None), (None, "word", "und")],
        LABELLED_SCHEMA,
    )
    docs = generate_labelled_docs(spark, 1)
    retrained_model = fit_language_model(
        with_conflicting_columns(
            docs.union(docs).union(unusable_df).repartition(5), "draw", "sign"
        ),
        300,
    )
    assert retrained_model.classes == model.classes
    assert all(
        np.array_equal(retrained_model.machines[family], weights)
        for family, weights in model.machines.items()
    )


def test_handles_edge_cases_and_does_not_truncate_long_texts(spark, model):
    rng = random.Random(3)
    long_text = generate_text(rng, "da", 2000) + " " + generate_text(rng, "pt", 100_000)
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3 ½"),
        (4, long_text),
        (None, generate_text(rng, "zz")),
        (6, "ка"),
        (6, "ка"),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "score", "prediction", "row"
    )
    predictions = records(identify_language(docs, model))
    assert [row["lang_pred"] for row in predictions] == [
        "und",
        "und",
        "und",
        "pt",
        "zz",
        "zz",
        "zz",
    ]
    assert [row["score"] for row in predictions[:3]] == [0, 0, 0] and all(
        0.5 < row["score"] <= 1 for row in predictions[3:]
    )
    assert collect_tuples(filter_by_language(docs, model)) == collect_tuples(docs)[3:]
    assert collect_tuples(
        filter_by_language(docs, model, languages=["pt"]), "doc_id"
    ) == [(4,)]


def test_training_with_zero_one_or_too_many_languages(spark, model):
    docs = generate_labelled_docs(spark, 1)
    for train_df, expected in (
        (docs.limit(0), ("und", 0.0)),
        (docs.filter("lang = 'sv'"), ("sv", 1.0)),
    ):
        assert set(
            collect_tuples(
                identify_language(docs, fit_language_model(train_df)),
                "lang_pred",
                "score",
            )
        ) == {expected}
    assert identify_language(docs.limit(0), model).isEmpty()
    with pytest.raises(ValueError, match="more than 128"):
        fit_language_model(docs.selectExpr("text", "string(doc_id) AS lang"))


def test_job_accuracy_on_held_out_documents(spark, recorded_dir):
    docs = plans.read_corpus_table(spark, recorded_dir, "documents")
    held_out_df = (
        plans.predicted_languages(spark, recorded_dir)
        .filter("held_out")
        .join(docs, "doc_id")
    )
    is_correct = [
        lang == lang_pred
        for lang, lang_pred in collect_tuples(held_out_df, "lang", "lang_pred")
    ]
    assert 0.2 < len(is_correct) / docs.count() < 0.3 and sum(is_correct) >= 0.97 * len(
        is_correct
    )
