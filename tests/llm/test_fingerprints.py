"""Tests that validate sketches against exact shingle sets."""

import random

import pytest
from pyspark.sql.functions import col, lit

from tests.compare import collect_tuples
from tests.llm.corpus import (
    documents,
    mutate_text,
    physical_plan,
    random_text,
    with_conflicting_columns,
    words,
)
from tickstrata.llm.fingerprints import Sketcher, fingerprint, parse_fingerprint

RNG = random.Random(1)
BOOK = random_text(RNG, 100_000)
STRANGER = random_text(RNG, 1000, vocabulary=10**6)
CHAPTER = " ".join(words(BOOK)[-1000:])


def shingles(text: str) -> set[tuple]:
    lowercase_words = words(text.lower())
    return {
        tuple(lowercase_words[start : start + 5])
        for start in range(max(len(lowercase_words) - 4, 1))
    }


def compare_sketches(spark, sketcher: Sketcher, pairs: list[tuple]) -> list[tuple]:
    sketches_df = documents(spark, pairs, "a string, b string").select(
        *(sketcher.sketch(col(name)).alias(name) for name in "ab")
    )
    left, right = col("a"), col("b")
    return collect_tuples(
        sketches_df.select(
            sketcher.resemblance(left, right), sketcher.containment(left, right)
        )
    )


def test_similarity_is_exact_without_sampling_and_approximate_with_sampling(spark):
    pairs = [
        (CHAPTER, mutate_text(RNG, CHAPTER, num_edits))
        for num_edits in (0, 10, 50, 200)
    ]
    expected = [
        (len(a & b) / len(a | b), len(a & b) / len(a))
        for a, b in (map(shingles, pair) for pair in pairs)
    ]
    assert compare_sketches(spark, Sketcher(fraction=1), pairs) == expected
    assert compare_sketches(spark, Sketcher(), pairs) == [
        pytest.approx(scores, abs=0.15) for scores in expected
    ]


def test_sketch_contains_exactly_the_hashes_below_threshold(spark):
    sketch_columns = (
        Sketcher(fraction).sketch(col("text")).alias(str(n))
        for n, fraction in enumerate((1, 1 / 8))
    )
    ((all_hashes, sampled_hashes),) = collect_tuples(
        documents(spark, [(1, CHAPTER)]).select(*sketch_columns)
    )
    assert len(all_hashes) == len(shingles(CHAPTER)) and sampled_hashes == [
        value for value in all_hashes if value < 2**60
    ]


def test_containment_detects_excerpt_of_much_longer_document(spark):
    (resemblance, full_containment), (_, partial_containment) = compare_sketches(
        spark, Sketcher(), [(CHAPTER, BOOK), (f"{CHAPTER} {STRANGER}", BOOK)]
    )
    assert (
        resemblance < 0.02
        and full_containment == 1
        and partial_containment == pytest.approx(0.5, abs=0.1)
    )


def test_short_and_empty_texts(spark):
    pairs = [
        (None, " \t"),
        ("One  two", "one\ntwo"),
        ("one two", "one three"),
        ("", CHAPTER),
    ]
    assert compare_sketches(spark, Sketcher(fraction=1e-9), pairs) == [
        (1, 1),
        (1, 1),
        (0, None),
        (0, None),
    ]


@pytest.mark.parametrize("fraction", [1 / 8, 1e-9])
def test_merged_sketches_equal_sketch_of_combined_text(spark, fraction):
    sketcher = Sketcher(fraction)
    chapter_words = words(CHAPTER)
    head, tail, expected = (
        sketcher.sketch(lit(" ".join(part)))
        for part in (chapter_words[:604], chapter_words[600:], chapter_words)
    )
    assert collect_tuples(
        spark.range(1).select(sketcher.merge(head, tail) == expected)
    ) == [(True,)]


def test_containment_in_collection(spark):
    sketcher = Sketcher()
    chapter_words = words(CHAPTER)
    collection = sketcher.merged(
        documents(
            spark,
            enumerate(
                [" ".join(chapter_words[:604]), " ".join(chapter_words[600:]), None]
            ),
        )
    )
    docs = with_conflicting_columns(
        documents(spark, [(1, CHAPTER), (1, CHAPTER), (2, STRANGER), (3, None)]),
        "hash",
        "found",
    )
    assert dict(
        collect_tuples(
            sketcher.containment_in(docs, collection), "doc_id", "containment"
        )
    ) == {1: 1, 2: 0, 3: None}
    assert sketcher.containment_in(docs.limit(0), collection).isEmpty()


def test_fingerprints_round_trip_and_sketching_avoids_shuffles_and_python_udfs(spark):
    docs = with_conflicting_columns(
        documents(spark, [(1, CHAPTER), (None, None), (3, "é")]), "sketch"
    ).coalesce(1)
    sketches_df = Sketcher().with_sketch(docs)
    assert collect_tuples(
        sketches_df.select(parse_fingerprint(fingerprint(col("sketch"))))
    ) == collect_tuples(sketches_df, "sketch")
    assert "Exchange" not in physical_plan(
        sketches_df
    ) and "Python" not in physical_plan(sketches_df)
