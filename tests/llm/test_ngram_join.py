"""Tests for the Jaccard similarity join, validated against an all-pairs comparison."""

import random
from itertools import combinations

import pytest
from pyspark.sql.functions import array, col, concat, lit, sequence

from tests.compare import collect_tuples
from tests.llm.corpus import (
    documents,
    mutate_text,
    random_text,
    with_conflicting_columns,
    words,
)
from tickstrata.llm import plans
from tickstrata.llm.jaccard import JaccardThreshold
from tickstrata.llm.ngram_join import (
    drop_near_duplicates,
    similar_pairs,
    similarity_classes,
)
from tickstrata.llm.size_aware import build_candidate_groups, choose_size_boundary
from tickstrata.sources.scratch import ScratchDirectory

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id")


def shingle_sets(rows: list[tuple], width: int) -> dict[int, frozenset]:
    tokens_by_doc = {
        doc_id: [word.encode().lower() for word in words(text)] for doc_id, text in rows
    }
    return {
        doc_id: frozenset(
            tuple(tokens[n : n + width])
            for n in range(max(len(tokens) - width + 1, 1))
            if tokens
        )
        for doc_id, tokens in tokens_by_doc.items()
    }


def brute_force(rows: list[tuple], width: int, percent: int) -> list[tuple]:
    sets = shingle_sets(rows, width)
    parent = {doc_id: doc_id for doc_id, _ in rows}

    def find_root(doc_id: int) -> int:
        return doc_id if parent[doc_id] == doc_id else find_root(parent[doc_id])

    for (id_a, a), (id_b, b) in combinations(sets.items(), 2):
        if a and 2 * min(len(a), len(b)) > max(len(a), len(b)):
            overlap = len(a & b)
            if 100 * overlap >= percent * (len(a) + len(b) - overlap):
                low, high = sorted((find_root(id_a), find_root(id_b)))
                parent[high] = low
    return sorted((doc_id, len(sets[doc_id]), find_root(doc_id)) for doc_id in sets)


def generate_edge_case_corpus() -> list[tuple]:
    """Generate near-threshold variants of texts of varied length, a chain, and two large clusters (dense and sparse)."""
    rng, texts = random.Random(1), []
    for _ in range(60):
        text = random_text(
            rng, rng.choice([1, 2, 4, 9, 15, 30, 33, 70, 200]), vocabulary=30
        )
        texts += [text, text.upper()] + [
            mutate_text(rng, text, rng.randint(1, 3)) for _ in range(4)
        ]
    chain_text = random_text(rng, 120)
    texts += [chain_text := mutate_text(rng, chain_text, 1) for _ in range(40)]
    dense_base = random_text(rng, 200)
    sparse_base = random_text(rng, 70)
    texts += [mutate_text(rng, dense_base, rng.randint(1, 3)) for _ in range(120)] + [
        mutate_text(rng, sparse_base, 1) for _ in range(120)
    ]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(
    ("width", "percent", "boundary", "block_units"),
    [(3, 90, None, 8), (5, 80, 32, 512), (1, 60, 10_000, 16)],
)
def test_similarity_classes_match_brute_force_across_boundaries_and_block_sizes(
    spark, width, percent, boundary, block_units
):
    rows = generate_edge_case_corpus()
    classes = similarity_classes(
        documents(spark, rows), width, percent / 100, boundary, block_units
    )
    assert sorted(collect_tuples(classes, *RESULT_COLUMNS)) == brute_force(
        rows, width, percent
    )


def test_similar_pairs_finds_all_matches_between_distinct_sets(spark):
    rows = generate_edge_case_corpus()
    canonical_ids = {}
    expected = []
    for doc_id, shingles in shingle_sets(rows, 3).items():
        if canonical_ids.setdefault(shingles, doc_id) != doc_id:
            expected.append((canonical_ids[shingles], doc_id, 1.0))
    for a, b in combinations(canonical_ids, 2):
        if 10 * len(a & b) >= 9 * len(a | b):
            expected.append(
                (canonical_ids[a], canonical_ids[b], len(a & b) / len(a | b))
            )

    docs = documents(spark, [*rows, rows[0], (None, rows[0][1]), (-1, None), (-2, "")])
    assert sorted(
        collect_tuples(similar_pairs(docs, 3, 0.9, block_units=16))
    ) == sorted(expected)
    assert similar_pairs(docs.limit(0)).isEmpty()


def test_size_boundary_increases_with_posting_list_length(spark):
    def compute_boundary(collisions_per_element: int) -> int:
        sets = [
            (size, [0] * (size // 5 + 2), (size // 5 + 2) * collisions_per_element)
            for size in range(1, 2000, 7)
        ]
        return choose_size_boundary(
            documents(spark, sets, "size long, prefix array<long>, company long"),
            JaccardThreshold(0.8),
        )

    assert compute_boundary(0) < compute_boundary(5) < compute_boundary(32) < 1024


def test_candidate_row_count_is_linear_in_group_size(spark):
    prefix = concat(array(-col("id") - 1), sequence(lit(1), lit(20))).alias("prefix")
    sets = spark.range(3000).select(
        col("id").alias("set_id"), lit(100).alias("size"), prefix
    )
    with ScratchDirectory(spark) as scratch:
        assert (
            build_candidate_groups(sets, JaccardThreshold(0.8), 1, scratch).count()
            == 3000
        )


def test_clusters_and_deduplicates_edge_case_rows(spark):
    long_text = random_text(random.Random(2), 100_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "É x"),
        (5, "é x"),
        (6, "é\tX"),
        (7, long_text),
        (8, f"{long_text} end"),
    ]
    rows += [(9, "twice"), (9, "twice"), (9, "é x"), (None, "twice")]
    docs = with_conflicting_columns(
        documents(spark, rows), "size", "digest", "document", "row"
    )
    expected = [
        (1, 1),
        (2, 2),
        (3, 3),
        (4, 4),
        (5, 5),
        (6, 5),
        (7, 7),
        (8, 7),
        (9, 5),
        (9, 9),
        (9, 9),
    ]
    classes = similarity_classes(docs).orderBy("doc_id", "component_id")
    assert collect_tuples(classes, "doc_id", "component_id") == [
        (None, None),
        *expected,
    ]
    deduplicated = drop_near_duplicates(docs).orderBy("doc_id")
    assert collect_tuples(deduplicated) == [
        collect_tuples(docs)[index] for index in (11, 0, 1, 2, 3, 4, 6, 8)
    ]


def test_job_matches_brute_force(spark, recorded_dir):
    rows = collect_tuples(
        plans.read_corpus_table(spark, recorded_dir, "documents"), "doc_id", "text"
    )
    assert sorted(
        collect_tuples(plans.near_duplicate_classes(spark, recorded_dir))
    ) == brute_force(rows, 3, 90)
