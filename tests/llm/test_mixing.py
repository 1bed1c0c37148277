"""Tests for source mixing: hand-computed targets and pivotal sampling guarantees (totals and inclusion probabilities)."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from tests.compare import records, collect_tuples
from tests.llm.corpus import documents, with_conflicting_columns
from tickstrata.llm import plans
from tickstrata.llm.mixing import apply_mix, plan_mix
from tickstrata.llm.pivotal import pivotal_sample
from tickstrata.sources.scratch import ScratchDirectory

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"
WEIGHTS_SCHEMA = "source string, weight double"


def test_pivotal_sample_preserves_inclusion_probabilities_and_group_totals(spark):
    weights = [1, 2, 3, 5, 8, 13, 4, 4]
    probabilities = [0.1, 0.9, 0.5, 0.3, 0.7, 0.2, 0.05, 0.5]
    num_groups = 4000
    items_df = spark.range(8 * num_groups).selectExpr(
        "id AS item", "id div 8 AS group", "xxhash64(id) AS draw"
    )
    weight, probability = (
        lit(values)[col("item") % 8] for values in (weights, probabilities)
    )
    with ScratchDirectory(spark) as scratch:
        sampled_rows = collect_tuples(
            pivotal_sample(
                items_df.withColumns({"weight": weight, "mass": weight * probability}),
                8,
                scratch,
                fan_in=2,
            )
        )
    sample_counts = Counter(item % 8 for (item,) in sampled_rows)
    group_totals = Counter()
    for (item,) in sampled_rows:
        group_totals[item // 8] += weights[item % 8]
    expected_total = sum(
        weight * probability
        for weight, probability in zip(weights, probabilities, strict=True)
    )
    assert [
        sample_counts[position] / num_groups for position in range(8)
    ] == pytest.approx(probabilities, abs=0.025)
    assert len(set(sampled_rows)) == len(sampled_rows) and all(
        abs(group_totals[group] - expected_total) < 13 for group in range(num_groups)
    )


def test_large_source_is_within_one_document_of_target(spark):
    rng = random.Random(1)
    docs = documents(
        spark,
        [(n, "w " * rng.randint(1, 20), rng.choice("aabc")) for n in range(20_000)],
        DOCUMENTS_SCHEMA,
    )
    weights_df = documents(spark, [("a", 1.0), ("b", 1.0), ("c", 0.5)], WEIGHTS_SCHEMA)
    plan_df = plan_mix(docs, weights_df)
    source_totals = collect_tuples(plan_df.groupBy("source", "target").sum("taken"))
    assert len(source_totals) == 3 and all(
        abs(total - target) < 20 for _, target, total in source_totals
    )
    assert set(collect_tuples(plan_df, "source", "copies")) == {
        ("a", 0),
        ("a", 1),
        ("b", 1),
        ("b", 2),
        ("c", 0),
        ("c", 1),
    }
    assert sorted(collect_tuples(plan_mix(docs.repartition(7), weights_df))) == sorted(
        collect_tuples(plan_df)
    )
    assert sorted(collect_tuples(plan_mix(docs, weights_df, seed=1))) != sorted(
        collect_tuples(plan_df)
    )


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    sizes = {"B": 10, "a": 1000, "é": 290, None: 700}
    docs = documents(
        spark,
        [(n, "w " * size, source) for n, (source, size) in enumerate(sizes.items())],
        DOCUMENTS_SCHEMA,
    )
    assert dict(collect_tuples(plans.rotating_weights(docs, (3, 1, 2)))) == {
        "B": 3,
        "a": 1,
        "é": 2,
        None: 3,
    }
    assert dict(collect_tuples(plans.standard_mix(docs), "source", "target")) == {
        "B": 20,
        "a": 1000,
        "é": 580,
        None: 1400,
    }


def test_mix_handles_null_blank_and_duplicate_rows(spark):
    rows = [
        (1, "a\tb\nc", "s"),
        (1, "a\tb\nc", "s"),
        (1, "other", "s"),
        (None, "w " * 50_000, None),
        (2, None, "s"),
    ]
    rows += [(3, " ", "blank"), (4, "left out", "unset")]
    docs = with_conflicting_columns(
        documents(spark, rows, DOCUMENTS_SCHEMA), "size", "copies", "row", "weight"
    )
    weights_df = documents(
        spark,
        [("s", 1.0), (None, 1.0), ("blank", 1.0), ("absent", 5.0), ("unset", None)],
        WEIGHTS_SCHEMA,
    )
    plan_df = plan_mix(docs, weights_df, total_share=9)
    actual = {
        (row["doc_id"], row["size"]): (row["rows"], row["copies"], row["taken"])
        for row in records(plan_df)
    }
    expected_unsampled = dict.fromkeys([(2, 0), (3, 0), (4, 2)], (1, 0, 0))
    assert (
        actual
        == {(1, 3): (2, 2, 12), (1, 1): (1, 2, 2), (None, 50_000): (1, 2, 100_000)}
        | expected_unsampled
    )
    assert Counter(collect_tuples(apply_mix(docs, plan_df))) == Counter(
        collect_tuples(docs)[:4] * 2
    )
    assert plan_mix(docs.limit(0), weights_df).isEmpty()
