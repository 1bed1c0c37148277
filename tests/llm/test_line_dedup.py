"""Tests that validate line deduplication against a brute-force comparison of each line with all earlier lines."""

import random
import re
import time
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, sequence

from tests.compare import collect_tuples
from tests.llm.corpus import (
    documents,
    mutate_text,
    physical_plan,
    random_text,
    with_conflicting_columns,
    words,
)
from tickstrata.llm import line_dedup, line_join
from tickstrata.llm.jaccard import JaccardThreshold
from tickstrata.llm.line_dedup import drop_repeated_lines
from tickstrata.llm.line_join import (
    find_hot_key_groups,
    pair_with_group_leader,
    find_candidate_pairs,
    line_signature,
)
from tickstrata.llm.rarity import WordFrequencySketch, may_occur_at_least
from tickstrata.llm.text import word_set
from tickstrata.llm.workspace import setting
from tickstrata.sources.scratch import ScratchDirectory


def with_words(docs: DataFrame) -> DataFrame:
    return docs.withColumn("words", word_set(col("text")))


def brute_force(rows: list[tuple], threshold_percent: int) -> list[tuple]:
    seen_word_sets, deduped_rows = set(), []
    for doc_id, text in sorted(rows):
        kept_lines, lines = [], text.split("\n")
        for line in lines:
            line_words = frozenset(words(line))
            if not line_words or all(
                100 * len(line_words & seen)
                < threshold_percent * len(line_words | seen)
                for seen in seen_word_sets
            ):
                kept_lines.append(line)
            seen_word_sets.add(line_words)
        non_blank_count = sum(bool(words(line)) for line in kept_lines)
        deduped_rows.append(
            (
                doc_id,
                "\n".join(kept_lines),
                non_blank_count,
                len(lines) - len(kept_lines),
            )
        )
    return deduped_rows


def generate_edge_case_corpus() -> list[tuple]:
    """Generate documents with varied line lengths, near-threshold edits, blank lines and two large near-duplicate groups."""
    rng, lines = random.Random(1), ["", " \t"] * 20
    for _ in range(150):
        line = random_text(
            rng, rng.choice([1, 2, 4, 5, 8, 10, 20, 45, 300]), vocabulary=2000
        )
        lines += [line, f"{line} "] + [
            line := mutate_text(rng, line, rng.randint(1, 4)) for _ in range(5)
        ]
    for line in (
        random_text(rng, 40, vocabulary=2000),
        random_text(rng, 11, vocabulary=2000),
    ):
        lines += [mutate_text(rng, line, rng.randint(0, 3)) for _ in range(300)]
    rng.shuffle(lines)
    return [
        (rng.getrandbits(60) - 2**59, "\n".join(lines[start : start + 6]))
        for start in range(0, len(lines), 6)
    ]


@pytest.mark.parametrize(("percent", "counters"), [(80, 4096), (80, 16), (50, 64)])
def test_matches_brute_force_regardless_of_sketch_size(spark, percent, counters):
    rows = generate_edge_case_corpus()
    deduped_df = drop_repeated_lines(documents(spark, rows), percent / 100, counters)
    assert sorted(collect_tuples(deduped_df)) == brute_force(rows, percent)


def test_handles_edge_cases_and_matches_against_removed_lines(spark):
    long_line = " ".join(f"long{n}" for n in range(50_000))
    rows = [
        (1, "a b c d\n\na b c d e\r\nb c d e"),
        (2, None),
        (3, ""),
        (4, "d c b a"),
        (5, "x\nx"),
        (5, "x\nx"),
    ]
    rows += [
        (6, f"no id\n{long_line}"),
        (7, f"{long_line} end\nA B C D"),
        (None, "no id"),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "lines", "kept", "row", "document", "lines_kept"
    )
    deduped_df = drop_repeated_lines(docs, counters=64).orderBy("doc_id")
    assert deduped_df.columns == [
        *docs.drop("lines_kept").columns,
        "lines_kept",
        "lines_removed",
    ]
    assert collect_tuples(
        deduped_df, "doc_id", "text", "lines_kept", "lines_removed"
    ) == [
        (None, "no id", 1, 0),
        (1, "a b c d\n", 1, 2),
        (2, None, 0, 0),
        (3, "", 0, 0),
        (4, "", 0, 1),
        (5, "x", 1, 1),
        (5, "x", 1, 1),
        (6, long_line, 1, 1),
        (7, "A B C D", 1, 1),
    ]


def test_sorts_tokens_rarest_first_without_join_or_per_row_sketch_copy(spark):
    docs = documents(
        spark,
        [(n, "common " * 9 + "middle") for n in range(20)]
        + [(20, "common rare middle")],
    )
    with ScratchDirectory(spark) as scratch:
        sketch = WordFrequencySketch(with_words(docs), 4096, scratch)
        query_df = documents(
            spark, enumerate(["rare", "middle", "common", "common rare middle rare"])
        ).coalesce(1)
        tokenized_df = sketch.with_tokens(with_words(query_df))
        *single_word_rows, (combined_tokens,) = collect_tuples(tokenized_df, "tokens")
        assert combined_tokens == [tokens[0] for (tokens,) in single_word_rows]
        assert "Join" not in physical_plan(
            tokenized_df
        ) and " AS levels" not in physical_plan(tokenized_df)


@pytest.mark.parametrize("compiled", [True, False])
def test_tokens_are_correct_for_all_word_positions_and_line_lengths(spark, compiled):
    rng = random.Random(4)
    hashes = [(rng.getrandbits(52) << 12 | counter) - 2**63 for counter in range(200)]
    lines_df = documents(
        spark,
        [(size, hashes[:size]) for size in range(201)],
        "size long, words array<long>",
    )
    levels = [((201 - position) ** 3).bit_length() - 1 for position in range(200)]
    expected_tokens = [
        level << 56 | word_hash % 2**64 >> 8
        for level, word_hash in zip(levels, hashes, strict=True)
    ]
    with ScratchDirectory(spark) as scratch, setting(
        spark, "spark.sql.codegen.wholeStage", compiled
    ):
        tokenized_df = WordFrequencySketch(lines_df, 4096, scratch).with_tokens(
            lines_df
        )
        assert dict(tokenized_df.collect()) == {
            size: sorted(expected_tokens[:size]) for size in range(201)
        }


def test_level_lookup_codegen_stays_below_jit_method_size_limit(spark, capsys):
    with ScratchDirectory(spark) as scratch, setting(
        spark, "spark.sql.adaptive.enabled", False
    ):
        lines_df = scratch.store(with_words(documents(spark, [(1, "a b c")])))
        lines_df = lines_df.selectExpr(
            "doc_id", "transform(words, word -> coalesce(word, 0L)) AS words"
        )
        WordFrequencySketch(lines_df, 64, scratch).with_tokens(lines_df).explain(
            "codegen"
        )
    stages = capsys.readouterr().out.split("== Subtree")
    lookup_stages = [
        stage for stage in stages if ".getByte(" in stage and " >>> " in stage
    ]
    assert len(lookup_stages) == 1
    assert 0 < int(re.search(r"maxMethodCodeSize:(\d+)", lookup_stages[0])[1]) < 8000


def test_texts_without_candidates_are_filtered_before_join(spark):
    rows = [(n, f"own{n} text{n}") for n in range(500)] + [
        (500, "a b c d e"),
        (501, "a b c d e f"),
    ]
    dataframe_cls = type(documents(spark, []))
    left_row_counts = []
    original_join = dataframe_cls.join

    def counting_join(left: DataFrame, right: DataFrame, *args) -> DataFrame:
        if "text" in left.columns and "wanted" in right.columns:
            left_row_counts.append(left.count())
        return original_join(left, right, *args)

    with patch.object(dataframe_cls, "join", counting_join):
        deduped_df = drop_repeated_lines(documents(spark, rows), counters=4096)
    assert left_row_counts == [0, 2]
    assert sorted(collect_tuples(deduped_df)) == brute_force(rows, 80)


def test_saturated_prefilter_has_no_false_negatives(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "_SIEVE_BLOCKS", 2)
    rows = generate_edge_case_corpus()
    assert sorted(
        collect_tuples(drop_repeated_lines(documents(spark, rows), counters=4096))
    ) == brute_force(rows, 80)


def test_frequency_level_matches_word_count_regardless_of_counter_index(spark):
    counts = {f"word{power}": 2**power - 1 for power in range(1, 10)}
    docs = documents(
        spark, enumerate(word for word, count in counts.items() for _ in range(count))
    )
    with ScratchDirectory(spark) as scratch:
        tokenized_df = WordFrequencySketch(
            with_words(docs), 1 << 16, scratch
        ).with_tokens(with_words(docs))
        frequency_level = sum(
            may_occur_at_least(col("tokens")[0], 2**power).cast("int")
            for power in range(1, 12)
        )
        assert set(collect_tuples(tokenized_df.select("text", frequency_level))) == {
            (f"word{power}", power) for power in range(1, 10)
        }


def test_finds_candidate_pairs_across_size_band_boundaries(spark):
    frequent_token, sizes = 100 << 56, range(1, 140)
    tokens = sequence(lit(frequent_token), frequent_token + col("id") - 1)
    lines_df = spark.range(sizes.start, sizes.stop).select(
        "id", *line_signature(tokens, JaccardThreshold(0.8))
    )
    lines_df = lines_df.withColumns(
        {"line_id": col("id"), "doc_id": col("id"), "settled": lit(False)}
    )
    expected_pairs = {(a, b) for a in sizes for b in sizes if a < b and 5 * a >= 4 * b}
    assert (
        set(collect_tuples(find_candidate_pairs(lines_df, JaccardThreshold(0.8))))
        == expected_pairs
    )


@pytest.mark.parametrize("percent", [50, 80])
def test_finds_candidate_pairs_when_rarest_tokens_differ(spark, percent):
    size_pairs = [
        (a, b) for b in range(2, 70) for a in range(1, b) if 100 * a >= percent * b
    ]
    rng = random.Random(3)
    rows = []
    threshold = JaccardThreshold(percent / 100)
    for pair in size_pairs:
        overlap = -(-sum(pair) * percent // (100 + percent))
        shared_tokens = [100 << 56 | rng.getrandbits(56) for _ in range(overlap)]
        for size in pair:
            rows.append(
                (
                    len(rows),
                    sorted(
                        shared_tokens
                        + [
                            99 << 56 | rng.getrandbits(56)
                            for _ in range(size - overlap)
                        ]
                    ),
                )
            )
    lines_df = documents(spark, rows, "id long, tokens array<long>").select(
        "id", *line_signature(col("tokens"), threshold)
    )
    lines_df = lines_df.withColumns(
        {"line_id": col("id"), "doc_id": col("id"), "settled": lit(False)}
    )
    assert set(collect_tuples(find_candidate_pairs(lines_df, threshold))) == {
        (a, a + 1) for a in range(0, len(rows), 2)
    }


def test_probes_higher_size_band_with_fewer_tokens(spark):
    frequent_token = 100 << 56
    threshold = JaccardThreshold(0.8)
    lines_df = spark.range(1).select(
        "id",
        *line_signature(
            sequence(lit(frequent_token), lit(frequent_token + 51)), threshold
        ),
    )
    lines_df = lines_df.withColumns(
        {"line_id": col("id"), "doc_id": col("id"), "settled": lit(True)}
    )
    with patch.object(line_join, "_meetings", wraps=line_join._meetings) as join_spy:
        find_candidate_pairs(lines_df, threshold)
    probe_df, _ = join_spy.call_args.args
    assert sorted(collect_tuples(probe_df.groupBy("band").count())) == [(5, 6), (6, 1)]


def test_splits_words_on_ascii_whitespace_and_preserves_it_in_output(spark):
    rows = [
        (n, f"é{n}{sep}語{n}\n語{n} é{n}\n{sep}\né{n} 語{n}")
        for n, sep in enumerate("\t\v\f\r\xa0")
    ]
    assert sorted(
        collect_tuples(drop_repeated_lines(documents(spark, rows), counters=64))
    ) == brute_force(rows, 80)


def test_long_document_is_not_rehashed_per_line(spark):
    def time_dedup(*texts: str) -> float:
        start = time.perf_counter()
        deduped_df = drop_repeated_lines(
            documents(spark, enumerate(texts)).repartition(2), counters=64
        )
        assert collect_tuples(
            deduped_df.agg(F.sum("lines_kept"), F.sum("lines_removed"))
        ) == [(2, 99_999)]
        return time.perf_counter() - start

    duplicate_lines = "again\n" * 100_000
    long_line = "x" * 4_000_000
    baseline_seconds = time_dedup(duplicate_lines, long_line)
    assert time_dedup(duplicate_lines + long_line) < 4 * baseline_seconds


def test_large_document_is_not_copied_per_matching_line(spark):
    original_lines = [
        " ".join(f"w{line}x{position}" for position in range(9))
        for line in range(10_000)
    ]
    text = "\n".join([*original_lines, *(f"{line} more" for line in original_lines)])
    deduped_df = drop_repeated_lines(documents(spark, [(1, text)]), counters=1 << 16)
    assert collect_tuples(deduped_df) == [
        (1, "\n".join(original_lines), 10_000, 10_000)
    ]


def test_pair_count_is_linear_in_near_duplicate_group_size(spark):
    rng = random.Random(2)
    threshold = JaccardThreshold(0.8)
    line = " ".join(f"word{n}" for n in range(60))
    docs = documents(spark, [(n, mutate_text(rng, line, 1)) for n in range(3000)])
    with ScratchDirectory(spark) as scratch:
        tokenized_df = WordFrequencySketch(
            with_words(docs), 1 << 16, scratch
        ).with_tokens(with_words(docs))
        lines_df = scratch.store(
            tokenized_df.select("doc_id", *line_signature(col("tokens"), threshold))
        )
        lines_df = lines_df.withColumns(
            {"line_id": col("doc_id"), "settled": col("doc_id") > 0}
        )
        assert (
            2999
            <= pair_with_group_leader(
                find_hot_key_groups(lines_df, scratch), threshold
            ).count()
            < 4 * 3000
        )
        assert find_candidate_pairs(lines_df, threshold).isEmpty()
