"""Tests for tokenization, chunking and packing, validated against the reference tokenizer and the lower bound."""

import math
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.compare import records, collect_tuples
from tests.llm.corpus import documents, random_text, with_conflicting_columns
from tickstrata.llm import plans
from tickstrata.llm.packing import assemble_sequences, pack
from tickstrata.llm.packing_plan import linear_groups, plan_slots
from tickstrata.llm.tokens import WordwiseEncoder, tokenize_documents

TOKENIZER = Path(plans.default_tokenizer())
PIECES_SCHEMA = "doc_id long, piece int, length long"
FRAGMENTS = [
    *"   \n\t\u00a0\u2003\x85",
    "a",
    "the",
    "é",
    "'s",
    "'",
    "7",
    ".",
    ",",
    "<",
    "😀",
    "<|endoftext|>",
]


def validate_and_count_sequences(placements, capacity: int) -> int:
    """Assert that the ``(sequence_id, offset, length)`` rows have no gaps or overflow, and return the sequence count."""
    sequence_lengths = Counter()
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert (
        sorted(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values(), default=0) <= capacity
    )
    return len(sequence_lengths)


def count_planned_sequences(
    histogram: dict[int, int], capacity: int, groups: int
) -> int:
    slots = [
        (slot, index)
        for slot in plan_slots(histogram, capacity, groups)
        for index in range(slot.pieces)
    ]
    ranks = sorted((slot.length, slot.first_rank + index) for slot, index in slots)
    assert ranks == sorted(
        (length, rank) for length, count in histogram.items() for rank in range(count)
    )
    placements = [
        (
            slot.first_sequence + index // slot.per_sequence,
            slot.offset + index % slot.per_sequence * slot.length,
        )
        + (slot.length,)
        for slot, index in slots
    ]
    return validate_and_count_sequences(placements, capacity)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_wordwise_encoding_matches_full_text_encoding(name):
    rng = random.Random(3)
    tokenizer_json = TOKENIZER.with_name(name).read_text(encoding="utf-8")
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(14))) for _ in range(5000)]
    encoder = WordwiseEncoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    for batch in (texts, [""], ["", " "]):
        expected = [
            encoding.ids
            for encoding in tokenizer.encode_batch(batch, add_special_tokens=False)
        ]
        assert [
            ids.tolist() for ids in encoder.encode([text.encode() for text in batch])
        ] == expected


def test_linear_groups_are_equal_sized_and_keyed_by_max_length():
    assert linear_groups({9: 1, 8: 3, 6: 1, 5: 4}, 3) == {
        9: {9: 1, 8: 2},
        8: {8: 1, 6: 1, 5: 1},
        5: {5: 3},
    }


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(st.dictionaries(st.integers(1, 60), st.integers(1, 40)), st.integers(1, 12))
def test_each_piece_is_assigned_exactly_once(histogram, groups):
    total_tokens = sum(length * count for length, count in histogram.items())
    assert (
        math.ceil(total_tokens / 60)
        <= count_planned_sequences(histogram, 60, groups)
        <= sum(histogram.values())
    )


def test_plan_beats_best_fit_and_rounding_overhead_is_at_most_one_group():
    # Best-fit decreasing would pair the longest pieces and need 700 sequences.
    histogram = {440: 600, 300: 600, 260: 600}
    assert count_planned_sequences(histogram, 1000, groups=18) == 600
    assert count_planned_sequences(histogram, 1000, groups=256) <= 600 + math.ceil(
        1800 / 256
    )


def test_documents_round_trip_through_packed_sequences(spark):
    rng = random.Random(4)
    rows = [(n, random_text(rng, rng.randrange(40))) for n in range(300)]
    rows += [
        (300, None),
        (301, ""),
        (302, random_text(rng, 20_000)),
        (303, " a" * 63),
        (304, " a" * 64),
        (None, "no id"),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "piece", "length", "ids")
    packed = pack(tokenize_documents(docs, str(TOKENIZER), 64, 0, id_bytes=2), 64)

    sequences = {
        row["sequence_id"]: np.frombuffer(row["ids"], "<u2")
        for row in records(assemble_sequences(packed))
    }
    reconstructed = defaultdict(list)
    lengths = defaultdict(list)
    for piece in records(packed.orderBy("piece")):
        assert piece["start"] == len(reconstructed[piece["doc_id"]])
        reconstructed[piece["doc_id"]] += sequences[piece["sequence_id"]][
            piece["offset"] :
        ][: piece["length"]].tolist()
        lengths[piece["doc_id"]].append(piece["length"])
    tokenizer = Tokenizer.from_file(str(TOKENIZER))
    assert reconstructed == {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for doc_id, text in rows
    }
    assert (lengths[303], lengths[304], set(lengths[302][1:])) == ([64], [1, 64], {64})


def test_packing_is_independent_of_partitioning_with_skew_and_duplicates(spark):
    rng = random.Random(5)
    rows = [(n // 2, 0, 37) for n in range(1000)] + [
        (n, 1, rng.randint(1, 100)) for n in range(2000)
    ]
    pieces = with_conflicting_columns(
        documents(spark, rows, PIECES_SCHEMA), "offset", "rank", "salt", "row"
    )
    single_partition, multi_partition = (
        pack(pieces.repartition(n), 100, salts=16) for n in (1, 7)
    )
    assert single_partition.columns == [
        "doc_id",
        "piece",
        "length",
        "rank",
        "salt",
        "row",
        "a.b",
        "sequence_id",
        "offset",
    ]
    assert sorted(collect_tuples(single_partition)) == sorted(
        collect_tuples(multi_partition)
    )
    assert (
        validate_and_count_sequences(
            collect_tuples(single_partition, "sequence_id", "offset", "length"), 100
        )
        < 1.12 * sum(r[2] for r in rows) / 100
    )


def test_pack_handles_empty_input_and_rejects_invalid_lengths(spark):
    assert pack(
        tokenize_documents(documents(spark, []), str(TOKENIZER), 64, 0), 64
    ).isEmpty()
    with pytest.raises(ValueError, match="3 pieces"):
        pack(
            documents(
                spark, [(1, 0, None), (2, 0, 0), (3, 0, 65), (4, 0, 64)], PIECES_SCHEMA
            ),
            64,
        )


def test_job_has_correct_checksums_and_packs_near_lower_bound(spark, recorded_dir):
    tokenizer = Tokenizer.from_file(str(TOKENIZER))
    pieces = records(plans.packed_pieces(spark, recorded_dir))
    texts = collect_tuples(
        plans.read_corpus_table(spark, recorded_dir, "documents"), "doc_id", "text"
    )
    ids = {
        n: np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for n, text in texts
    }
    total_tokens = sum(map(len, ids.values()))
    assert sum(piece["length"] for piece in pieces) == total_tokens
    assert all(
        p["ids_crc32"] == zlib.crc32(ids[p["doc_id"]][p["start"] :][: p["length"]])
        for p in pieces
    )
    assert (
        validate_and_count_sequences(
            [(p["sequence_id"], p["offset"], p["length"]) for p in pieces], 2048
        )
        < 1.01 * total_tokens / 2048
    )
