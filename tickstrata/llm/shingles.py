"""Convert documents to sets of hashed word shingles and extract each set's rarest shingles for prefix filtering.

Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle size yields one shingle, and
a text without words yields none. Shingles are compared by 64-bit hashes, and whole sets by 128-bit digests.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tickstrata.llm.jaccard import JaccardThreshold
from tickstrata.llm.workers import Batches, map_batches

# Shingles are counted in a fixed-size table indexed by the high bits of their hash. Tasks emit the table in pages.
_COUNTER_BITS = 22
_COUNTER_PAGES = 256
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_set(text: bytes | None, shingle_words: int) -> np.ndarray:
    """Return the distinct shingle hashes of a UTF-8 text in ascending order."""
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, (text or b"").lower().split()), np.uint64
    )
    width = min(shingle_words, len(word_hashes))
    hashes = word_hashes[: len(word_hashes) - width + 1]
    for offset in range(1, width):
        hashes = hashes * _HASH_MULTIPLIER + word_hashes[offset : offset + len(hashes)]
    hashes.sort()
    return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])


def with_shingles(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Replace the binary ``text`` column with ``shingles``, its ``shingle_set`` serialized as bytes."""
    return map_batches(
        docs,
        partial(_shingle_batches, shingle_words),
        _replace_text_field(docs, "shingles binary"),
    )


def with_prefixes(
    docs: DataFrame,
    shingle_words: int,
    threshold: JaccardThreshold,
    overlap: int,
    cap: int,
) -> DataFrame:
    """Replace the binary ``text`` column with the ``digest``, ``size`` and ``prefix`` of its shingle set.

    A prefix holds enough of a set's rarest shingles that similar sets share ``overlap`` of them, provided the full sets
    share that many. This holds for any global ordering, so the frequency estimates affect only the cost of the join.
    ``company`` estimates how many other documents contain the prefix's shingles, capped at ``cap`` per shingle.
    """
    counts = docs.sparkSession.sparkContext.broadcast(
        _count_shingles(docs, shingle_words)
    )
    schema = _replace_text_field(
        docs, "digest binary, size long, prefix array<long>, company long"
    )
    return map_batches(
        docs,
        partial(_compute_prefixes, shingle_words, threshold, overlap, cap, counts),
        schema,
    )


def _replace_text_field(docs: DataFrame, fields_ddl: str) -> StructType:
    return StructType([*docs.drop("text").schema, *StructType.fromDDL(fields_ddl)])


def _count_shingles(docs: DataFrame, shingle_words: int) -> np.ndarray:
    """Return each counter's document frequency minus the estimated median across counters."""
    schema = "page int, counts binary"
    pages = map_batches(
        docs.select("text"), partial(_count_partition_shingles, shingle_words), schema
    )
    counts = np.zeros(
        (_COUNTER_PAGES, (1 << _COUNTER_BITS) // _COUNTER_PAGES), np.float32
    )
    for page, totals in (
        pages.groupBy("page").applyInArrow(_sum_counter_pages, schema).collect()
    ):
        counts[page] = np.frombuffer(totals, np.float32)
    return counts.ravel() - np.median(counts[0])


def _counter_index(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> (64 - _COUNTER_BITS)).view(np.int64)


def _count_partition_shingles(shingle_words: int, batches: Batches) -> Batches:
    counts = np.zeros(1 << _COUNTER_BITS, np.uint32)
    for batch in batches:
        for text in batch["text"]:
            counts[_counter_index(shingle_set(text.as_py(), shingle_words))] += 1
    if counts.any():
        # Clip counts to uint16, since there is no need to distinguish frequencies that high.
        pages = counts.clip(max=0xFFFF).astype(np.uint16).reshape(_COUNTER_PAGES, -1)
        yield pa.record_batch(
            {
                "page": np.arange(_COUNTER_PAGES, dtype=np.int32),
                "counts": [page.tobytes() for page in pages],
            }
        )


def _sum_counter_pages(batches: Batches) -> Batches:
    total = np.zeros((1 << _COUNTER_BITS) // _COUNTER_PAGES)
    for batch in batches:
        for counts in batch["counts"]:
            total += np.frombuffer(counts.as_buffer(), np.uint16)
    yield pa.record_batch(
        {"page": batch["page"][:1], "counts": [total.astype(np.float32).tobytes()]}
    )


def _compute_prefixes(
    shingle_words: int,
    threshold: JaccardThreshold,
    overlap: int,
    cap: int,
    counts: Broadcast,
    batches: Batches,
) -> Batches:
    def compute_prefix_fields(text: pa.Scalar) -> tuple[bytes, int, np.ndarray, int]:
        shingles = shingle_set(text.as_py(), shingle_words)
        size = len(shingles)
        frequencies = counts.value[_counter_index(shingles)]
        prefix_indices = np.argsort(frequencies, kind="stable")[
            : size - threshold.least_overlap(size) + overlap
        ]
        estimated_candidates = int(frequencies[prefix_indices].clip(0, cap).sum())
        return (
            xxhash.xxh3_128_digest(shingles),
            size,
            shingles[prefix_indices].view(np.int64),
            estimated_candidates,
        )

    for batch in batches:
        passthrough = batch.drop_columns("text")
        computed = zip(*map(compute_prefix_fields, batch["text"]), strict=True)
        names = [*passthrough.schema.names, "digest", "size", "prefix", "company"]
        yield pa.record_batch([*passthrough.columns, *map(pa.array, computed)], names)


def _shingle_batches(shingle_words: int, batches: Batches) -> Batches:
    for batch in batches:
        serialized_sets = [
            shingle_set(text.as_py(), shingle_words).tobytes() for text in batch["text"]
        ]
        yield batch.drop_columns("text").append_column(
            "shingles", pa.array(serialized_sets, pa.binary())
        )
