"""FracMinHash (scaled MinHash) text sketches (Broder, 1997; Irber et al., 2022). DataFrame operations only.

A sketch holds every shingle hash of a text that falls below a fixed fraction of the hash range. It therefore grows
with the text, shared shingles are sampled consistently across texts, and the union of two sketches is the sketch of
both texts. Unlike fixed-size sketches, this can detect a short text contained in a long one or in a whole corpus.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_intersect,
    array_join,
    array_min,
    array_remove,
    array_union,
    coalesce,
    col,
    concat,
    conv,
    count,
    explode,
    explode_outer,
    get,
    greatest,
    lit,
    lower,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tickstrata.llm.text import let, word_hashes
from tickstrata.operators.keyed import null_safe_join

_HASH_RANGE = 1 << 63


@dataclass(frozen=True)
class Sketcher:
    """Builds and compares sketches that sample a ``fraction`` of the shingles of ``shingle_words`` lowercased words.

    A text with fewer words forms a single shingle. A text that is null or has no words gets an empty sketch. If a short
    text has no hash below the threshold, its minimum hash is used, which distinguishes it from unrelated short texts.
    A sketch depends only on its own text, of any length, so duplicate rows get identical sketches and empty input gives
    empty output.
    """

    fraction: float = 1 / 8
    shingle_words: int = 5

    def __post_init__(self):
        if not 0 < self.fraction <= 1 or self.shingle_words < 1:
            raise ValueError(
                "the fraction must lie above 0 and not above 1, and a shingle needs a word"
            )

    def sketch(self, text: Column) -> Column:
        """Return the sketch of the full text as a sorted array of distinct hashes."""
        return let(
            let(lower(text), word_hashes),
            lambda words: self._retained(self._shingles(words)),
        )

    def merge(self, left: Column, right: Column) -> Column:
        """Merge two sketches into the sketch of the union of their shingles."""
        return self._retained(concat(left, right))

    def resemblance(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity of two texts, from 0 to 1. Returns 1 if both sketches are empty."""
        return _safe_ratio(
            size(array_intersect(left, right)), size(array_union(left, right))
        )

    def containment(self, query: Column, reference: Column) -> Column:
        """Estimate the fraction of the query's shingles that also occur in the reference.

        Returns null (unknown) if the sketches differ and the query is too short to have a hash below the threshold.
        """
        sampled_hashes = F.filter(query, self._is_sampled)
        ratio = try_divide(
            size(array_intersect(sampled_hashes, reference)), size(sampled_hashes)
        )
        return when(query == reference, 1.0).otherwise(ratio)

    def with_sketch(self, docs: DataFrame) -> DataFrame:
        """Add a ``sketch`` column computed from ``text``, replacing any existing column with that name."""
        return docs.withColumn("sketch", self.sketch(col("text")))

    def merged(self, docs: DataFrame) -> DataFrame:
        """Return the sketch of the whole corpus as one row per ``hash``, since it grows with the corpus."""
        return docs.select(explode(self._sampled(col("text"))).alias("hash")).distinct()

    def containment_in(self, docs: DataFrame, corpus_sketch: DataFrame) -> DataFrame:
        """Return the ``containment`` of each ``doc_id`` in a ``merged`` sketch, and its count of sampled ``hashes``.

        Containment is null if there are no sampled hashes. Rows with the same doc_id, even null, count as one document.
        """
        hashes = docs.select(
            "doc_id", explode_outer(self._sampled(col("text"))).alias("hash")
        )
        joined_df = null_safe_join(
            hashes.distinct(),
            corpus_sketch.select("hash", lit(True).alias("found")),
            ["hash"],
            "left",
        )
        ratio = try_divide(count("found"), count("hash"))
        return joined_df.groupBy("doc_id").agg(
            ratio.alias("containment"), count("hash").alias("hashes")
        )

    def _shingles(self, words: Column) -> Column:
        def hash_shingle(first_word: Column, index: Column) -> Column:
            next_words = (
                get(words, index + offset) for offset in range(1, self.shingle_words)
            )
            return shiftrightunsigned(xxhash64(first_word, *next_words), 1)

        return transform(
            F.slice(words, 1, greatest(size(words) - self.shingle_words + 1, lit(1))),
            hash_shingle,
        )

    def _retained(self, hashes: Column) -> Column:
        def sample_hashes(all_hashes: Column) -> Column:
            min_hash = array_compact(array(array_min(all_hashes)))
            return sort_array(
                array_union(F.filter(all_hashes, self._is_sampled), min_hash)
            )

        return let(hashes, sample_hashes)

    def _sampled(self, text: Column) -> Column:
        return F.filter(self.sketch(text), self._is_sampled)

    def _is_sampled(self, shingle_hash: Column) -> Column:
        return shingle_hash <= int(self.fraction * _HASH_RANGE) - 1


def fingerprint(sketch: Column) -> Column:
    """Serialize a sketch as space-separated hexadecimal hashes, for storage or display."""
    return array_join(transform(sketch, lambda shingle_hash: F.hex(shingle_hash)), " ")


def parse_fingerprint(text: Column) -> Column:
    """Parse a fingerprint string back into a sketch."""
    return transform(
        array_remove(split(text, " "), ""),
        lambda digits: conv(digits, 16, 10).cast("long"),
    )


def _safe_ratio(numerator: Column, denominator: Column) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(1.0))
