"""Candidate generation for the set-similarity join of lines (Xiao et al., 2008), using only DataFrame operations.

The prefix filter relies on similar lines sharing one of their first few tokens when tokens are sorted rarest first.
Pairs that share a token then go through length, positional and parity bitmap filters. The Hamming distance between
bitmaps is a lower bound on the number of differing tokens (Sandes et al., 2020). No filter produces false negatives.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    bitwise_not,
    call_function,
    col,
    concat,
    explode,
    expr,
    floor,
    get,
    greatest,
    lit,
    log2,
    min_by,
    posexplode,
    posexplode_outer,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tickstrata.functions.naming import alias_columns
from tickstrata.llm.jaccard import JaccardThreshold
from tickstrata.llm.rarity import may_occur_at_least
from tickstrata.llm.text import evaluate_once
from tickstrata.sources.scratch import ScratchDirectory

BITMAPS = ("all_bits", "odd_bits")

# Token count at which a 64-bit bitmap can no longer distinguish unrelated lines.
_LONG_LINE = 96
# Tokens at least this frequent get one posting list per size bucket, so few lines of dissimilar size are paired.
_BANDED = 32
# Tokens less frequent than this cannot produce a posting list long enough to matter.
_COMMON = 1024
# Minimum size of a hot key group. Smaller groups produce too few pairs to need a leader.
_CROWD = 16
_LINE = ("line_id", "doc_id", "size", *BITMAPS)


def line_signature(tokens: Column, threshold: JaccardThreshold) -> list[Column]:
    """Return the signature columns used by the filters: ``size``, ``prefix`` and the two BITMAPS.

    Each token toggles one bit of ``all_bits``. In long lines, half of the tokens also toggle a bit of ``odd_bits``, so
    the bitmap of either half can be derived from the two.
    """

    def toggle_bit(bitmap: Column, token: Column) -> Column:
        return bitmap.bitwiseXOR(bit_masks[token.bitwiseAND(63)])

    bit_masks = array(*(expr(f"1L << {bit_index}") for bit_index in range(64)))
    size = F.size(tokens).cast("long")
    empty_bitmap = lit(0).cast("long")
    odd_tokens = F.filter(tokens, lambda token: token.bitwiseAND(64) == 64)
    return alias_columns(
        size=size,
        prefix=F.slice(
            tokens, 1, _prefix_length(size, threshold.shared, threshold.whole)
        ),
        all_bits=aggregate(tokens, empty_bitmap, toggle_bit),
        odd_bits=when(
            size >= _LONG_LINE, aggregate(odd_tokens, empty_bitmap, toggle_bit)
        ),
    )


def find_hot_key_groups(lines: DataFrame, scratch: ScratchDirectory) -> DataFrame:
    """Return signatures that share a hot ``key``: a hash of the last two prefix tokens, or a frequent prefix token."""
    last_token, second_last_token = (
        get("prefix", F.size("prefix") - offset) for offset in (1, 2)
    )
    tail_key = array(xxhash64(second_last_token, last_token))
    # The last token of a prefix is its most frequent, so checking it avoids exploding most prefixes.
    key_array = when(
        may_occur_at_least(last_token, _COMMON), concat(tail_key, "prefix")
    ).otherwise(tail_key)
    keys = posexplode(key_array).alias("place", "key")
    keyed = lines.select("*", keys).filter(
        (col("place") == 0) | may_occur_at_least(col("key"), _COMMON)
    )
    keyed = keyed.drop("prefix", "place")
    return keyed.join(
        scratch.store(keyed.groupBy("key").count().filter(col("count") >= _CROWD)),
        "key",
        "semi",
    )


def pair_with_group_leader(
    hot_groups: DataFrame, threshold: JaccardThreshold
) -> DataFrame:
    """Return candidate pairs ``a, b`` matching each line from ``find_hot_key_groups`` with its group's first line.

    The number of pairs is linear, yet enough to resolve almost every line in a large near-duplicate cluster before
    the full join would generate all of its pairs.
    """
    leaders = hot_groups.groupBy("key").agg(
        min_by(struct(*_LINE), struct("doc_id", "line_id")).alias("first")
    )
    # Null-safe join keys don't inherit the aggregation's partitioning, so Spark can split a skewed group.
    joined = (
        leaders.select("key", "first.*")
        .alias("one")
        .join(hot_groups.alias("other"), expr("one.key <=> other.key"))
    )
    return _distinct_pairs(
        joined.filter(
            (col("one.line_id") != col("other.line_id")) & _may_match(threshold)
        )
    )


def find_candidate_pairs(lines: DataFrame, threshold: JaccardThreshold) -> DataFrame:
    """Return all candidate pairs ``a, b`` whose later line may not yet be a known duplicate (``settled``).

    The smaller line of a pair needs a shorter prefix because its match is at least as large. It probes every size
    bucket that could hold a match, using fewer tokens for higher buckets. Known duplicates index frequent tokens under
    the key's bitwise complement, which only unresolved lines probe, so two known duplicates never join on those tokens.
    """
    token = col("token")
    is_duplicate = col("settled")
    size = col("size")
    is_common = may_occur_at_least(token, _COMMON)
    is_bucketed = may_occur_at_least(token, _BANDED)
    max_match_size = call_function("div", size * threshold.whole, lit(threshold.shared))
    bucketed = lines.select("*", evaluate_once(_size_bucket(size).alias("band")))
    probe_buckets = posexplode_outer(
        sequence("band", _size_bucket(max_match_size))
    ).alias("step", "band")
    probe_lines = bucketed.select(*_LINE, "settled", "prefix", probe_buckets)
    min_match_size = greatest(size, expr("1L << int(band)"))
    slack = size * threshold.whole - min_match_size * threshold.shared
    probe_prefix_length = (
        call_function("div", slack, lit(threshold.whole + threshold.shared)) + 1
    ).cast("int")

    def build_postings(signatures: DataFrame, tokens: Column) -> DataFrame:
        exploded = signatures.select(
            "*", posexplode_outer(tokens).alias("position", "token")
        )
        # doc_id is only worth shuffling for frequent tokens, where document order can prune many pairs.
        return exploded.withColumn("doc_id", when(is_common, col("doc_id")))

    probe_postings = build_postings(
        probe_lines, F.slice("prefix", 1, probe_prefix_length)
    ).filter(is_bucketed | (col("step") == 0))
    index_postings = build_postings(bucketed, col("prefix"))
    join_key = when(is_bucketed, token.bitwiseXOR(col("band"))).otherwise(token)
    probe_keys = when(
        is_common & ~is_duplicate, array(join_key, bitwise_not(join_key))
    ).otherwise(array(join_key))
    index_key = when(is_common & is_duplicate, bitwise_not(join_key)).otherwise(
        join_key
    )
    joined = _meetings(
        probe_postings.withColumn("key", explode(probe_keys)),
        index_postings.withColumn("key", index_key),
    )

    is_ordered = expr(
        "one.size < other.size OR one.size = other.size AND one.line_id < other.line_id"
    )
    max_overlap = expr("least(one.size - one.position, other.size - other.position)")
    passes_positional_filter = threshold.is_met(
        max_overlap, col("one.size"), col("other.size")
    )
    is_unresolved = expr(
        "NOT one.settled AND (one.doc_id < other.doc_id) IS NOT TRUE"
        " OR NOT other.settled AND (other.doc_id < one.doc_id) IS NOT TRUE"
    )
    return _distinct_pairs(
        joined.filter(
            _may_match(threshold)
            & passes_positional_filter
            & is_ordered
            & is_unresolved
        )
    )


def _meetings(one: DataFrame, other: DataFrame) -> DataFrame:
    """Join postings on ``key`` and return each match as the structs ``one`` and ``other``.

    Postings dominate the shuffle and every field takes eight bytes, so the three small fields are packed into one.
    """
    passthrough_columns = ("line_id", "doc_id", *BITMAPS)

    def pack_fields(postings: DataFrame, side: str) -> DataFrame:
        return postings.selectExpr(
            "key",
            *passthrough_columns,
            "size << 32 | position << 1 | int(settled) AS small",
        ).alias(side)

    def unpack_fields(side: str) -> Column:
        packed = f"{side}.small"
        fields = alias_columns(
            size=f"{packed} >> 32",
            position=f"{packed} >> 1 & {2**31 - 1}",
            settled=f"({packed} & 1) = 1",
        )
        return struct(
            *(f"{side}.{name}" for name in passthrough_columns), *fields
        ).alias(side)

    return (
        pack_fields(other, "other")
        .join(pack_fields(one, "one"), "key")
        .select(unpack_fields("one"), unpack_fields("other"))
    )


def _size_bucket(size: Column) -> Column:
    """Return the power-of-two bucket of a size: bucket k covers [2**k, 2**(k + 1))."""
    return floor(log2(size))


def _prefix_length(size: Column, shared: int, whole: int) -> Column:
    """Return one plus the maximum number of tokens a match may lack at a threshold of ``shared / whole``."""
    return (call_function("div", size * (whole - shared), lit(whole)) + 1).cast("int")


def _may_match(threshold: JaccardThreshold) -> Column:
    """Combine the bitmap and length filters, with the most selective predicate first."""
    sizes = col("one.size"), col("other.size")
    all_xor, odd_xor = (
        col(f"one.{name}").bitwiseXOR(col(f"other.{name}")) for name in BITMAPS
    )
    split_distance = zeroifnull(
        bit_count(odd_xor) + bit_count(all_xor.bitwiseXOR(odd_xor))
    )
    passes_full_bitmap, passes_split_bitmaps = (
        threshold.admits_difference(distance, *sizes)
        for distance in (bit_count(all_xor), split_distance)
    )
    return passes_full_bitmap & passes_split_bitmaps & threshold.admits_sizes(*sizes)


def _distinct_pairs(joined: DataFrame) -> DataFrame:
    return joined.selectExpr("one.line_id AS a", "other.line_id AS b").distinct()
