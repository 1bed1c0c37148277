"""Candidate generation for a set-similarity join, applying the size-aware method (Deng, Tao and Li, 2018) to prefixes.

Similar sets share two prefix elements. Small sets are indexed by every two-element subset of their prefix, which
unrelated sets rarely share. Large sets have too many subsets, so they probe the posting lists of individual elements
instead. The size boundary between the two is chosen to minimize the estimated cost.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    explode,
    inline,
    lit,
    log2,
    posexplode,
    size,
    struct,
    xxhash64,
)

from tickstrata.functions.naming import alias_columns
from tickstrata.llm.jaccard import JaccardThreshold
from tickstrata.sources.scratch import ScratchDirectory

SUBSET_SIZE = 2
# Sets in posting lists up to this length are compared pairwise. Longer lists are emitted whole as candidate groups.
SHORT_LIST_THRESHOLD = 32


def choose_size_boundary(sets: DataFrame, threshold: JaccardThreshold) -> int:
    """Choose the maximum size of a small set, a power of two, using the ``size``, ``prefix`` and ``company`` columns.

    A small set's cost is its subset count. A large set's cost is its index entries plus the estimated candidates in
    their posting lists (``company``). A small set that is large enough to match a large set incurs both costs.
    """
    length = size("prefix").cast("long")
    costs = alias_columns(
        subsets=F.sum(length * (length - 1) / 2), lists=F.sum(length + col("company"))
    )
    size_buckets = sets.groupBy(ceil(log2("size")).alias("power")).agg(*costs).collect()
    dual_indexed_share = min(2 * (1 - threshold.shared / threshold.whole), 1)

    def estimate_cost(power: int) -> float:
        base_cost = sum(
            bucket.subsets if bucket.power <= power else bucket.lists
            for bucket in size_buckets
        )
        return base_cost + sum(
            dual_indexed_share * bucket.lists
            for bucket in size_buckets
            if bucket.power == power
        )

    return 2 ** min(
        sorted({0, *(bucket.power for bucket in size_buckets)}), key=estimate_cost
    )


def build_candidate_groups(
    sets: DataFrame,
    threshold: JaccardThreshold,
    boundary: int,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Return ``group, set_id, size`` rows such that any two similar sets share a group, regardless of ``boundary``.

    The sets in a posting list are grouped under its minimum set id. Near duplicates share most of their lists, so each
    ends up in only a few groups, and the cost of a long list is linear rather than quadratic in its length.
    """
    entries = _subset_index_entries(sets.filter(col("size") <= boundary))
    entries = entries.union(
        _element_index_entries(
            sets.filter(col("size") >= threshold.least_overlap(boundary + 1))
        )
    )
    key_stats = (
        entries.groupBy("key")
        .agg(*alias_columns(length="count(*)", group="min(set_id)"))
        .filter("length > 1")
    )
    postings = scratch.store(entries.join(scratch.store(key_stats), "key"))
    is_short = col("length") <= SHORT_LIST_THRESHOLD
    pair_members = _filter_candidate_pairs(postings.filter(is_short), threshold).select(
        "group", inline("members")
    )
    return (
        postings.filter(~is_short)
        .select("group", "set_id", "size")
        .union(pair_members)
        .distinct()
    )


def _index_entries(sets: DataFrame, key: Column, num_elements: int) -> DataFrame:
    """Build index entries with the number of ``elements`` in the key and of set elements after them (``rest``)."""
    suffix_length = col("size") - col("position") - 1
    return sets.select(
        *alias_columns(key=key, elements=lit(num_elements), rest=suffix_length),
        "set_id",
        "size"
    )


def _element_index_entries(sets: DataFrame) -> DataFrame:
    return _index_entries(
        sets.select("*", posexplode("prefix").alias("position", "element")),
        col("element"),
        1,
    )


def _subset_index_entries(sets: DataFrame) -> DataFrame:
    exploded = sets.select("*", posexplode("prefix").alias("position", "second"))
    subsets = exploded.withColumn(
        "first", explode(F.slice("prefix", 1, col("position")))
    )
    return _index_entries(subsets, xxhash64("first", "second"), SUBSET_SIZE)


def _filter_candidate_pairs(
    postings: DataFrame, threshold: JaccardThreshold
) -> DataFrame:
    """Keep pairs that can still meet the threshold, given their prefix overlap and the elements remaining after it."""
    sizes = col("one.size"), col("other.size")
    joined = postings.alias("one").join(postings.alias("other"), "key")
    joined = joined.filter(
        (col("one.set_id") < col("other.set_id")) & threshold.admits_sizes(*sizes)
    )
    aggs = alias_columns(
        group="min(one.group)",
        shared="sum(one.elements)",
        rest="min(least(one.rest, other.rest))",
    )
    pairs = joined.groupBy("one.set_id", "other.set_id", *sizes).agg(*aggs)
    can_match = (col("shared") >= SUBSET_SIZE) & threshold.is_met(
        col("shared") + col("rest"), *sizes
    )
    members = array(
        struct("one.set_id", "one.size"), struct("other.set_id", "other.size")
    )
    return pairs.filter(can_match).select("group", members.alias("members"))
