"""Corpus-wide removal of exact and near-duplicate lines, using only DataFrame operations.

An aggregation reduces exact duplicates to their first occurrence. The remaining lines go through an exact
set-similarity join: ``line_join`` generates candidates from compact signatures, and only those are fetched and verified.
"""

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    bit_or,
    broadcast,
    call_function,
    col,
    collect_list,
    explode,
    expr,
    getbit,
    inline_outer,
    lit,
    posexplode,
    size,
    split,
    struct,
    transform,
    try_element_at,
)

from tickstrata.functions.naming import alias_columns
from tickstrata.llm.jaccard import JaccardThreshold
from tickstrata.llm.line_join import (
    BITMAPS,
    find_hot_key_groups,
    pair_with_group_leader,
    find_candidate_pairs,
    line_signature,
)
from tickstrata.llm.rarity import WordFrequencySketch
from tickstrata.llm.text import (
    distinct_hashes,
    document_key,
    has_word,
    let,
    evaluate_once,
    split_normalized_lines,
    word_set,
)
from tickstrata.llm.workspace import setting, workspace
from tickstrata.session import cached
from tickstrata.sources.scratch import ScratchDirectory, materialize

_PLACE = ("doc_id", "text_hash", "line_no")
# Number of 64-bit blocks in the prefilter bitmap. With a million keys, the false positive rate is about 1 in 17.
_SIEVE_BLOCKS = 1 << 18
# Disable cache compression: Spark would try every encoding on the hashes, and none reduces their size.
_PLAIN_CACHE = "spark.sql.inMemoryColumnarStorage.compressed", False


def drop_repeated_lines(
    docs: DataFrame,
    similarity: float = 0.8,
    counters: int = 1 << 20,
    cache: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER,
) -> DataFrame:
    """Remove duplicate lines from ``text`` and add ``lines_kept`` and ``lines_removed``, which count lines with words.

    Lines are split on line feeds. A line is removed if its word set has a Jaccard similarity of at least
    ``similarity`` with any earlier line, even one that is itself removed. Lines are ordered by doc_id (nulls first),
    text hash and line number. Words are compared case-sensitively by 64-bit hash.
    ``counters`` is the size of the word frequency sketch. ``cache`` is the storage level for the hashed words (about
    the size of the text) while they are counted. Both affect only performance.

    Every row is returned, and lines without words are always kept. Null text stays null, and text with all lines
    removed becomes empty. Rows with the same doc_id and text are treated as one document and get the same result.
    Other columns pass through unchanged, except that existing ``lines_kept`` and ``lines_removed`` are overwritten.
    Lines and texts are never truncated. Empty input returns an empty DataFrame.
    """
    threshold = JaccardThreshold(similarity)
    texts = docs.select(document_key(), "text")
    with workspace(docs.sparkSession) as scratch:
        with setting(docs.sparkSession, *_PLAIN_CACHE), cached(
            _hash_lines(texts), cache
        ) as hashed:
            lines = scratch.store_arrays(
                _build_distinct_signatures(
                    hashed, WordFrequencySketch(hashed, counters, scratch), threshold
                )
            )

        def verify_pairs(pairs: DataFrame, signatures: DataFrame) -> DataFrame:
            return _find_duplicate_lines(
                scratch.store(pairs), signatures, texts, threshold, scratch
            )

        hot_groups = scratch.store(find_hot_key_groups(lines, scratch))
        known_duplicates = scratch.store(
            verify_pairs(
                pair_with_group_leader(hot_groups, threshold),
                hot_groups.dropDuplicates(["line_id"]),
            )
        )
        duplicate_flags = known_duplicates.select("line_id", lit(True).alias("settled"))
        flagged_lines = lines.join(duplicate_flags, "line_id", "left").fillna(
            {"settled": False}
        )
        removed = known_duplicates.union(
            verify_pairs(find_candidate_pairs(flagged_lines, threshold), lines)
        )
        line_masks = materialize(_build_line_masks(lines, removed))
    return _apply_line_masks(docs.drop("lines_kept", "lines_removed"), line_masks)


def _split_lines(text: str) -> Column:
    return split(text, "\n")


def _document_key() -> Column:
    return struct("doc_id", "text_hash").alias("document")


def _hash_lines(texts: DataFrame) -> DataFrame:
    keyed = texts.select(
        evaluate_once(col("document"), col("text").cast("binary").alias("utf8"))
    )
    lines = keyed.select(
        "document.*",
        posexplode(split_normalized_lines(col("utf8"))).alias("line_no", "line"),
    )
    return lines.select(
        *_PLACE,
        *alias_columns(
            line_hash="xxhash64(line)", words=distinct_hashes(split("line", " "))
        ),
    )


def _build_distinct_signatures(
    hashed: DataFrame, sketch: WordFrequencySketch, threshold: JaccardThreshold
) -> DataFrame:
    """Return the signature, ``line_id`` and first occurrence of each distinct line that contains words."""
    tokenized = sketch.with_tokens(hashed.filter("size(words) > 0"))
    signatures = tokenized.select(
        *_PLACE, "line_hash", *line_signature(col("tokens"), threshold)
    )
    deduplicated = signatures.groupBy("line_hash", "size", *BITMAPS).agg(
        F.min(struct(*_PLACE, "prefix")).alias("first")
    )
    return deduplicated.selectExpr(
        "monotonically_increasing_id() AS line_id", "first.*", "size", *BITMAPS
    )


def _find_duplicate_lines(
    pairs: DataFrame,
    lines: DataFrame,
    texts: DataFrame,
    threshold: JaccardThreshold,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Return the ``line_id`` and location of the later line in each candidate pair that meets the threshold."""
    candidate_ids = pairs.select(explode(array("a", "b")).alias("line_id"))
    candidates = _prefilter_by_bitmap(lines, "line_id", candidate_ids).join(
        candidate_ids.distinct(), "line_id", "semi"
    )
    candidates = candidates.groupBy(_document_key()).agg(
        collect_list(struct("line_id", "line_no")).alias("wanted")
    )
    candidates = scratch.store(candidates)
    split_docs = (
        _prefilter_by_bitmap(texts, "document", candidates)
        .join(candidates, "document")
        .withColumn("lines", _split_lines("text"))
    )
    # Extract the lines before exploding, or each output row would carry a copy of its whole document.
    extracted_lines = transform(
        "wanted", lambda line: line.withField("line", col("lines")[line["line_no"]])
    )
    line_columns = alias_columns(
        place=struct("document.*", "line_no"), words=word_set(col("line"))
    )
    word_sets = split_docs.select("document", inline_outer(extracted_lines)).select(
        "line_id", *line_columns
    )
    word_sets = scratch.store_arrays(word_sets.dropDuplicates(["line_id"]))

    left = word_sets.alias("one")
    right = word_sets.alias("other")
    joined = pairs.join(left, expr("a = one.line_id")).join(
        right, expr("b = other.line_id")
    )
    # array_except builds one hash set, whereas array_intersect would build two.
    word_arrays = array_except("other.words", "one.words"), "one.words", "other.words"
    difference_size, left_size, right_size = (
        size(words).cast("long") for words in word_arrays
    )
    matches = joined.filter(
        threshold.is_met(right_size - difference_size, left_size, right_size)
    )
    later_line_columns = alias_columns(
        line_id="if(one.place > other.place, a, b)",
        place="greatest(one.place, other.place)",
    )
    return matches.select(*later_line_columns).select("line_id", "place.*").distinct()


def _prefilter_by_bitmap(
    rows: DataFrame, key: str, lookup_keys: DataFrame
) -> DataFrame:
    """Keep rows whose key may be in ``lookup_keys``, so a subsequent join does not shuffle the rest.

    Broadcasts a bitmap of the key hashes. There are no false negatives, but the bitmap's size is bounded, so the
    false positive rate grows with the number of keys.
    """

    def block_index_sql(table: str) -> str:
        return f"(shiftright(xxhash64({table}.{key}), 6) & {_SIEVE_BLOCKS - 1})"

    def bit_mask_sql(table: str) -> str:
        return f"shiftleft(1L, int(xxhash64({table}.{key}) & 63))"

    key_bits = lookup_keys.alias("wanted").select(
        *alias_columns(block=block_index_sql("wanted"), bit=bit_mask_sql("wanted"))
    )
    bitmap = broadcast(
        key_bits.groupBy("block").agg(bit_or("bit").alias("bits"))
    ).alias("sieve")
    is_bit_set = expr(
        f"sieve.block = {block_index_sql('given')} AND (sieve.bits & {bit_mask_sql('given')}) != 0"
    )
    return rows.alias("given").join(bitmap, is_bit_set, "semi")


def _build_line_masks(lines: DataFrame, removed: DataFrame) -> DataFrame:
    """Return each document's ``lines_kept`` and a map from each 64-line block to a bitmask of the lines to keep."""
    locations = lines.selectExpr(*_PLACE, "0L AS gone").union(
        removed.selectExpr(*_PLACE, "1L AS gone")
    )
    # Both aggregations reuse this shuffle. Before it, a document's lines are too scattered for partial aggregation.
    locations = locations.repartition("doc_id", "text_hash")
    keep_mask = expr(
        "bit_or(shiftleft(1L, line_no % 64)) & ~bit_or(shiftleft(gone, line_no % 64)) AS bits"
    )
    blocks = locations.groupBy(
        "doc_id", "text_hash", expr("line_no div 64 AS block")
    ).agg(keep_mask)
    aggregates = alias_columns(
        lines_kept="sum(bit_count(bits))",
        masks="map_from_entries(collect_list(struct(block, bits)))",
    )
    return (
        blocks.groupBy("doc_id", "text_hash")
        .agg(*aggregates)
        .select(_document_key(), "lines_kept", "masks")
    )


def _apply_line_masks(docs: DataFrame, line_masks: DataFrame) -> DataFrame:
    def should_keep(line: Column, line_no: Column) -> Column:
        keep_mask = try_element_at("masks", call_function("div", line_no, lit(64)))
        return (getbit(keep_mask, line_no % 64) == 1) | ~has_word(line)

    def rebuild_text(lines: Column) -> Column:
        def build_result(kept_lines: Column) -> Column:
            removed_count = array_size(lines) - array_size(kept_lines)
            return struct(
                *alias_columns(text=array_join(kept_lines, "\n"), removed=removed_count)
            )

        return let(F.filter(lines, should_keep), build_result)

    # A partition's masks are much smaller than its texts, so use a shuffle hash join to avoid sorting the texts.
    joined = docs.select(document_key(), struct("*").alias("row")).join(
        line_masks.hint("shuffle_hash"), "document", "left"
    )
    # Keep the line arrays inside one expression; as separate columns they would be copied between operators.
    rewritten = joined.withColumn("new", let(_split_lines("row.text"), rebuild_text))
    output_columns = alias_columns(
        row=col("row").withField("text", col("new.text")),
        lines_kept="nvl(lines_kept, 0)",
        lines_removed="nvl(new.removed, 0L)",
    )
    return rewritten.select(*output_columns).select(
        "row.*", "lines_kept", "lines_removed"
    )
