"""Near-duplicate document detection by an exact Jaccard self-join on word shingles, returning components or pairs.

Identical shingle sets are deduplicated first. ``size_aware`` generates candidates from only the rarest shingles, and
``linking`` verifies them against the full sets. Full sets are shuffled only for candidates.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    struct,
)

from tickstrata.llm.jaccard import JaccardThreshold
from tickstrata.llm.linking import find_all_links, connected_classes
from tickstrata.llm.shingles import with_prefixes, with_shingles
from tickstrata.llm.size_aware import (
    SHORT_LIST_THRESHOLD,
    SUBSET_SIZE,
    build_candidate_groups,
    choose_size_boundary,
)
from tickstrata.llm.text import document_key
from tickstrata.llm.workspace import workspace
from tickstrata.operators.keyed import top_n_per_key, null_safe_join
from tickstrata.sources.scratch import ScratchDirectory, materialize

_CAN_LINK = "size > 0 AND document.doc_id IS NOT NULL"


class _Candidates(NamedTuple):
    """Per-row profiles, their distinct sets, candidate group memberships and the candidates' full shingle sets."""

    profiles: DataFrame
    sets: DataFrame
    members: DataFrame
    shingles: DataFrame


def similarity_classes(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    boundary: int | None = None,
    block_units: int = 512,
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id, text_hash, n_shingles, component_id`` for each row of ``docs``.

    Two documents match if the Jaccard similarity of their shingle sets is at least ``similarity``, which must exceed
    0.5. ``component_id`` is the smallest doc_id in the document's connected component, including its own. ``boundary``
    overrides the maximum size of a small set, and each task compares about ``block_units`` typical documents against
    as many others. Neither affects the result.

    Null text or text without words has no shingles and never matches. Rows with a null doc_id never match either, and
    get a null component. Rows that share a doc_id are each compared by their own text. Other columns are ignored.
    Texts are never truncated, and the threshold is inclusive. Empty input returns an empty DataFrame.
    """
    with workspace(docs.sparkSession) as scratch:
        candidates = _find_candidates(
            docs, shingle_words, similarity, boundary, scratch
        )
        components = connected_classes(
            candidates.members,
            candidates.shingles,
            JaccardThreshold(similarity),
            block_units,
            scratch,
        )
        labelled = candidates.sets.join(components, "set_id", "left").withColumn(
            "label", coalesce("label", "set_id")
        )
        labelled = scratch.store(labelled.select("digest", "document.doc_id", "label"))
        min_doc_ids = labelled.groupBy("label").agg(F.min("doc_id").alias("first"))
        component_by_digest = null_safe_join(labelled, min_doc_ids, ["label"]).select(
            "digest", "first"
        )
        component_id_sql = f"if({_CAN_LINK}, first, document.doc_id) AS component_id"
        clustered = candidates.profiles.join(component_by_digest, "digest", "left")
        return materialize(
            clustered.selectExpr("document.*", "size AS n_shingles", component_id_sql)
        )


def similar_pairs(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    boundary: int | None = None,
    block_units: int = 512,
) -> DataFrame:
    """Return matching pairs ``doc_a < doc_b`` and their ``similarity``, using the rules of ``similarity_classes``.

    Documents with identical sets are represented by the first one, and the rest are paired only with it. All matches
    between distinct sets are returned, so a large near-duplicate cluster produces many pairs. ``similarity_classes``
    is cheaper when individual pairs are not needed.
    """
    with workspace(docs.sparkSession) as scratch:
        candidates = _find_candidates(
            docs, shingle_words, similarity, boundary, scratch
        )
        id_lookup = candidates.sets.select("set_id", "document.doc_id")
        edges = find_all_links(
            candidates.members,
            candidates.shingles,
            JaccardThreshold(similarity),
            block_units,
        )
        edges = edges.join(id_lookup.toDF("a", "one"), "a").join(
            id_lookup.toDF("b", "other"), "b"
        )
        exact_matches = candidates.profiles.join(
            candidates.sets.selectExpr("digest", "document.doc_id AS one"), "digest"
        )
        pairs = edges.select("one", "other", "similarity").union(
            exact_matches.select("one", "document.doc_id", lit(1.0))
        )
        output_columns = (
            "least(one, other) AS doc_a",
            "greatest(one, other) AS doc_b",
            "similarity",
        )
        return materialize(
            pairs.filter("one != other").selectExpr(*output_columns).distinct()
        )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Keep the document with the smallest doc_id in each ``similarity_classes`` component, with all its columns.

    Unmatched documents are kept. Rows with the same doc_id and text are deduplicated.
    """
    components = similarity_classes(docs, shingle_words, similarity)
    representatives = components.filter("doc_id <=> component_id").select(
        struct("doc_id", "text_hash").alias("document")
    )
    deduplicated = docs.select(document_key(), struct("*").alias("row")).dropDuplicates(
        ["document"]
    )
    return deduplicated.join(representatives, "document", "semi").select("row.*")


def _find_candidates(
    docs: DataFrame,
    shingle_words: int,
    similarity: float,
    boundary: int | None,
    scratch: ScratchDirectory,
) -> _Candidates:
    if shingle_words < 1 or not 0.5 < similarity <= 1:
        raise ValueError(
            "a shingle needs a word, and the similarity must lie above 0.5 and not above 1"
        )
    threshold = JaccardThreshold(similarity)
    texts = docs.select(document_key(), col("text").cast("binary"))
    profiles = scratch.store(
        with_prefixes(
            texts, shingle_words, threshold, SUBSET_SIZE, SHORT_LIST_THRESHOLD
        )
    )
    deduplicated = top_n_per_key(
        profiles.filter(_CAN_LINK), ["digest"], ["document"], 1
    ).drop("position")
    sets = scratch.store(
        deduplicated.withColumn("set_id", monotonically_increasing_id())
    )

    boundary = choose_size_boundary(sets, threshold) if boundary is None else boundary
    members = scratch.store(build_candidate_groups(sets, threshold, boundary, scratch))
    candidate_keys = sets.join(members, "set_id", "semi").select("document", "set_id")
    candidate_texts = (
        texts.join(candidate_keys, "document")
        .drop("document")
        .dropDuplicates(["set_id"])
    )
    return _Candidates(
        profiles,
        sets,
        members,
        scratch.store(with_shingles(candidate_texts, shingle_words)),
    )
