"""Resampling of corpus sources to target mixture weights by word count, using only DataFrame operations.

All documents in a source have the same expected number of copies. Fractional copies are rounded by pivotal sampling,
so each source ends up within one document of its target instead of accumulating independent rounding errors.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from tickstrata.functions.naming import alias_columns
from tickstrata.llm.pivotal import pivotal_sample
from tickstrata.llm.text import words
from tickstrata.llm.workspace import workspace
from tickstrata.operators.keyed import null_safe_join
from tickstrata.sources.scratch import materialize

_DOCUMENT_KEY = ["doc_id", "source", "text_hash"]


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    total_share: float = 1.0,
    max_epochs: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Build a per-document sampling plan: ``doc_id, source, text_hash, rows, size, source_size, target, copies, taken``.

    A budget of ``total_share`` times the total word count is split by ``weights``, a table of ``source, weight``. Each
    target is capped at ``max_epochs`` times the source's size, and the excess is redistributed to the others by weight.

    Null text has size 0, and documents without words are never sampled. A null source is treated as a regular source.
    Sources without a positive weight are not sampled, and multiple weights for a source are summed. Rows with the same
    doc_id (including null), source and text are one document: ``rows`` counts them, and each gets the same ``copies``.
    Other columns are ignored. The plan is deterministic for a given input and seed, regardless of row order or
    partitioning. Documents are never truncated. Empty input returns an empty plan.
    """
    if total_share < 0 or max_epochs < 1 or max_epochs % 1:
        raise ValueError(
            "the share must not be negative, and max_epochs must be a positive whole number"
        )
    with workspace(docs.sparkSession) as scratch:
        doc_sizes = docs.select(
            *_document_key_columns(),
            size(words(col("text"))).cast("long").alias("size")
        )
        doc_counts = doc_sizes.groupBy(*_DOCUMENT_KEY, "size").agg(
            count("*").alias("rows")
        )
        items = scratch.store(
            doc_counts.withColumn("item", monotonically_increasing_id())
        )
        source_totals = items.groupBy("source").agg(
            *alias_columns(source_size="sum(size * rows)", items="count(*)")
        )
        source_weights = (
            weights.filter("weight > 0")
            .groupBy("source")
            .agg(F.sum(col("weight").cast("double")).alias("weight"))
        )
        sources, max_items = scratch.store_measured(
            null_safe_join(source_totals, source_weights, ["source"], "left"),
            F.max("items"),
        )
        targets = sources.select(
            "source",
            "source_size",
            _compute_target_size(sources, total_share, max_epochs).alias("target"),
        )

        epochs = when(col("size") > 0, col("target") / col("source_size")).otherwise(
            0.0
        )
        with_epochs = null_safe_join(items, targets, ["source"]).withColumn(
            "epochs", epochs
        )
        weight = col("size") * col("rows")
        sampling_columns = alias_columns(
            draw=xxhash64(lit(seed), *_DOCUMENT_KEY),
            weight=weight,
            mass=weight * (col("epochs") % 1),
        )
        fractional = with_epochs.filter("epochs % 1 > 0").select(
            "item", col("source").alias("group"), *sampling_columns
        )
        extra_copies = pivotal_sample(fractional, max_items or 0, scratch).withColumn(
            "extra", lit(1)
        )

        copies = floor("epochs") + coalesce("extra", lit(0))
        plan_columns = alias_columns(copies=copies, taken=copies * weight)
        plan = with_epochs.join(extra_copies, "item", "left").select(
            *_DOCUMENT_KEY, "rows", "size", "source_size", "target", *plan_columns
        )
        return materialize(plan)


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Emit each row of ``docs`` as many times as the plan specifies, with all columns unchanged."""
    copy_counts = plan.filter("copies > 0").select(*_DOCUMENT_KEY, "copies")
    joined = null_safe_join(
        docs.select(struct("*").alias("row"), *_document_key_columns()),
        copy_counts,
        _DOCUMENT_KEY,
    )
    return joined.select("row", explode(sequence(lit(1), "copies"))).select("row.*")


def _document_key_columns() -> list[Column]:
    return [col("doc_id"), col("source"), xxhash64("text").alias("text_hash")]


def _compute_target_size(
    sources: DataFrame, total_share: float, max_epochs: int
) -> Column:
    """Compute each source's target word count by water-filling.

    Increases the words per unit of weight until no further source hits its cap. Each iteration runs one aggregation.
    """
    weight = coalesce("weight", lit(0.0))
    cap = col("source_size") * float(max_epochs)
    scale = 0.0
    while True:
        is_capped = cap <= weight * scale
        aggregates = (
            F.sum("source_size"),
            F.sum(when(is_capped, cap).otherwise(0.0)),
            F.sum(when(~is_capped, weight)),
        )
        total_size, capped_size, uncapped_weight = sources.agg(*aggregates).first()
        next_scale = (
            (total_share * total_size - capped_size) / uncapped_weight
            if uncapped_weight
            else scale
        )
        if next_scale <= scale:
            return least(cap, weight * scale)
        scale = next_scale
