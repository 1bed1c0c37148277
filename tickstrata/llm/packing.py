"""Bin packing of document pieces into as few fixed-capacity training sequences as possible.

The corpus is packed globally. Spark builds a histogram of piece lengths, ``packing_plan`` turns it into slots, and
Spark assigns each piece to a slot by its rank among pieces of the same length.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tickstrata.llm.packing_plan import Slot, plan_slots
from tickstrata.session import create_small_dataframe
from tickstrata.sources.scratch import materialize


def pack(
    pieces: DataFrame, capacity: int, groups: int = 256, salts: int = 1024
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within that sequence. Both start at 0 and leave no gaps.

    ``pieces`` must have ``doc_id``, ``piece`` and ``length``, and is evaluated once. All columns are kept, except that
    existing ``sequence_id`` and ``offset`` are overwritten. More ``groups`` reduce length rounding but increase planning
    time. A single length can dominate the corpus, so ranking is split across ``salts`` buckets to mitigate skew.

    Every row gets its own position, including duplicates and rows with a null doc_id. Results are deterministic
    regardless of partitioning. Empty input returns an empty DataFrame. Raises ValueError if a length is null or
    outside [1, capacity].
    """
    salt = pmod(xxhash64("doc_id", "piece"), lit(salts)).alias("salt")
    inputs = pieces.drop("sequence_id", "offset")
    salted = materialize(
        inputs.select(struct("*").alias("row"), col("length").cast("long"), salt)
    )
    histogram = dict(
        salted.groupBy(when(col("length").between(1, capacity), col("length")))
        .count()
        .collect()
    )
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )
    slot_schema = ", ".join(f"`{name}` long" for name in Slot._fields)
    slots = create_small_dataframe(
        pieces.sparkSession, plan_slots(histogram, capacity, groups), slot_schema
    )

    # Safe to broadcast: the number of slots is bounded by the capacity and the number of groups.
    joined = _rank_within_length(salted).join(broadcast(slots), "length")
    rank_in_slot = col("rank") - col("first_rank")
    return joined.filter((rank_in_slot >= 0) & (rank_in_slot < col("pieces"))).select(
        "row.*",
        (
            col("first_sequence")
            + call_function("div", rank_in_slot, col("per_sequence"))
        ).alias("sequence_id"),
        (col("offset") + rank_in_slot % col("per_sequence") * col("length")).alias(
            "offset"
        ),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per training sequence, with its unpadded ``ids`` and its pieces' ``doc_ids`` and ``lengths``."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    ).alias("ids")
    metadata_columns = [
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.length").alias("lengths"),
    ]
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select("sequence_id", *metadata_columns, concatenated_ids)
    )


def _rank_within_length(pieces: DataFrame) -> DataFrame:
    """Add a zero-based ``rank`` per length: the position within the salt bucket plus the row count of earlier buckets."""
    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("salt"))
    bucket_counts = pieces.groupBy("length", "salt").count()
    bucket_offsets = bucket_counts.select(
        "length", "salt", (running_total - col("count")).alias("start")
    )
    rank_in_bucket = row_number().over(
        Window.partitionBy("length", "salt").orderBy("row.doc_id", "row.piece")
    )
    return pieces.join(bucket_offsets, ["length", "salt"]).withColumn(
        "rank", col("start") + rank_in_bucket - 1
    )
