"""Recover quoted numbers dropped by strict parsing, using the raw messages retained in Bronze."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, transform, when

from tickstrata.functions.wire import with_parsed_message
from tickstrata.layers import silver
from tickstrata.operators.keyed import null_safe_join
from tickstrata.schemas import DOUBLE, LONG, TEXT, TRADE, WIRE_TRADE, struct
from tickstrata.sources.scratch import materialize
from tickstrata.tables.table import Table

# Patterns for JSON integer and number literals.
_INTEGER_PATTERN = r"-?(0|[1-9]\d*)"
_NUMBER_PATTERNS = {
    LONG: rf"\A{_INTEGER_PATTERN}\z",
    DOUBLE: rf"\A{_INTEGER_PATTERN}(\.\d+)?([eE][+-]?\d+)?\z",
}


def reparse_trades(bronze: DataFrame) -> DataFrame:
    """Reparse the raw messages, accepting quoted numbers, and flatten them with ``silver.flatten``."""

    def cast_numeric_fields(entry: Column) -> Column:
        for field in (
            field for field in WIRE_TRADE if field.dataType in _NUMBER_PATTERNS
        ):
            numeric_text = when(
                entry[field.name].rlike(_NUMBER_PATTERNS[field.dataType]),
                entry[field.name],
            )
            entry = entry.withField(field.name, numeric_text.try_cast(field.dataType))
        return entry

    untyped_df = with_parsed_message(
        bronze, "json_str", struct(**dict.fromkeys(WIRE_TRADE.names, TEXT))
    )
    return silver.flatten(
        untyped_df.withColumn("data", transform("message.data", cast_numeric_fields))
    )


def repair(
    table: Table, bronze: DataFrame, precedence: Sequence[str] = silver.BY_INGESTION
) -> DataFrame:
    """Deduplicate the output of ``reparse_trades`` and upsert new or changed trades into Silver in one commit.

    Returns those trades with their ``action``: inserted or updated. The repair is idempotent and deletes nothing.
    """
    keys = table.head().layout.keys
    value_struct = F.struct(*silver.BY_INGESTION)
    deduped_df = materialize(silver.winners(reparse_trades(bronze), keys, precedence))
    stored_df = (
        table.snapshot().lookup(deduped_df) if table.exists() else deduped_df.limit(0)
    )
    joined_df = null_safe_join(
        deduped_df, stored_df.select(*keys, value_struct.alias("stored")), keys, "left"
    )
    changed_df = joined_df.filter(~value_struct.eqNullSafe(col("stored")))
    repairs_df = materialize(
        changed_df.selectExpr(
            *TRADE.names, "if(stored IS NULL, 'inserted', 'updated') AS action"
        )
    )
    table.upsert(silver.with_derived_columns(repairs_df.drop("action")))
    return repairs_df
