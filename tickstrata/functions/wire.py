"""Parse and serialize the JSON wire format: ``{"channel": ..., "type": ..., "data": [trade, ...]}``."""

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode_outer,
    expr,
    from_json,
    lit,
    schema_of_variant,
    to_json,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import ArrayType, BooleanType, DataType, StructType

from tickstrata.functions.naming import alias_columns
from tickstrata.functions.time import format_iso_timestamp
from tickstrata.schemas import ENVELOPE, TEXT, WIRE_TRADE, struct, merge_schemas

# The cheapest entry schema for readers that only count entries: a string field accepts any JSON value.
MINIMAL_ENTRY_SCHEMA = struct(side=TEXT)

IS_TRADE_EVENT = "message.channel = 'trade' AND message.type IN ('update', 'snapshot')"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_fault",
}
# The last field of the wrapper around a message. Its name is random, so no message can close the wrapper early.
_END_SENTINEL = f"end_{secrets.token_hex(4)}"


def with_parsed_message(
    rows: DataFrame,
    column: str,
    entry: DataType | None = WIRE_TRADE,
    extra_fields: StructType | None = None,
) -> DataFrame:
    """Parse a string or binary column into ``message``, which is null unless the input is one complete JSON object.

    A missing or mistyped field becomes null without affecting other fields. ``entry`` is the element type of
    the ``data`` array, or None to skip it. ``extra_fields`` are additional top-level fields.

    Valid input is parsed once. Spark does not distinguish syntax errors from type mismatches, so corrupt records
    are parsed again with a string-only schema, which accepts any value and fails only on malformed JSON.
    """
    text = col(column).cast("string")
    extra_fields = extra_fields or struct()
    data_schema = struct() if entry is None else struct(data=ArrayType(entry))
    is_valid = _is_single_object("_typed")
    parsed = recovered = expr("get(_typed.items, 0)")
    if entry is not None:
        has_data_array = expr(
            f"_typed.{_END_SENTINEL} AND get(_typed.items, 0).data IS NOT NULL"
        )
        recovered = when(has_data_array, parsed).otherwise(
            _parse_entry_by_entry(text, entry, extra_fields)
        )
    message = when(is_valid, parsed).when(_is_single_object("_untyped"), recovered)
    return (
        rows.withColumn(
            "_typed",
            _parse_wrapped_json(
                text, merge_schemas(ENVELOPE, data_schema, extra_fields)
            ),
        )
        .withColumn(
            "_untyped",
            when(is_valid, None).otherwise(_parse_wrapped_json(text, ENVELOPE)),
        )
        # The generator blocks predicate pushdown, which would otherwise repeat the parse for each filter.
        .withColumn("message", explode_outer(array(message)))
        .drop("_typed", "_untyped")
    )


def _parse_wrapped_json(text: Column, schema: StructType) -> Column:
    """Parse JSON inside a wrapper object, because ``from_json`` alone ignores content after the first value."""
    wrapper_schema = struct(items=ArrayType(schema), _fault=TEXT).add(
        _END_SENTINEL, BooleanType()
    )
    return from_json(
        concat(lit('{"items":['), text, lit(f'],"{_END_SENTINEL}":true}}')),
        wrapper_schema,
        _STRICT_JSON_OPTIONS,
    )


def _is_single_object(wrapper_col: str) -> Column:
    is_complete = f"{wrapper_col}._fault IS NULL AND {wrapper_col}.{_END_SENTINEL}"
    return expr(
        f"{is_complete} AND size({wrapper_col}.items) = 1 AND get({wrapper_col}.items, 0) IS NOT NULL"
    )


def _parse_entry_by_entry(
    text: Column, entry: DataType, extra_fields: StructType
) -> Column:
    """Parse ``data`` entries individually, because Spark drops the whole array if it contains a non-object."""

    def parse_entry(entry_json: Column, variant: Column) -> Column:
        return when(
            schema_of_variant(variant).startswith("OBJECT"),
            from_json(entry_json, entry, _STRICT_JSON_OPTIONS),
        )

    def parse_entries(message: Column) -> Column:
        variants = from_json(text, "data array<variant>", _STRICT_JSON_OPTIONS)["data"]
        return message.withField(
            "data", zip_with(message["data"], variants, parse_entry)
        )

    raw_message = from_json(
        text,
        merge_schemas(ENVELOPE, struct(data=ArrayType(TEXT)), extra_fields),
        _STRICT_JSON_OPTIONS,
    )
    return transform(array(raw_message), parse_entries)[0]


def serialize_trade_message() -> Column:
    """Serialize a typed trade row as a JSON update message containing that single trade."""
    fields = [name for name in WIRE_TRADE.names if name != "timestamp"]
    entry = F.struct(*fields, format_iso_timestamp("event_ts").alias("timestamp"))
    return to_json(
        F.struct(
            *alias_columns(channel=lit("trade"), type=lit("update"), data=array(entry))
        )
    )
