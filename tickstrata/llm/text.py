"""Spark expressions for word tokenization. Words are delimited by ASCII whitespace."""

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_except,
    array_remove,
    coalesce,
    contains,
    expr,
    inline_outer,
    lit,
    regexp_replace,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

_WORD_CHARACTER = r"[^\x20\x09-\x0D]"


def words(text: Column) -> Column:
    """Return the words in order, or an empty array for null text."""
    return array_remove(_split_on_whitespace(text), "")


def word_hashes(text: Column) -> Column:
    """Return the 64-bit hash of each word, in order."""
    return transform(words(text), lambda word: xxhash64(word))


def word_set(text: Column) -> Column:
    """Return the distinct ``word_hashes`` of the text."""
    return distinct_hashes(_split_on_whitespace(text))


def distinct_hashes(strings: Column) -> Column:
    """Return distinct hashes of non-empty strings. Filtering runs last because a transform's input is interpreted."""
    return array_except(
        transform(strings, lambda word: xxhash64(word)), array(xxhash64(lit("")))
    )


def split_normalized_lines(utf8: Column) -> Column:
    """Split UTF-8 text into lines, normalizing other whitespace to spaces. Scans bytes, as strings are slower."""
    text = utf8.cast("string")
    needs_regex = reduce(or_, (contains(utf8, lit(c.encode())) for c in "\r\t\v\f"))
    return split(
        when(needs_regex, regexp_replace(text, r"[\x09\x0B-\x0D]", " ")).otherwise(
            text
        ),
        "\n",
    )


def has_word(text: Column) -> Column:
    return text.rlike(_WORD_CHARACTER)


def document_key() -> Column:
    """Build a ``document`` struct of ``doc_id, text_hash`` to identify and sort rows despite null or duplicate ids."""
    return expr("struct(bigint(doc_id) AS doc_id, xxhash64(text) AS text_hash)").alias(
        "document"
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row instead of on every use inside a lambda."""
    return transform(array(value), body)[0]


def evaluate_once(*columns: Column) -> Column:
    """Evaluate the named columns once per row, preventing Spark from inlining them at every use."""
    return inline_outer(array(struct(*columns)))


def _split_on_whitespace(text: Column) -> Column:
    """Split text into words, leaving empty strings for leading, trailing or consecutive whitespace.

    The regex engine is several times slower than a single-character split, so it runs only on texts that need it.
    """
    needs_regex = reduce(or_, (text.contains(character) for character in "\n\r\t\v\f"))
    cleaned = when(needs_regex, regexp_replace(text, r"[\x09-\x0D]", " ")).otherwise(
        coalesce(text, lit(""))
    )
    return split(cleaned, " ")
