"""Strict JSON parsing and field access using Spark's variant type.

Variants preserve distinctions that ``from_json`` loses: keys that differ only by case, a missing key versus
a null value, and the number 1 versus the string "1".
"""

import re
import warnings
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapewatch.functions.arrays import bind_once
from tapewatch.session import ALLOW_DUPLICATE_KEYS_CONF

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_NUMBER_ITEM = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?(?=\s*+[,\]])"
_STRING = r'"(?:[^"\\]++|\\.)*+"'
# Matches from the end of the previous match through the next numeric array element, skipping string literals.
_NEXT_NUMBER_ITEM = rf'\G((?:[^"\[,]++|{_STRING}|[\[,](?!\s*+{_NUMBER_ITEM}))*+[\[,]\s*+)({_NUMBER_ITEM})'
_NEXT_BRACE = re.compile(rf'(?:[^"{{}}]++|{_STRING})*+([{{}}]|\Z)')


def allow_duplicate_json_keys(df: DataFrame) -> DataFrame:
    """Allow duplicate keys in JSON parsed from ``df``, keeping the last value as most parsers do.

    Spark only exposes this as a session config, which must remain set until the plan executes. ``build_session``
    sets it. An existing value is left unchanged; otherwise the config is enabled with a warning.
    """
    if df.sparkSession.conf.get(ALLOW_DUPLICATE_KEYS_CONF, None) is None:
        warnings.warn(
            f"turning on {ALLOW_DUPLICATE_KEYS_CONF} in this session; set it yourself to decide",
            stacklevel=2,
        )
        df.sparkSession.conf.set(ALLOW_DUPLICATE_KEYS_CONF, "true")
    return df


def quote_array_numbers(text: Column) -> Column:
    """Quote numeric array elements so that parsing does not reformat them (1.50 to 1.5, 1e2 to 100.0)."""
    return F.when(
        text.rlike(r"[\[,]\s*+-?\d"),
        F.regexp_replace(text, _NEXT_NUMBER_ITEM, '$1"$2"'),
    ).otherwise(text)


def parse_wrapped_json(text: Column) -> Column:
    """Run the first step of a strict parse. Evaluate the result once and pass it to ``unwrap_json``.

    Spark's parser ignores trailing content after the first value. To detect it, the text is wrapped
    in an array with its checksum, which must be parsed as the second of exactly two elements.
    """
    checksum = F.xxhash64(text).cast("string")
    return F.try_parse_json(
        F.concat(
            F.lit("["), quote_array_numbers(text), F.lit(","), checksum, F.lit("]")
        )
    )


def unwrap_json(wrapped: Column, text: Column) -> Column:
    """Return the parsed variant, or null unless ``text`` is exactly one JSON value."""
    checksum_matches = F.try_variant_get(wrapped, "$[1]", "bigint") == F.xxhash64(text)
    is_single_value = F.try_variant_get(wrapped, "$[2]", "variant").isNull()
    return F.when(
        checksum_matches & is_single_value,
        F.try_variant_get(wrapped, "$[0]", "variant"),
    )


def is_json(text: Column) -> Column:
    return bind_once(
        parse_wrapped_json(text), lambda wrapped: unwrap_json(wrapped, text)
    ).isNotNull()


def parse_json_array(text: Column) -> Column:
    """Parse ``text`` into an array of variants. Return null unless it is exactly one JSON array.

    Uses a checksum like ``parse_wrapped_json``, but avoids building a single variant, which has a size limit.
    """
    checksum = F.xxhash64(text)
    wrapped = F.concat(
        F.lit("["),
        quote_array_numbers(text),
        F.lit(",["),
        checksum.cast("string"),
        F.lit("]]"),
    )

    def unwrap_if_valid(parts: Column) -> Column:
        return F.when(
            (F.size(parts) == 2)
            & (F.get(F.get(parts, 1), 0).try_cast("long") == checksum),
            F.get(parts, 0),
        )

    return bind_once(
        F.from_json(wrapped, "array<array<variant>>", _STRICT_JSON_OPTIONS),
        unwrap_if_valid,
    )


def _iter_top_level_objects(text: str) -> Iterator[str]:
    depth = 0
    for match in _NEXT_BRACE.finditer(text):
        if match[1] == "{" and (depth := depth + 1) == 1:
            start = match.start(1)
        elif match[1] == "}" and (depth := depth - 1) == 0:
            yield text[start : match.end()]


def split_json_objects(array_text: Column) -> Column:
    """Split a valid JSON array of objects into raw strings. Spark's parsers would reformat numbers and escapes."""

    def cut(texts: pa.Array) -> pa.Array:
        return pa.array(
            [list(_iter_top_level_objects(text or "")) for text in texts.to_pylist()],
            pa.list_(pa.string()),
        )

    return F.arrow_udf(cut, "array<string>")(array_text)


def member(document: Column, key: str, as_type: str = "variant") -> Column:
    """Return the value of ``key``, or null if it is missing or cannot be cast to ``as_type``."""
    return F.try_variant_get(document, f"$.{key}", as_type)


def integer_member(document: Column, key: str, as_type: str = "bigint") -> Column:
    """Return the value of ``key`` if it is a JSON integer literal, otherwise null."""
    return F.when(
        F.schema_of_variant(member(document, key)) == "BIGINT",
        member(document, key, as_type),
    )


def get_number_field(document: Column, key: str) -> Column:
    """Return the value of ``key`` as a double if it is a JSON number, otherwise null."""
    is_string_or_boolean = F.schema_of_variant(member(document, key)).isin(
        "STRING", "BOOLEAN"
    )
    return F.when(~is_string_or_boolean, member(document, key, "double"))


def get_string_field(document: Column, key: str) -> Column:
    """Return the value of ``key`` if it is a JSON string, otherwise null."""
    return F.when(
        F.schema_of_variant(member(document, key)) == "STRING",
        member(document, key, "string"),
    )


def has_key(document: Column, key: str) -> Column:
    """Check whether the document is an object containing ``key``, even if its value is null."""
    return member(document, key).isNotNull()


def is_object(document: Column) -> Column:
    return F.try_variant_get(document, "$", "struct<>").isNotNull()
