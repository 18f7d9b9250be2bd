"""Strict JSON validation and parsing for string columns.

Spark's JSON functions are lenient: they accept single quotes, ignore trailing content, and do not
distinguish ``7`` from ``"7"``. The expressions here accept exactly one RFC 8259 value, of any depth
and length, and preserve each member's raw text. Keys are case-sensitive, and the last occurrence
of a duplicate key takes precedence.

The fast path validates and parses the input into Variant values in one pass. Variant rejects
duplicate keys, very deep nesting and very long tokens, and loses number formatting. Only where
that matters does a fallback revalidate the input and split it into raw members.

Select ``object_members(text)`` as a column once, then apply the accessors to that column.
"""

import json
from collections.abc import Callable, Mapping
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "malformed",
    **dict.fromkeys(("maxNestingDepth", "maxNumLen", "maxStringLen"), str(2**31 - 1)),
}
# Spark's parser rejects longer keys, and the limit is not configurable.
_MAX_KEY_BYTES = 50_000

_JSON_WHITESPACE = " \t\r\n"
_STRING_PATTERN = r'"(?>[^"\\]*(?:\\.[^"\\]*)*+)"'
# Anchor each match to the end of the previous one so string contents are never mistaken for a key.
_NEXT_KEY_PATTERN = rf'\G((?:[^"]++|{_STRING_PATTERN}(?!\s*:))*+)({_STRING_PATTERN})'
_UP_TO_COMMA_PATTERN = rf'(?:[^",]++|{_STRING_PATTERN})++'


def is_json(text: Column) -> Column:
    """Check whether the text is exactly one JSON value of any type. Never returns null."""
    return F.coalesce(
        _has_sentinel(_parse_with_sentinel(text), text), _is_json_fallback(text)
    )


def object_keys(text: Column) -> Column:
    """Return the top-level keys in no particular order, or null if not a JSON object."""
    return F.coalesce(
        F.map_keys(_parse_variant_members(text)), _parse_members_fallback(text)["key"]
    )


def object_members(text: Column) -> Column:
    """Parse the top-level members for the accessors below; null if the text is not a JSON object.

    The result is a single-row generator, which prevents the optimizer from inlining the parse into
    every filter and projection that uses the column.
    """

    def build_members(variants: Column, raw_members: Column) -> Column:
        members = F.struct(
            variants.alias("variants"), raw_members.alias("cut"), text.alias("text")
        )
        return F.when(variants.isNotNull() | raw_members.isNotNull(), members)

    parsed = _evaluate_once(
        _parse_variant_members(text),
        lambda variants: build_members(variants, F.lit(None)),
    )
    fallback = _evaluate_once(
        _parse_members_fallback(text),
        lambda raw_members: build_members(F.lit(None), raw_members),
    )
    return F.explode(F.array(F.coalesce(parsed, fallback)))


@cache
def members_of(column: str) -> Column:
    """Return ``object_members`` for a named column, cached because the expression is large."""
    return object_members(F.col(column))


def member_keys(members: Column) -> Column:
    """Return all member keys in no particular order, including those with null values."""
    return F.coalesce(F.map_keys(members["variants"]), members["cut"]["key"])


def missing_keys(keys: Column, required_keys: Column) -> Column:
    """Return the required keys missing from ``keys``, or all of them if ``keys`` is null."""
    return F.array_except(required_keys, F.coalesce(keys, F.array()))


def string_member(members: Column, key: str) -> Column:
    """Return the member's unescaped value, or null if it is not a string."""
    value = members["variants"][key]
    parsed = F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))
    return F.coalesce(parsed, _get_last_member(members["cut"], key)["string"])


def double_member(members: Column, key: str) -> Column:
    """Return the member as a double, or null if it is not a number."""
    value = members["variants"][key]
    raw_value = _get_last_member(members["cut"], key)["spelling"]
    return F.coalesce(
        F.when(_is_number(value), value.cast("double")), raw_value.try_cast("double")
    )


def number_member(members: Column, key: str) -> Column:
    """Return the member's raw text, or null if it is not a number."""
    return F.regexp_substr(_spelling(members, key), F.lit(r"\A[-0-9].*"))


def nonzero_integer_member(members: Column, key: str) -> Column:
    """Return the member as a string if it is a nonzero integer with no fraction or exponent."""
    value = members["variants"][key]
    raw_value = _get_last_member(members["cut"], key)["spelling"]
    # Beyond 64 bits, Variant does not distinguish integers from fractional numbers.
    reparsed = F.from_json(members["text"], "map<string,string>")[key]
    parsed = F.when(F.schema_of_variant(value) == "BIGINT", value.cast("string"))
    digits = parsed.when(_is_number(value), reparsed).otherwise(raw_value)
    return F.regexp_substr(digits, F.lit(r"\A-?[1-9][0-9]*\z"))


def first_nonempty_member(members: Column, *keys: str) -> Column:
    """Return the first non-empty string value among the given keys."""
    return F.coalesce(
        *(F.nullif(string_member(members, key), F.lit("")) for key in keys)
    )


def member_text(members: Column, key: str) -> Column:
    """Return a string member's value, or compact JSON for other types; null for JSON null."""
    compact_json = F.regexp_replace(
        _spelling(members, key), rf"({_STRING_PATTERN})|\s+", "$1"
    )
    json_value = _evaluate_once(
        compact_json, lambda value: F.when(value != "null", value)
    )
    is_present = F.array_contains(member_keys(members), key)
    return F.coalesce(string_member(members, key), F.when(is_present, json_value))


def json_object(
    members: Mapping[str, Column], documents: Mapping[str, Column] | None = None
) -> Column:
    """Serialize one or more members to a compact JSON object, keeping null fields.

    ``documents`` holds additional members that are already serialized as JSON. Each is embedded
    as a nested value, or as null if it is malformed.
    """
    fields = F.struct(*(value.alias(key) for key, value in members.items()))
    result = F.to_json(fields, {"ignoreNullFields": "false"})
    for key, text in (documents or {}).items():
        value = F.when(is_json(text), text).otherwise("null")
        prefix = F.regexp_replace(result, r"\}\z", ",")
        result = F.concat(prefix, F.lit(f"{json.dumps(key)}:"), value, F.lit("}"))
    return result


def _parse_with_sentinel(text: Column) -> Column:
    """Parse ``[text, sentinel]``, keying the sentinel by the text's hash so it cannot be forged.

    Variant ignores trailing content. The sentinel is the second element only if the text is
    exactly one value.
    """
    wrapped = F.concat(
        F.lit("["), text, F.lit(',{"'), _sentinel_key(text), F.lit('":0}]')
    )
    return F.try_parse_json(wrapped).try_cast("array<map<string,variant>>")


def _has_sentinel(parsed: Column, text: Column) -> Column:
    return F.map_contains_key(F.get(parsed, 1), _sentinel_key(text))


def _sentinel_key(text: Column) -> Column:
    return F.xxhash64(text).cast("string")


def _parse_variant_members(text: Column) -> Column:
    """Parse members into a map; null unless the text is one object that Variant can represent."""
    return _evaluate_once(
        _parse_with_sentinel(text),
        lambda parsed: F.when(_has_sentinel(parsed, text), parsed[0]),
    )


def _is_number(value: Column) -> Column:
    return F.schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)")


def _is_json_fallback(text: Column) -> Column:
    """Validate JSON without materializing its value, which avoids Variant's limits.

    Only a single value is valid both as the contents of an array and as a member's value, so the
    text is parsed in both positions. A sentinel after each proves it escaped neither container.
    """
    keys_as_values = F.regexp_replace(text, _NEXT_KEY_PATTERN, '$1"":$2,""')
    value = F.when(F.octet_length(text) > _MAX_KEY_BYTES, keys_as_values).otherwise(
        text
    )
    sentinel = F.xxhash64(text)
    parts = (
        '{"a":[',
        value,
        '],"first":',
        sentinel,
        ',"b":{"c":',
        value,
        '},"second":',
        sentinel,
        "}",
    )
    document = F.concat(*(F.lit(part).cast("string") for part in parts))
    parsed = F.from_json(
        document, "first long, second long, malformed string", _STRICT_JSON_OPTIONS
    )
    return parsed.eqNullSafe(F.struct(sentinel, sentinel, F.lit(None).cast("string")))


def _parse_members_fallback(text: Column) -> Column:
    is_braced = F.trim(text, F.lit(_JSON_WHITESPACE)).like("{%}")
    return F.when(is_braced & _is_json_fallback(text), _split_members(text))


def _split_members(text: Column) -> Column:
    """Split a valid JSON object on its top-level commas into an array of member structs.

    Each has a ``key``, the raw value (``spelling``) and, for strings, the unescaped ``string``.
    The array is reversed so that a lookup finds the last occurrence of a duplicate key.
    """

    def parse_member(raw_member: Column) -> Column:
        key = _evaluate_once(
            F.regexp_extract(raw_member, _STRING_PATTERN, 0), _unquote
        ).alias("key")
        value = F.trim(
            F.regexp_extract(raw_member, rf"(?s){_STRING_PATTERN}\s*:(.*)", 1),
            F.lit(_JSON_WHITESPACE),
        )
        string = _evaluate_once(
            value,
            lambda raw_value: F.when(raw_value.startswith('"'), _unquote(raw_value)),
        )
        return F.struct(key, value.alias("spelling"), string.alias("string"))

    body = F.trim(
        _strip_delimiters(F.trim(text, F.lit(_JSON_WHITESPACE))),
        F.lit(_JSON_WHITESPACE),
    )
    pieces = F.regexp_extract_all(body, F.lit(_UP_TO_COMMA_PATTERN), 0)
    return F.reverse(F.transform(_evaluate_once(pieces, _rejoin_nested), parse_member))


def _rejoin_nested(pieces: Column) -> Column:
    """Rejoin pieces that were split on commas inside nested arrays or objects, in linear time.

    A comma is nested if, for some k, it lies between the k-th opening and k-th closing bracket.
    Each k only needs to emit those commas that come after the previous closing bracket.
    """

    def find_bracket_positions(brackets: str) -> Column:
        def repeat_position(piece: Column, index: Column) -> Column:
            bracket_chars = F.regexp_replace(
                piece, rf'{_STRING_PATTERN}|[^"{brackets}]+', ""
            )
            return F.array_repeat(index + 1, F.length(bracket_chars))

        return F.flatten(F.transform(pieces, repeat_position))

    def find_nested_commas(positions: Column) -> Column:
        def find_enclosed_commas(close: Column, k: Column) -> Column:
            start = F.greatest(positions[0][k], F.get(positions[1], k - 1))
            return F.slice(F.sequence(start, close), 1, close - start)

        return F.flatten(F.transform(positions[1], find_enclosed_commas))

    def join_pieces(boundaries: Column) -> Column:
        return F.transform(
            F.slice(boundaries, 2, F.size(boundaries)),
            lambda end, n: F.array_join(
                F.transform(F.sequence(boundaries[n], end - 1), get_piece), ","
            ),
        )

    def get_piece(index: Column) -> Column:
        return pieces[index]

    nested_commas = _evaluate_once(
        F.array(find_bracket_positions(r"\[{"), find_bracket_positions(r"\]}")),
        find_nested_commas,
    )
    return _evaluate_once(
        F.array_except(F.sequence(F.lit(0), F.size(pieces)), nested_commas), join_pieces
    )


def _get_last_member(raw_members: Column, key: str) -> Column:
    return F.get(raw_members, F.array_position(raw_members["key"], key).cast("int") - 1)


def _spelling(members: Column, key: str) -> Column:
    """Return the raw JSON text of the member's value, or null if the key is missing."""
    raw_members = F.when(
        members.isNotNull(), F.coalesce(members["cut"], _split_members(members["text"]))
    )
    return _evaluate_once(
        raw_members, lambda entries: _get_last_member(entries, key)["spelling"]
    )


def _unquote(string: Column) -> Column:
    unescaped = F.from_json(
        F.concat(F.lit("["), string, F.lit("]")), "array<string>", _STRICT_JSON_OPTIONS
    )[0]
    return F.when(string.contains("\\"), unescaped).otherwise(_strip_delimiters(string))


def _strip_delimiters(text: Column) -> Column:
    return F.substr(text, F.lit(2), F.length(text) - 2)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once however often it is referenced."""
    return F.transform(F.array(value), func)[0]
