"""Strict parsing of schemaless JSON of any size, using Spark's built-in parser wherever it is lossless."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from lurelens.functions.json_scanner import Fields, node_fields, object_fields

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_STRING_BODY = r'(?:[^"\\]++|\\.)*+'

# Spark does not distinguish a string from the JSON text of another value, so strings are prefixed before parsing.
_STRING_PREFIX = "s"
_VALUE_KEY = f"{_STRING_PREFIX}@value"

# In a scanned node, this prefix plus a key maps to the ``@value`` of that key's first item, if it is an object.
_LITERAL_PREFIX = "@"

# Approximate limit of Spark's parser on number length, nesting and key length. A sender can pad a body to exceed it.
_PARSER_LIMIT = 1000

# Matches an unquoted number that Spark's parser would reformat: a fraction, an exponent or negative zero.
_REWRITTEN_NUMBER = (
    rf'(?s)^(?:[^"0-9-]++|"{_STRING_BODY}"|-(?!0)|[0-9]++(?![.eE]))*+[0-9-]'
)


def _parse_with_scanner(
    text: Column, scanner: Callable[[str], Fields | None]
) -> Column:
    """Run ``scanner`` in an Arrow UDF and return the fields as a map. Only non-null texts are sent to Python."""

    @F.arrow_udf("map<string,string>")
    def scan(texts: pa.Array) -> pa.Array:
        return pa.array(
            [value and scanner(value) for value in texts.to_pylist()],
            pa.map_(pa.utf8(), pa.utf8()),
        )

    return scan(text)


def _parse_single_value(
    text: Column,
    value_type: str,
    sentinel_template: str,
    get_digest: Callable[[Column], Column],
) -> Column:
    """Parse ``text`` if it is exactly one JSON value of the same type as ``sentinel_template``.

    Spark ignores trailing content after the first value. To detect it, the text is wrapped in an array, followed by
    a sentinel containing its digest. The sentinel is parsed as the second item only if there is no trailing content.
    """
    prefix, suffix = sentinel_template.split("%s")
    wrapped = F.concat(
        F.lit("["), text, F.lit(f",{prefix}"), F.md5(text), F.lit(f"{suffix}]")
    )
    candidate = F.when(text.rlike(rf"^[ \t\r\n]*\{prefix[0]}"), wrapped)
    parsed = F.array(
        F.from_json(candidate, f"array<{value_type}>", _STRICT_JSON_OPTIONS)
    )
    validated = F.filter(
        parsed,
        lambda items: (F.size(items) == 2)
        & (get_digest(F.get(items, 1)) == F.md5(text)),
    )
    return F.get(F.flatten(validated), 0)


def parse_json_object(
    text: Column, scanner: Callable[[str], Fields | None] = object_fields
) -> Column:
    """Return the top-level fields of a JSON object, including duplicate keys, or null if it is not strictly valid.

    Strings are decoded and other values are returned as compact JSON. Numbers keep their original formatting.
    """
    may_need_scan = text.rlike(r"^[ \t\r\n]*\{") & (
        (F.octet_length(text) > _PARSER_LIMIT) | text.rlike(_REWRITTEN_NUMBER)
    )
    parsed = _parse_single_value(
        text, "map<string,string>", '{"seal":"%s"}', lambda item: item["seal"]
    )
    needs_scan = may_need_scan & (parsed.isNull() | text.rlike(_REWRITTEN_NUMBER))
    return F.coalesce(_parse_with_scanner(F.when(needs_scan, text), scanner), parsed)


def parse_json_string(text: Column) -> Column:
    """Decode a JSON string, or return null if it is not strictly valid."""
    return _parse_single_value(text, "string", '"%s"', lambda item: item)


def parse_json_ld_node(text: Column) -> Column:
    """Parse a JSON-LD node for ``get_node_string`` and ``get_node_literal``; return null unless it is a valid object.

    The fallback scanner extracts literals in the same UDF call, because each Python step in a task needs a worker.
    """
    prefixed = F.regexp_replace(
        text, f'(?s)"({_STRING_BODY})"', f'"{_STRING_PREFIX}$1"'
    )
    return parse_json_object(
        prefixed, partial(node_fields, value_key=_VALUE_KEY, mark=_LITERAL_PREFIX)
    )


def _get_node_value(node: Column, key: str, mark: str = "") -> Column:
    matches = F.map_filter(node, lambda name, _: name == mark + _STRING_PREFIX + key)
    return F.try_element_at(F.map_values(matches), F.lit(-1))


def _strip_string_prefix(value: Column) -> Column:
    return F.coalesce(
        F.regexp_extract(value, f"(?s)^{_STRING_PREFIX}(.*)", 1), F.lit("")
    )


def get_node_string(node: Column, key: str) -> Column:
    """Return the node's last value for ``key`` if it is a string, otherwise an empty string."""
    return _strip_string_prefix(_get_node_value(node, key))


def get_node_literal(node: Column, key: str) -> Column:
    """Return a literal's text from a string, an object's ``@value``, or the first item of arbitrarily nested lists."""
    value = _get_node_value(node, key)
    first_item = F.regexp_replace(value, r"^\[+", "")
    array_json = F.concat(
        F.lit("["), F.regexp_extract(first_item, f'^"{_STRING_BODY}"', 0), F.lit("]")
    )
    parsed = F.from_json(first_item, f"`{_VALUE_KEY}` string")[_VALUE_KEY]
    scanned = _get_node_value(node, key, _LITERAL_PREFIX)
    return _strip_string_prefix(
        F.when(first_item.startswith("{"), F.coalesce(scanned, parsed))
        .when(
            first_item.startswith('"'),
            F.get(F.from_json(array_json, "array<string>"), 0),
        )
        .otherwise(value)
    )


def parse_string_list(text: Column) -> Column:
    """Parse a list of strings in JSON or Python literal syntax, such as ``['a', "it's", '\\x16']``."""

    def decode_unicode_escape(part: Column, index: Column) -> Column:
        character = F.decode(F.unhex(F.substring(part, 1, 8)), "UTF-32")
        return F.when(index == 0, part).otherwise(
            F.concat(character, F.substr(part, F.lit(9)))
        )

    escaped = F.replace(
        F.replace(text, F.lit(r"\\"), F.lit(r"\u005c")), F.lit(r"\x"), F.lit(r"\u00")
    )
    parts = F.split(escaped, r"\\U(?=00(?:0[1-9a-f]|10)[0-9a-f]{4})")
    return F.from_json(
        F.array_join(F.transform(parts, decode_unicode_escape), ""), "array<string>"
    )
