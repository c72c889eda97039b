"""Fallback scanner for the rare JSON objects that exceed Spark's parser limits or whose numbers it would reformat."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

Fields = list[tuple[str, str | None]]

# Matches one RFC 8259 token after optional whitespace: a string, any other scalar, or punctuation.
_TOKEN = re.compile(
    r"""[ \t\r\n]*+(?:
        (?P<string>"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+")
        | (?P<scalar>-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?|true|false|null)
        | (?P<mark>[][{}:,]))""",
    re.VERBOSE,
)
_VALUE_START_TOKENS = ("string", "scalar", "{", "[")
_CLOSING_BRACKETS = {"{": "}", "[": "]"}


def _tokenize_object(text: str, whole: bool) -> Iterator[tuple[int, str]]:
    """Yield each token of the leading object with the nesting depth before it. Raise ``ValueError`` if invalid."""
    bracket_stack = []
    expected = ("{",)
    is_key = False
    position = 0
    while bracket_stack or not position:
        match = _TOKEN.match(text, position)
        token_type = match and (match["mark"] or match.lastgroup)
        if token_type not in expected:
            raise ValueError(f"invalid JSON at {position}")
        yield len(bracket_stack), match[match.lastgroup]
        position = match.end()
        if token_type in _CLOSING_BRACKETS or token_type == ",":
            bracket_stack += _CLOSING_BRACKETS.get(token_type, "")
            is_key = bracket_stack[-1] == "}"
            expected = (
                *(["string"] if is_key else _VALUE_START_TOKENS),
                *_CLOSING_BRACKETS.get(token_type, ""),
            )
        elif token_type == ":" or is_key and token_type == "string":
            expected = (":",) if is_key else _VALUE_START_TOKENS
            is_key = False
        else:
            if token_type == bracket_stack[-1]:
                bracket_stack.pop()
            expected = (",", *bracket_stack[-1:])
            is_key = False
    if whole and text[position:].strip(" \t\r\n"):
        raise ValueError("text after the JSON object")


def _decode_string(token: str) -> str:
    return json.loads(token).encode(errors="replace").decode()


def _field(key: str, _colon: str, *value: str) -> tuple[str, str | None]:
    if value[0] == "null":
        return _decode_string(key), None
    if value[0].startswith('"'):
        return _decode_string(key), _decode_string(value[0])
    tokens = (
        (
            json.dumps(_decode_string(token), ensure_ascii=False)
            if token[0] == '"'
            else token
        )
        for token in value
    )
    return _decode_string(key), "".join(tokens)


def object_fields(text: str, whole: bool = True) -> Fields | None:
    """Return the leading object's fields, or ``None`` if not strictly valid. ``whole`` rejects trailing content."""
    fields, tokens = [], []
    try:
        for depth, token in _tokenize_object(text, whole):
            if depth == 1 and token in (",", "}"):
                fields += [_field(*tokens)] if tokens else []
                tokens = []
            elif depth:
                tokens.append(token)
    except ValueError:
        return None
    return fields


def node_fields(text: str, value_key: str, mark: str) -> Fields | None:
    """Return ``object_fields`` plus an extra field for each key whose first item is an object.

    The extra field maps ``mark + key`` to that object's ``value_key`` value.
    """
    fields = object_fields(text)
    for key, value in dict(fields or ()).items():
        if value and (first_item := value.lstrip("[")).startswith("{"):
            fields.append(
                (
                    mark + key,
                    dict(object_fields(first_item, whole=False) or ()).get(value_key),
                )
            )
    return fields
