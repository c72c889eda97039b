"""Tokenization and decoding of text that may contain arbitrary bytes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WORD = r"[\p{L}\p{N}_]{2,}"
_BASE64 = r"^[A-Za-z0-9+/]*+={0,2}\z"

# Matches well-formed multi-byte UTF-8 sequences (RFC 3629) in text decoded as one character per byte.
_UTF8_SEQUENCE = (
    r"[\xC2-\xDF][\x80-\xBF]"
    r"|(?:\xE0[\xA0-\xBF]|[\xE1-\xEC\xEE\xEF][\x80-\xBF]|\xED[\x80-\x9F])[\x80-\xBF]"
    r"|(?:\xF0[\x90-\xBF]|[\xF1-\xF3][\x80-\xBF]|\xF4[\x80-\x8F])[\x80-\xBF]{2}"
)


def path_segments(paths: Column | str) -> Column:
    """Split an array of paths into lowercase, non-empty segments, in order. Paths never contain whitespace."""
    return F.array_remove(F.split(F.lower(F.array_join(paths, "/")), "/"), "")


def words(text: Column | str) -> Column:
    """Extract lowercase tokens of two or more letters, digits or underscores."""
    return F.regexp_extract_all(F.lower(text), F.lit(_WORD), 0)


def first_non_empty(*values: Column) -> Column:
    """Return the first value that is neither null nor empty."""
    return F.coalesce(*[F.when(value != "", value) for value in values])


def drop_invalid_utf8(data: Column) -> Column:
    """Decode as UTF-8, dropping invalid bytes. Any U+FFFD already in the input is preserved."""
    text = data.cast("string")
    latin1_text = F.decode(data.cast("binary"), "ISO-8859-1")
    cleaned = F.regexp_replace(latin1_text, rf"({_UTF8_SEQUENCE})|[\x80-\xFF]", "$1")
    return F.when(F.is_valid_utf8(text), text).otherwise(
        F.encode(cleaned, "ISO-8859-1").cast("string")
    )


def try_decode_base64(text: Column) -> Column:
    """Decode padded base64 to text, or return null for any other input."""
    is_valid = (F.octet_length(text) % 4 == 0) & text.rlike(_BASE64)
    return F.when(is_valid, drop_invalid_utf8(F.try_to_binary(text, F.lit("base64"))))


def form_decode(text: Column) -> Column:
    """Decode URL-encoded form data. Unescaped percent signs are preserved, and invalid bytes become U+FFFD."""
    return F.try_url_decode(F.regexp_replace(text, "%(?![0-9A-Fa-f]{2})", "%25"))
