"""Detection and redaction of personal data (PII).

The span model uses layout and context, so it also detects data with no strict format: national phone numbers, mistyped
card numbers, IPv6 addresses, keys, passwords, and names that begin with a common given name or follow a title, a
greeting or a byline. Regex matches that pass validation are always reported, regardless of the model's predictions.
Documents are never shuffled, and empty input produces empty output.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

from lurelens.llm.batches import broadcast_model, apply_text_kernel
from lurelens.llm.span_crf import Span, SpanModel
from lurelens.llm.span_examples import generate_synthetic_examples

_SPANS_SQL = "array<struct<kind string, start bigint, end bigint, validated boolean>>"
_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "validated": pa.bool_(),
        }
    )
)


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _is_ipv4_address(text: str) -> bool:
    octets = [octet.lstrip("0") for octet in text.split(".")]
    return len(octets) == 4 and all(
        len(octet) < 3 or len(octet) == 3 and octet <= "255" for octet in octets
    )


def _is_card_number(text: str) -> bool:
    digits = _extract_digits(text)
    luhn_digits = "".join(
        str(int(digit) * (1 + position % 2))
        for position, digit in enumerate(reversed(digits[:19]))
    )
    return 13 <= len(digits) <= 19 and sum(map(int, luhn_digits)) % 10 == 0


# Regex and validator for each strict format. The first two patterns have optional suffixes so that a non-matching run
# is consumed once instead of being rescanned from each of its characters.
_STRICT_FORMS = {
    "email": (
        r"[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?",
        lambda text: "@" in text,
    ),
    "ip": (r"[0-9][0-9]*+(?:\.[0-9]++\.[0-9]++\.[0-9]++)?", _is_ipv4_address),
    "card": (r"[0-9](?:[ -]?[0-9])++", _is_card_number),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(_extract_digits(text)) <= 15,
    ),
}
STRICT_KINDS = tuple(_STRICT_FORMS)


def find_validated_spans(text: str) -> list[Span]:
    """Find the leftmost non-overlapping matches of each strict format, dropping those that fail validation."""
    has_digit = any(digit in text for digit in "0123456789")
    return [
        Span(kind, *match.span())
        for kind, (pattern, is_valid) in _STRICT_FORMS.items()
        if ("@" in text if kind == "email" else has_digit)
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def _merge_spans(
    text: str, predicted: Sequence[Span]
) -> list[tuple[str, int, int, bool]]:
    """Return the validated spans plus any predicted spans that they do not fully cover."""
    validated = find_validated_spans(text)
    covered = bytearray(len(text))
    for _, start, end in validated:
        covered[start:end] = b"\1" * (end - start)
    spans = [(*span, True) for span in validated]
    spans += [
        (*span, False) for span in predicted if 0 in covered[span.start : span.end]
    ]
    return sorted(
        spans, key=lambda span: ((*STRICT_KINDS, span[0]).index(span[0]), span)
    )


def _decode_texts(texts: pa.Array) -> list[str]:
    return [
        text.decode(errors="replace")
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]


def _redact_spans(text: str, spans: Sequence[tuple]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def default_model() -> SpanModel:
    """Train a span model on synthetic examples. This takes a few seconds."""
    return SpanModel.train(generate_synthetic_examples())


def find_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Return ``doc_id`` and the detected ``spans`` for each input row. Null and empty texts yield an empty array.

    A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, and is ``validated`` if it is a valid
    match of a strict format. Spans are sorted by kind, with ``STRICT_KINDS`` first, then by start. They may overlap.
    """
    model_broadcast = broadcast_model(docs.sparkSession, model)

    def detect_spans(batch: pa.Array) -> pa.Array:
        texts = _decode_texts(batch)
        return pa.array(
            list(map(_merge_spans, texts, model_broadcast.value.spans(texts))),
            _SPANS_TYPE,
        )

    return docs.select(
        "doc_id", apply_text_kernel(detect_spans, _SPANS_SQL).alias("spans")
    )


def redact_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Replace each personal data span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    All rows and columns are preserved. Overlapping spans share one placeholder. Null text becomes an empty string.
    """
    model_broadcast = broadcast_model(docs.sparkSession, model)

    def redact_batch(batch: pa.Array) -> pa.Array:
        texts = _decode_texts(batch)
        return pa.array(
            list(
                map(
                    _redact_spans,
                    texts,
                    map(_merge_spans, texts, model_broadcast.value.spans(texts)),
                )
            ),
            pa.string(),
        )

    return docs.withColumn("text", apply_text_kernel(redact_batch, "string"))
