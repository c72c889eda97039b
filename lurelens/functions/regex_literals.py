"""Extract the literals that a regex needs in order to match, so that a join can prefilter candidate patterns.

This is the prefilter used in code search (Cox, "Regular expression matching with a trigram index", 2012). Only syntax
shared by all common engines is supported. Any other syntax yields the empty string, which filters out nothing.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

_TOKEN = re.compile(
    r"""(?P<open> \( (?: \?: | (?!\?) ) ) | (?P<bar> \| ) |
    (?: (?P<close> \) )
      | (?P<varying> [.^$] | [^\0-\x7f] | \\[AbBdDsSwWzZfnrt] | \[ \^?+ (?: [^][\\] | \\[^QcN] )+ \] )
      | (?P<letter> \\[^0-9A-Za-z\x80-\U0010ffff] | [^][(){}*+?\\] )
    ) (?: (?P<repeat> [*+?] | \{[0-9]+ (?:,[0-9]*)? \} ) [?+]? )?
    | (?P<unknown> . )""",
    re.VERBOSE | re.DOTALL,
)
_OPTIONAL_QUANTIFIER = re.compile(r"[*?]|\{0+[,}]")
_MAX_DEPTH = 100

# Maps non-ASCII letters to the ASCII letters that they match case-insensitively.
_ASCII_CASE_FOLDS = {"\N{KELVIN SIGN}": "k", "ſ": "s", "İ": "i", "ı": "i"}


def _parse_alternatives(tokens: Iterator[re.Match]) -> tuple[set[str], re.Match | None]:
    """Return a group's literals, at least one of which occurs in every match, and the group's closing token."""
    required = set()
    candidates = []
    current_literal = ""
    while True:
        token = next(tokens, None)
        if token is None or token["bar"] or token["close"]:
            required |= max(
                [{current_literal}, *candidates],
                key=lambda texts: (min(map(len, texts)), -len(texts)),
            )
            if token is None or token["close"]:
                return required, token
            candidates, current_literal = [], ""
            continue
        group_literals, token = (
            _parse_alternatives(tokens) if token["open"] else ({""}, token)
        )
        if token is None:
            return {""}, None
        if not _OPTIONAL_QUANTIFIER.match(token["repeat"] or ""):
            current_literal += (token["letter"] or "")[-1:].lower()
            candidates.append(group_literals)
        if token["repeat"] or not token["letter"]:
            candidates = [*candidates, {current_literal}]
            current_literal = ""


def required_literals(pattern: str) -> list[str]:
    """Return literals, at least one of which occurs in the ``folded`` text of any case-insensitive match."""
    tokens = list(_TOKEN.finditer(pattern))
    if (
        any(token["unknown"] for token in tokens)
        or sum(bool(token["open"]) for token in tokens) > _MAX_DEPTH
    ):
        return [""]
    literals, _ = _parse_alternatives(iter(tokens))
    return [""] if "" in literals else sorted(literals)


def extract_required_literals(pattern: Column | str) -> Column:
    """Apply ``required_literals`` to a column of patterns."""

    @F.arrow_udf("array<string>")
    def extract_literals(patterns: pa.Array) -> pa.Array:
        return pa.array(
            map(required_literals, patterns.to_pylist()), pa.list_(pa.string())
        )

    return extract_literals.asNondeterministic()(pattern)


def folded(text: Column | str) -> Column:
    """Case-fold to lowercase ASCII every letter that matches an ASCII letter case-insensitively."""
    upper = string.ascii_uppercase + "".join(_ASCII_CASE_FOLDS)
    lower = string.ascii_lowercase + "".join(_ASCII_CASE_FOLDS.values())
    return F.translate(text, upper, lower)
