"""Credential detection and masking, using regex patterns and assignment tracking."""

import re

from pyspark.sql import DataFrame

from grainline.llm.documents import add_computed_columns
from grainline.llm.kernels.assignments import find_sensitive_literals

# Maps each kind to its regex and the minimum length of its last capture group. Shorter matches are skipped.
SECRET_PATTERNS = {
    "assign": (
        re.compile(
            r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""
        ),
        12,
    ),
    "access": (re.compile(r"(AKIA[A-Z0-9]+)"), 18),
    "hex": (re.compile(r"([0-9a-f]{16,})"), 16),
}
LITERAL_KIND = "literal"
SECRETS_SCHEMA = "secrets array<struct<kind: string, start: long, end: long, target: string, score: double>>"


def scan_text(
    text: str, min_score: float
) -> list[tuple[str, int, int, str | None, float]]:
    secrets = [
        (kind, *match.span(), None, 1.0)
        for kind, (pattern, min_length) in SECRET_PATTERNS.items()
        if kind != "assign" or "=" in text or ":" in text
        for match in pattern.finditer(text)
        if len(match[pattern.groups]) >= min_length
    ]
    secrets += [
        (LITERAL_KIND, *literal) for literal in find_sensitive_literals(text, min_score)
    ]
    return sorted(secrets, key=lambda secret: secret[1])


def find_secrets(docs: DataFrame, *, min_score: float = 0.5) -> DataFrame:
    """Add a ``secrets`` column of end-exclusive code point spans, ordered by start and then by kind.

    The kinds ``assign``, ``access`` and ``hex`` are full regex matches. The kind ``literal`` is a literal assigned
    to a sensitive ``target`` name, directly or through constants. Its ``score``, which must be at least
    ``min_score``, is the weight of the name times the strength of the whole value. Spans may overlap.
    Null and empty texts have no secrets. Does not shuffle.
    """

    def scan_chunk(chunk):
        return [
            [scan_text(text or "", min_score) for text in chunk["text"].to_pylist()]
        ]

    return add_computed_columns(docs, SECRETS_SCHEMA, scan_chunk)


def mask_secrets(
    docs: DataFrame, *, mask: str = "[SECRET]", min_score: float = 0.5
) -> DataFrame:
    """Replace each run of overlapping secrets with ``mask``. ``text`` becomes the last column; nulls stay null."""

    def mask_text(text):
        parts, cursor = [], 0
        for _, start, end, *_ in scan_text(text, min_score):
            if start >= cursor:
                parts += [text[cursor:start], mask]
            cursor = max(cursor, end)
        return "".join(parts) + text[cursor:]

    return add_computed_columns(
        docs,
        "text string",
        lambda chunk: [
            [text and mask_text(text) for text in chunk["text"].to_pylist()]
        ],
    )
