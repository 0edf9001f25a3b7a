"""Lexer that finds literals assigned to sensitive names in source code and configuration files.

Supports ``name = value`` with ``=``, ``:``, ``:=`` or ``=>``, quoted and subscripted names, type annotations,
and ``<name>value</name>``. A value is a quoted string, a bare word, a previously assigned name, or a
concatenation of those.
"""

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

# Confidence that a name holds a secret, matched against its snake_case form. The first matching pattern applies.
NAME_WEIGHTS = (
    (r"(^|_)(public|example|sample|dummy|max|min|num)(_|$)", 0.0),
    (
        r"_(path|file|dir|url|uri|name|type|length|size|count|label|prompt|hint|field|header|env|ttl|expiry)$",
        0.0,
    ),
    (r"(password|passwd|passphrase|secret|credentials?)(_|$)", 1.0),
    (r"(api|access|private|signing|encryption|master|license|account)_?key(_|$)", 1.0),
    (r"(^|_)(pwd|pass|token|bearer|auth|authorization)(_|$)", 0.9),
    (r"(^|_)(key|salt|signature|cookie|session)$", 0.55),
)
# Placeholder values that are not real secrets.
PLACEHOLDER = re.compile(
    r"(?i)none|null|nil|true|false|undefined|redacted|todo|change_?me|password|x+|\*+|<.*>|\{\{.*\}\}|%\w+%"
    r"|(your|example|dummy)[\w -]*"
)
# Entropy at which a value's strength saturates, so that it scores the full weight of its name.
HIGH_ENTROPY_BITS = 32

ASSIGNMENT_TARGET = re.compile(
    r"""
      <(?P<tag>[A-Za-z_][\w.-]*+)>(?P<content>[^<>\n]++)</(?P=tag)>
    | (?<![\w.-]) -{0,2} (?P<name>[A-Za-z_][\w.-]*+) ["']? \]? [ \t]*+
      (?: : [ \t]*+ &? (?P<annotation>[A-Za-z][\w.\[\]<>]*+) [ \t]++ (?==) )?
      (?: := | => | =(?!=) | :(?![:/]) ) [ \t]*+
    """,
    re.VERBOSE,
)
OPERAND = re.compile(
    r"""
      (?P<prefix>[bfru@]{0,2}) (?P<quote>"{3}|'{3}|`) (?P<block>(?s:.*?)) (?P=quote)
    | (?P<line_prefix>[bfru@]{0,2}) (?P<mark>["']) (?P<line>(?:\\.|(?!(?P=mark))[^\\\n])*+) (?P=mark)
    | (?P<bare>(?:\$\{[\w.]++\}|[^\s"'`,;&?(){}\[\]<>])++) (?P<call>[(\[])?
    """,
    re.VERBOSE,
)
CONCATENATION = re.compile(
    r"""[ \t]*+(?:\+|\|\|)\s*+|[ \t]++\.{1,2}[ \t]++|[ \t]++(?=["'])"""
)
INTERPOLATION = re.compile(r"\$\{([\w.]+)\}|(?<!\w)\$([A-Za-z_]\w*)")
FORMAT_FIELD = re.compile(r"\{([\w.]+)\}")
IDENTIFIER = re.compile(r"[A-Za-z_.]+")
WORD_BREAK = re.compile(r"(?<=[a-z])(?=[A-Z])|[^A-Za-z]+")


@dataclass
class Value:
    """An assigned value, tracked as the spans of its own literals and the earlier values it references."""

    spans: list[tuple[int, int]] = field(default_factory=list)
    parts: list["Value"] = field(default_factory=list)
    length: float = 0.0
    alphabet: set[str] = field(default_factory=set)
    reported: bool = False

    def add_literal(self, text: str, start: int, end: int) -> None:
        if start < end and not PLACEHOLDER.fullmatch(text, start, end):
            self.spans.append((start, end))
            self.length += end - start
            self.alphabet.update(text[start:end])

    def add_part(self, part: "Value | None") -> None:
        if part:
            self.parts.append(part)
            self.length += part.length
            self.alphabet |= part.alphabet

    def strength(self) -> float:
        """Return an entropy score from 0 to 1, discounted for likely messages (spaces but no digits)."""
        if len(self.alphabet) < 2:
            return 0.0
        is_message = " " in self.alphabet and not any(map(str.isdigit, self.alphabet))
        return min(
            1.0, self.length * math.log2(len(self.alphabet)) / HIGH_ENTROPY_BITS
        ) * (0.4 if is_message else 1.0)


def name_weight(name: str) -> float:
    normalized = WORD_BREAK.sub("_", name).strip("_").lower()
    return next(
        (weight for pattern, weight in NAME_WEIGHTS if re.search(pattern, normalized)),
        0.0,
    )


def _add_operand(
    value: Value, operand: re.Match, constants: dict[str, Value]
) -> tuple[int, int]:
    """Add an operand's literals and referenced constants to ``value``, and return its span excluding quotes."""
    text, bare = operand.string, operand["bare"]
    start, end = span = max(operand.span(group) for group in ("block", "line", "bare"))
    if operand["call"]:
        return span
    if bare and (bare in constants or IDENTIFIER.fullmatch(bare)):
        value.add_part(constants.get(bare))
        return span
    is_fstring = "f" in (operand["prefix"] or operand["line_prefix"] or "")
    for reference in (FORMAT_FIELD if is_fstring else INTERPOLATION).finditer(
        text, start, end
    ):
        value.add_literal(text, start, reference.start())
        value.add_part(constants.get(reference[reference.lastindex]))
        start = reference.end()
    value.add_literal(text, start, end)
    return span


def _is_chained_assignment(text: str, start: int, end: int, name: str) -> bool:
    """Check whether a value is itself an assignment, as in ``note: a = 1``, rather than a token like ``QUJD==``."""
    next_target = ASSIGNMENT_TARGET.match(text, start, end)
    if not next_target or not next_target["name"]:
        return False
    is_spaced = (
        next_target[0].endswith((" ", "\t")) and next_target[0].rstrip()[-2] in " \t"
    )
    return is_spaced or name_weight(next_target["name"]) > name_weight(name)


def iter_assignments(
    text: str, start: int, end: int, constants: dict[str, Value]
) -> Iterator[tuple[str, Value]]:
    """Yield ``(name, value)`` pairs in ``text[start:end]``, recursing into strings and propagating constants."""
    while target := ASSIGNMENT_TARGET.search(text, start, end):
        name = target["tag"] or target["name"]
        value = Value()
        start = target.end()
        if target["tag"]:
            value.add_literal(text, *target.span("content"))
        while target["name"] and not _is_chained_assignment(text, start, end, name):
            if not (operand := OPERAND.match(text, start, end)):
                break
            inner_span = _add_operand(value, operand, constants)
            if not operand["bare"]:
                yield from iter_assignments(text, *inner_span, constants)
            start = operand.end()
            if not (concat_operator := CONCATENATION.match(text, start, end)):
                break
            start = concat_operator.end()
        constants[name] = value
        yield max(name, target["annotation"] or name, key=name_weight), value


def find_sensitive_literals(
    text: str, min_score: float
) -> list[tuple[int, int, str, float]]:
    """Return ``(start, end, target name, score)`` for each literal in a value that scores at least ``min_score``."""
    if not any(delimiter in text for delimiter in ("=", ":", "</")):
        return []
    findings = {}
    for name, value in iter_assignments(text, 0, len(text), {}):
        score = name_weight(name) * value.strength()
        stack = [value] if score >= min_score else []
        while stack:
            if not (part := stack.pop()).reported:
                part.reported = True
                stack += part.parts
                findings |= {
                    span: (*span, name, score)
                    for span in part.spans
                    if span not in findings
                }
    return sorted(findings.values())
