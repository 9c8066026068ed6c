"""Detect credentials in text by their format and by the variable names they are assigned to.

Three regex patterns cover the simple cases. Assignment parsing and constant propagation then catch passwords that
are short, contain punctuation, pass through intermediate variables, or are built by concatenation.
Both operators are map-only.
"""

import math
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from lateline.llm.assignments import Constant, find_constant_assignments
from lateline.llm.tasks import Columns, with_computed_columns

# Maps each kind to its regex and the minimum length of the regex's last capture group.
PATTERNS = {
    "assign": (
        r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 18),
    "hex": (r"([0-9a-f]{16,})", 16),
}
KINDS = (*PATTERNS, "literal", "propagated")
DEFAULT_MIN_SCORE = 0.5

# Identifier keywords that strongly or weakly indicate a credential, and suffixes that indicate only its metadata.
_SENSITIVE_KEYWORDS = (
    "password|passwd|pwd|passphrase|secret|token|credentials?|authorization"
    "|(?:api|access|private|signing|encryption|auth)_?key"
)
_WEAK_KEYWORDS = "key|auth|pass|salt|dsn"
_METADATA_SUFFIXES = "name|id|path|file|dir|url|uri|endpoint|length|size|count|type|field|label|prompt|hint|header|pattern"
# Placeholder values used in place of a real credential.
_PLACEHOLDER = re.compile(
    r"(?i)<.*>|\[.*\]|%\(?\w+\)?[s%]|your[-_ ].*|change[-_ ]?me|example|placeholder|redacted|undefined|password"
)

_COMPILED_PATTERNS = {
    kind: (re.compile(pattern, re.ASCII), min_length)
    for kind, (pattern, min_length) in PATTERNS.items()
}
_NAME_WEIGHTS = (
    (re.compile(f"_(?:{_METADATA_SUFFIXES})_$"), 0.0),
    (re.compile(f"(?:{_SENSITIVE_KEYWORDS})_"), 1.0),
    (re.compile(f"_(?:{_WEAK_KEYWORDS})_"), 0.6),
)
_IDENTIFIER_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_PREFILTER_PATTERN = f"(?i:{_SENSITIVE_KEYWORDS}|{_WEAK_KEYWORDS})|{PATTERNS['access'][0]}|{PATTERNS['hex'][0]}"
_ENTROPY_MIDPOINT_BITS = 16
_SATURATION_LENGTH = 1 << 20


class Secret(NamedTuple):
    kind: str
    start: int
    end: int
    name: str | None = None
    score: float = 1.0


def find_secrets(docs: DataFrame, min_score: float = DEFAULT_MIN_SCORE) -> DataFrame:
    """Add a ``secrets`` array of ``kind, start, end, name, score`` findings, sorted by start, then ``KINDS`` order.

    Offsets are zero-based code points with an exclusive end. A regex finding spans the whole match and scores 1. A
    ``literal`` is assigned directly to the sensitive ``name``, while a ``propagated`` value reaches it through other
    variables. Both are scored as the name's weight times the credential score of the full value.

    Rows are scanned independently, so duplicates are preserved and other columns may be null. Null and empty texts
    have no findings, and long texts are never truncated. An existing ``secrets`` column is overwritten.
    """

    def scan_batch(texts: pa.Array) -> Columns:
        secrets_by_row = dict(_scan_rows(texts, min_score))
        return {"secrets": [secrets_by_row.get(row, ()) for row in range(len(texts))]}

    return with_computed_columns(
        docs,
        scan_batch,
        "secrets array<struct<kind string, start int, end int, name string, score double>>",
    )


def redact_secrets(
    docs: DataFrame, marker: str = "[SECRET]", min_score: float = DEFAULT_MIN_SCORE
) -> DataFrame:
    """Replace each ``find_secrets`` finding in ``text`` with ``marker``, and add their count as ``n_secrets``.

    Overlapping findings share one marker. Texts without findings, including nulls, are unchanged.
    """

    def redact_batch(texts: pa.Array, is_null: pa.Array) -> Columns:
        secrets_by_row = dict(_scan_rows(texts, min_score))
        redacted = pa.array(
            [
                _redact_text(texts[row].as_py(), secrets_by_row[row], marker)
                for row in secrets_by_row
            ],
            texts.type,
        )
        updated_texts = pc.replace_with_mask(
            texts,
            pa.array([row in secrets_by_row for row in range(len(texts))]),
            redacted,
        )
        counts = [len(secrets_by_row.get(row, ())) for row in range(len(texts))]
        return {"text": pc.if_else(is_null, None, updated_texts), "n_secrets": counts}

    return with_computed_columns(
        docs, redact_batch, "text string, n_secrets long", docs["text"].isNull()
    )


def scan_text(text: str, min_score: float = DEFAULT_MIN_SCORE) -> list[Secret]:
    """Return the findings in a single text, sorted by position."""
    secrets = [*_find_pattern_matches(text), *_find_assigned_literals(text, min_score)]
    return sorted(
        secrets, key=lambda secret: (secret.start, KINDS.index(secret.kind), secret.end)
    )


def _scan_rows(texts: pa.Array, min_score: float) -> Iterator[tuple[int, list[Secret]]]:
    """Yield ``(row, findings)`` for texts with a sensitive keyword or key pattern; no others can have findings."""
    for row in pc.indices_nonzero(
        pc.match_substring_regex(texts, _PREFILTER_PATTERN)
    ).to_pylist():
        yield row, scan_text(texts[row].as_py(), min_score)


def _find_pattern_matches(text: str) -> Iterator[Secret]:
    for kind, (pattern, min_length) in _COMPILED_PATTERNS.items():
        yield from (
            Secret(kind, *match.span())
            for match in pattern.finditer(text)
            if len(match[1]) >= min_length
        )


def _find_assigned_literals(text: str, min_score: float) -> Iterator[Secret]:
    """Yield each secret literal once, attributed to the highest-scoring assignment it flows into."""
    scored_assignments = [
        (weight * _score_value(text, assignment.value), assignment)
        for assignment in find_constant_assignments(text)
        if (weight := _name_weight(assignment.name))
    ]
    seen: set[Constant] = set()
    for score, assignment in sorted(scored_assignments, key=lambda pair: -pair[0]):
        stack = [assignment.value] if score >= min_score else []
        while stack:
            if (value := stack.pop()) not in seen:
                seen.add(value)
                stack.extend(value.parts)
                if value.span:
                    kind = (
                        "literal" if value.span[0] >= assignment.start else "propagated"
                    )
                    yield Secret(kind, *value.span, assignment.name, score)


def _name_weight(name: str) -> float:
    normalized_name = f"_{'_'.join(_IDENTIFIER_WORD.findall(name))}_".lower()
    return next(
        (
            weight
            for pattern, weight in _NAME_WEIGHTS
            if pattern.search(normalized_name)
        ),
        0.0,
    )


def _score_value(text: str, value: Constant) -> float:
    """Return a score from 0 to 1 that increases with entropy, halved for values resembling prose or identifiers."""
    if value.span and _PLACEHOLDER.fullmatch(text, *value.span):
        return 0.0
    length = value.characters.total()
    entropy = sum(
        count / length * (math.log2(length) - math.log2(count))
        for count in value.characters.values()
    )
    bits = entropy * min(length, _SATURATION_LENGTH)
    is_wordlike = all(
        character.isalpha() or character in " _.,:!?-" for character in value.characters
    )
    is_prose = is_wordlike and (" " in value.characters or not value.quoted)
    return bits / (bits + _ENTROPY_MIDPOINT_BITS) / (2 if is_prose else 1)


def _redact_text(text: str, secrets: list[Secret], marker: str) -> str:
    parts, cursor = [], 0
    for secret in secrets:
        if secret.start >= cursor:
            parts += [text[cursor : secret.start], marker]
        cursor = max(cursor, secret.end)
    return "".join(parts) + text[cursor:]
