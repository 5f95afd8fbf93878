"""Detection of passwords, tokens and keys in text.

Three regular expressions match secrets with a recognizable format. Other secrets are detected by
data flow: assignments are lexed (`assignments.py`), constants are propagated through variables and
concatenations, and each literal is scored by the most sensitive name it flows into.

The scan requires no shuffle, and findings never contain the secret value itself.
"""

import re
from functools import cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from linked_facets.llm.arrays import iter_matching_texts
from linked_facets.llm.assignments import (
    ASSIGNMENT_PREFILTER_PATTERN,
    Assignment,
    parse_assignments,
)

# Maps each kind to a regex, whose only group captures the secret, and the minimum secret length.
SECRET_PATTERNS = {
    "assign": (
        r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
SECRET_KINDS = (*SECRET_PATTERNS, "literal")
DEFAULT_THRESHOLD = 0.5

# Confidence that a name holds a secret, keyed by a regex over its lowercase, space-separated words.
SENSITIVE_NAME_SCORES = {
    r"(?:passw(?:or)?ds?|passphrase|secret|token|\bpwd|\bpw|\bpass)\b": 1.0,
    r"(?:api|access|account|app|auth|encryption|master|private|secret|signing|ssh) ?keys?\b": 1.0,
    r"\b(?:auth|authorization|bearer|credentials?)\b": 0.8,
    r"(?<!public )\b(?:key|salt)\b": 0.55,
}
# After a sensitive word, these indicate metadata rather than the secret, e.g. `password_file`.
DESCRIPTIVE_WORDS = frozenset(
    """algorithm count dir endpoint env error expiry field file format header hint id label length
    limit message method mode name path pattern policy prefix prompt size timeout ttl type uri url
    user var""".split()
)
# Placeholder values used in place of a real secret.
PLACEHOLDER = re.compile(
    r"(.)\1*+|<[^>]*+>|%\(?\w++\)?s?%?|\$[A-Z_]++|(?i:change_?me|default|dummy|example|false|none"
    r"|null|password|placeholder|redacted|required|secret|string|todo|true|undefined|your[ _-].*+)"
)
# An unquoted dotted name such as `settings.db_password` is a code reference, not a literal.
MEMBER_ACCESS = re.compile(r"[A-Za-z_]++(?:\.[A-Za-z_]++)++")
# The more of these character classes a value contains, the less likely it is an ordinary word.
CHARACTER_CLASSES = tuple(
    map(re.compile, (r"[^\W\d_]", r"[a-z][A-Z]", r"\d", r"[^\w\s.,'-]"))
)
# Values shorter than MIN_LENGTH are ignored. The length component of a score caps at FULL_LENGTH.
MIN_LENGTH, FULL_LENGTH = 4, 20

_WORD = re.compile(r"[A-Z]?[a-z]++|[A-Z]+(?![a-z])")
_FINDINGS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "target": pa.string(),
            "score": pa.float64(),
        }
    )
)


def find_secrets(
    docs: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    text: str = "text",
    secrets: str = "secrets",
    whole_matches: bool = False,
) -> DataFrame:
    """Add a column listing each text's secrets: `kind`, and `start` and `end` in 0-based code points.

    Matches of the same pattern never overlap, but matches of different kinds may. A 'literal'
    finding is part of a constant that scores at least `threshold`; it also includes that `score`,
    from 0 to 1, and the name of its assignment `target`. Ties between targets go to a plain
    constant first, then to the earliest target. Findings are sorted by start, then in
    `SECRET_KINDS` order, then by end.

    An 'assign' finding spans the assigned value, which is the part to redact. With `whole_matches`,
    it spans the entire regex match, starting at the keyword.

    Rows are processed independently, so duplicate rows get identical findings and no id is
    required. Null and empty texts have no findings.
    """
    span_group = 0 if whole_matches else 1

    @F.arrow_udf(from_arrow_type(_FINDINGS_TYPE))
    def scan_texts(texts: pa.Array) -> pa.Array:
        findings = [[] for _ in range(len(texts))]
        for kind, (pattern, min_length) in SECRET_PATTERNS.items():
            for row_index, content in iter_matching_texts(texts, pattern):
                for match in re.finditer(pattern, content, re.ASCII):
                    if match.end(1) - match.start(1) >= min_length:
                        findings[row_index].append(
                            (kind, *match.span(span_group), None, None)
                        )
        for row_index, content in iter_matching_texts(
            texts, ASSIGNMENT_PREFILTER_PATTERN
        ):
            findings[row_index] += _find_sensitive_literals(content, threshold)
        for row_findings in findings:
            row_findings.sort(
                key=lambda finding: (
                    finding[1],
                    SECRET_KINDS.index(finding[0]),
                    finding[2],
                )
            )
        return pa.array(findings, _FINDINGS_TYPE)

    return docs.withColumn(secrets, scan_texts(F.make_valid_utf8(F.col(text))))


def sensitivity(name: str) -> float:
    """Return the confidence, from 0 to 1, that a variable or setting with this name holds a secret."""
    words = " ".join(_WORD.findall(name)).lower()
    for pattern, score in SENSITIVE_NAME_SCORES.items():
        match_ends = [match.end() for match in re.finditer(pattern, words)]
        if match_ends and DESCRIPTIVE_WORDS.isdisjoint(words[match_ends[-1] :].split()):
            return score
    return 0.0


class _Shape(NamedTuple):
    """Features used to score a constant. Unlike its text, they stay bounded under concatenation."""

    length: int = 0
    spaces: int = 0
    kinds: frozenset = frozenset()
    is_quoted: bool = False

    @classmethod
    def of(cls, literal: str, is_quoted: bool) -> "_Shape":
        if (
            PLACEHOLDER.fullmatch(literal)
            or not is_quoted
            and MEMBER_ACCESS.fullmatch(literal)
        ):
            return cls()
        char_classes = frozenset(
            pattern for pattern in CHARACTER_CLASSES if pattern.search(literal)
        )
        return cls(len(literal), literal.count(" "), char_classes, is_quoted)

    def followed_by(self, other: "_Shape") -> "_Shape":
        return self._replace(
            length=min(self.length + other.length, FULL_LENGTH),
            spaces=max(self.spaces, other.spaces),
            kinds=self.kinds | other.kinds,
            is_quoted=self.is_quoted or other.is_quoted,
        )

    def weight(self) -> float:
        """Score how secret-like the value is, from 0 to 1. Sentences and unquoted words score 0."""
        is_word = len(self.kinds) < 2 and not self.is_quoted
        is_sentence = self.spaces > 1 and len(self.kinds) < 3
        if self.length < MIN_LENGTH or is_word or is_sentence:
            return 0.0
        return 0.35 + 0.1 * min(len(self.kinds), 3) + 0.35 * self.length / FULL_LENGTH


def _find_sensitive_literals(text: str, threshold: float) -> list[tuple]:
    """Propagate constants to their targets, then propagate each target's score back to its literals."""
    shapes: dict[Assignment, _Shape] = {}
    scores: dict[Assignment, float] = {}
    # All values in a list share its name, so cache the score to compute it only once.
    cached_sensitivity = cache(sensitivity)
    for assignment in parse_assignments(text):
        literal_shapes = {
            (start, end): _Shape.of(text[start:end], assignment.is_quoted)
            for start, end in assignment.literals
        }
        assignment.literals = [
            span for span, part in literal_shapes.items() if part.length
        ]
        shape = _Shape()
        for part in (
            *literal_shapes.values(),
            *(shapes[source] for source in assignment.sources),
        ):
            shape = shape.followed_by(part)
        shapes[assignment] = shape
        if (weight := shape.weight()) and (
            score := weight * cached_sensitivity(assignment.name)
        ):
            scores[assignment] = round(score, 3)

    findings, visited = {}, set()
    for target in sorted(scores, key=scores.get, reverse=True):
        stack = [target] if scores[target] >= threshold else []
        while stack:
            if (assignment := stack.pop()) not in visited:
                visited.add(assignment)
                stack += assignment.sources
                for span in assignment.literals:
                    findings.setdefault(
                        span, ("literal", *span, target.name, scores[target])
                    )
    return list(findings.values())
