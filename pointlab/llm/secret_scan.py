"""Detect and redact credentials, with all rules compiled into a single automaton.

One reverse pass over the bytes finds the start offset of every match of any rule.
Only the matches themselves are rescanned to find their end offsets.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from pointlab.llm.automaton import SEPARATOR, Matcher, compile_patterns
from pointlab.llm.tasks import (
    flatten_to_bytes,
    temp_column_name,
    sanitize_text,
    with_computed_columns,
)


class Rule(NamedTuple):
    """A rule matching `context` followed by `value`. Values of at least `min_length` bytes count as secrets."""

    kind: str
    value: str
    min_length: int = 1
    context: str = ""


# Assignments to credential names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"[A-Za-z0-9+/_.=-]+",
        12,
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?""",
    ),
    Rule("access", r"AKIA[A-Z0-9]+", 18),
    Rule("hex", r"[0-9a-f]{16,}"),
)
# Match a private key through its END line, regardless of quoting, indentation or escaping. For a
# truncated key, match its encryption headers and Base64 lines.
_KEY_LABEL = r"[A-Z0-9 ]*PRIVATE KEY( BLOCK)?-----"
_WHOLE_KEY = rf"(-?-?-?-?[^-])*-----END {_KEY_LABEL}"
_TRUNCATED_KEY = (
    r"([A-Za-z0-9+/=\\]|[\r\n][ \t]*|(Proc-Type|DEK-Info): [A-Za-z0-9,-]+)*"
)
# Published formats for private keys, JWTs, authorization headers and service-specific API keys.
FORMAT_RULES = (
    Rule("private_key", f"-----BEGIN {_KEY_LABEL}({_WHOLE_KEY}|{_TRUNCATED_KEY})"),
    Rule("jwt", r"eyJ[\w-]+\.eyJ[\w-]+\.[\w-]+", 30),
    Rule("bearer", r"[\w.~+/-]+=*", 20, r"Bearer +"),
    Rule("url_password", r"[^\s:/@]+@", 4, r"://[^\s:/@]+:"),
    Rule("github", r"gh[oprsu]_[A-Za-z0-9]+", 40),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]+", 20),
    Rule("stripe", r"[rs]k_live_[A-Za-z0-9]+", 32),
)
RULES = BASE_RULES + FORMAT_RULES

_SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)


def find_secrets(
    docs: DataFrame, *, text: str = "text", rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Add or replace the `secrets` column, an array of structs with `kind`, `start` and `end`.

    Each rule finds its leftmost-longest non-overlapping matches, then drops those that are too
    short. Matches from different rules may overlap. A span covers both context and value, and is
    measured in code points with an exclusive end. Spans are sorted by start, then by rule order.
    Texts of any length are scanned in full, and null or empty texts have no spans. Duplicate rows
    are preserved, and empty input produces empty output.
    """
    scanner = SecretScanner(rules)
    schema = "secrets ARRAY<STRUCT<kind: STRING, start: BIGINT, end: BIGINT>>"
    return with_computed_columns(
        docs,
        sanitize_text(text),
        schema,
        lambda texts: [pa.array(scanner.spans(texts), _SPANS_TYPE)],
    )


def redact_secrets(
    docs: DataFrame,
    *,
    text: str = "text",
    rules: Sequence[Rule] = RULES,
    mask: str = "[REDACTED]",
) -> DataFrame:
    """Replace each span reported by `find_secrets` with `mask`, merging overlapping spans.

    All rows and columns are preserved. Texts without secrets, including nulls, are left unchanged.
    """
    redacted_column = temp_column_name()
    redacted = with_computed_columns(
        docs,
        sanitize_text(text),
        f"{redacted_column} STRING",
        partial(_redact, SecretScanner(rules), mask),
    )
    return redacted.withColumn(text, coalesce(redacted_column, text)).drop(
        redacted_column
    )


class SecretScanner:
    """Compiled detection rules, small enough to serialize in the task closure."""

    def __init__(self, rules: Sequence[Rule]) -> None:
        patterns = [f"(?:{rule.context})(?:{rule.value})" for rule in rules]
        self._rules = tuple(rules)
        self._starts = compile_patterns(patterns, search_backwards=True)
        self._matchers = [
            Matcher([rule.context, pattern]) for rule, pattern in zip(rules, patterns)
        ]

    def spans(self, texts: pa.Array) -> list[list[tuple[str, int, int]]]:
        """Return the (kind, start, end) of every secret in each text. Texts must be non-null."""
        data, offsets = flatten_to_bytes(texts)
        data = np.insert(data, offsets[1:], SEPARATOR)
        offsets = offsets + np.arange(len(offsets))
        spans = [[] for _ in range(len(texts))]
        if matches := sorted(self._matches(data)):
            starts, rule_indices, ends = np.array(matches).T
            text_indices = np.searchsorted(offsets, starts, "right") - 1
            byte_offsets = np.stack([offsets[text_indices], starts, ends])
            text_starts, starts, ends = byte_offsets - np.searchsorted(
                np.flatnonzero(data & 0xC0 == 0x80), byte_offsets
            )
            for text_index, rule_index, start, end in zip(
                text_indices,
                rule_indices,
                (starts - text_starts).tolist(),
                (ends - text_starts).tolist(),
            ):
                spans[text_index].append((self._rules[rule_index].kind, start, end))
        return spans

    def _matches(self, data: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Yield (start, rule index, end) for each secret, using byte offsets."""
        reverse_offsets, rule_masks = self._starts.scan(data[::-1])
        match_starts = len(data) - 1 - reverse_offsets[::-1]
        rule_masks = rule_masks[::-1]
        view = memoryview(data)
        for rule_index, (rule, matcher) in enumerate(zip(self._rules, self._matchers)):
            starts = match_starts[rule_masks >> rule_index & 1 == 1]
            next_index = 0
            while next_index < len(starts):
                start = int(starts[next_index])
                context_length, match_length = matcher.longest(view[start:])
                if match_length - context_length >= max(rule.min_length, 1):
                    yield start, rule_index, start + match_length
                next_index = starts.searchsorted(start + max(match_length, 1))


def _redact(scanner: SecretScanner, mask: str, texts: pa.Array) -> list[pa.Array]:
    """Return redacted texts, with null for those without secrets to avoid sending them back to the JVM."""

    def mask_spans(text: str, spans: list[tuple[str, int, int]]) -> str:
        segments, cursor = [], 0
        for _, start, end in spans:
            if start >= cursor:
                segments.append(text[cursor:start])
            cursor = max(cursor, end)
        return mask.join([*segments, text[cursor:]])

    texts_with_spans = zip(texts, scanner.spans(texts))
    return [
        pa.array(
            [
                mask_spans(text.as_py(), spans) if spans else None
                for text, spans in texts_with_spans
            ],
            pa.string(),
        )
    ]
