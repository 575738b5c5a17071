"""Detect credentials in text, including those inside nested encodings.

The scan is a breadth-first search that starts from the raw text. Each layer is scanned, and
anything that can be decoded from it (URL escapes, Unicode escapes and homoglyphs, UTF-16, base64,
compression) is added to the worklist until no new layers appear. Findings are mapped back to code
point offsets in the original text. No shuffle is required.
"""

import re
from collections import deque
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from playtally.llm import tasks
from playtally.llm.decoding import Layer

MASK = "[REDACTED]"

# Match a value assigned to a sensitive key name, an AWS access key, and a long hexadecimal string.
# The capture group holds the secret.
PATTERNS = {
    "assign": re.compile(
        "(?:password|passwd|secret|token|api_?key)"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        re.ASCII | re.IGNORECASE,
    ),
    "access": re.compile(r"(AKIA[A-Z0-9]{16,})"),
    "hex": re.compile(r"([0-9a-f]{24,})"),
}
# Marks content that could not be decoded within the size budget and so may contain secrets.
OPAQUE = "opaque"
KINDS = [*PATTERNS, OPAQUE]

_MIN_VALUE_LENGTH = 6
_NAME_HINTS = (b"passw", b"secret", b"token", b"apikey", b"api_key")
_BUDGET_PER_CHARACTER = 64
_BUDGET_PER_TEXT = 2**24

_FINDINGS_SCHEMA = (
    "array<struct<kind: string, start: long, end: long, encodings: array<string>,"
    " match_start: long>>"
)
_FINDING_ARROW_TYPE = pa.struct(
    dict(
        kind=pa.string(),
        start=pa.int64(),
        end=pa.int64(),
        encodings=pa.list_(pa.string()),
        match_start=pa.int64(),
    )
)


class Finding(NamedTuple):
    """A secret spanning ``[start, end)`` and the ``encodings`` applied to it, outermost first.

    The full match spans ``[match_start, end)``. For an assignment, it includes the key name.
    """

    kind: str
    start: int
    end: int
    encodings: tuple[str, ...]
    match_start: int


def scan(text: str) -> list[Finding]:
    """Return a text's secrets sorted by start, kind and end, each with its shortest encoding chain.

    Layers with the same content and source span as an earlier one are skipped, which breaks cycles
    and deduplicates decodings that commute. Nesting depth is unlimited. To guard against
    decompression bombs, the total size of all layers is capped at 16 MB plus 64 times the text
    size; content that would exceed the cap is reported as ``opaque``.
    """
    budget = _BUDGET_PER_TEXT + _BUDGET_PER_CHARACTER * len(text)
    worklist = deque([Layer(text)])
    seen = set()
    findings_by_key = {}
    while worklist:
        layer = worklist.popleft()
        findings = list(_find_matches(layer))
        for decoded in layer.unwrap(budget):
            if not decoded.text:
                continue
            source_span = decoded.locate(0, len(decoded.text))
            if (source_span, decoded.text) in seen:
                continue
            if decoded.opaque or len(decoded.text) > budget:
                findings.append(
                    Finding(OPAQUE, *source_span, decoded.encodings, source_span[0])
                )
                budget //= 2
                continue
            budget -= len(decoded.text)
            seen.add((source_span, decoded.text))
            worklist.append(decoded)
        for finding in findings:
            findings_by_key.setdefault(
                (finding.start, KINDS.index(finding.kind), finding.end), finding
            )
    return _drop_redundant_findings(
        [findings_by_key[key] for key in sorted(findings_by_key)]
    )


def redact(text: str, mask: str = MASK) -> str:
    """Replace each secret with ``mask``, merging overlapping secrets into a single mask."""
    parts, cursor = [], 0
    for _, start, end, *_ in scan(text):
        if start > cursor or not parts:
            parts += [text[cursor:start], mask]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def find_secrets(documents: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and the ``findings`` from running ``scan`` on its full text.

    Plaintext findings have empty ``encodings``. Null or empty text has no findings. Rows are
    scanned independently, including those with null or duplicate ids. Other columns are ignored,
    and empty input produces empty output.
    """
    scan_udf = tasks.make_text_udf(_scan_batch, _FINDINGS_SCHEMA)
    return documents.select("doc_id", scan_udf("text").alias("findings"))


def redact_secrets(documents: DataFrame, mask: str = MASK) -> DataFrame:
    """Mask secrets in the ``text`` column, preserving all rows and columns. Null text stays null."""

    def redact_batch(texts: list[str]) -> pa.Array:
        redacted = (redact(text, mask) for text in texts)
        return pa.array(
            [new if new != old else None for new, old in zip(redacted, texts)], "string"
        )

    redact_udf = tasks.make_text_udf(redact_batch, "string")
    return documents.withColumn("text", coalesce(redact_udf("text"), "text"))


def _drop_redundant_findings(findings: list[Finding]) -> list[Finding]:
    """Drop decoded findings as duplicates when a wider finding of the same kind covers them."""
    max_end_by_kind, redundant = {}, set()
    for finding in sorted(findings, key=lambda finding: (finding.start, -finding.end)):
        if finding.end > max_end_by_kind.get(finding.kind, 0):
            max_end_by_kind[finding.kind] = finding.end
        elif finding.encodings:
            redundant.add(finding)
    return [finding for finding in findings if finding not in redundant]


def _scan_batch(texts: list[str]) -> pa.Array:
    return pa.array([scan(text) for text in texts], pa.list_(_FINDING_ARROW_TYPE))


def _find_matches(layer: Layer) -> Iterator[Finding]:
    # Prefilter with a substring search, which is much faster than the case-insensitive regex.
    lowercase_bytes = layer.text.encode("latin-1", "replace").lower()
    for kind, pattern in PATTERNS.items():
        if kind == "assign" and not any(
            hint in lowercase_bytes for hint in _NAME_HINTS
        ):
            continue
        for match in pattern.finditer(layer.text):
            if len(match[1]) >= _MIN_VALUE_LENGTH:
                match_start, _ = layer.locate(*match.span())
                yield Finding(
                    kind, *layer.locate(*match.span(1)), layer.encodings, match_start
                )
