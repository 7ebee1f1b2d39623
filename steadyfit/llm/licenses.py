"""Detect license notices in text using ordered signature rules.

Text is normalized to lowercase words separated by single spaces, so punctuation, line breaks and
comment markers are ignored. A rule only runs on texts that contain one of its keywords.
When detections overlap, the more specific one is kept.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from steadyfit.llm.frames import null_to_empty, apply_text_kernel, with_struct_fields
from steadyfit.llm.license_rules import SIGNATURES, Signature

_SCHEMA = (
    "n_words BIGINT, licenses ARRAY<STRUCT<label: STRING, first_word: BIGINT, stop_word: BIGINT,"
    " priority: INT, is_pinned: BOOLEAN>>"
)

# Lowercase ASCII letters, preserve digits and non-ASCII bytes, and map all other bytes to spaces.
_NORMALIZATION_TABLE = bytes(
    b if b > 0x7F or chr(b).isalnum() else 0x20 for b in range(256)
).lower()


class Detection(NamedTuple):
    """A signature match over the zero-based, half-open word range [`first_word`, `stop_word`)."""

    label: str
    first_word: int
    stop_word: int
    priority: int
    is_pinned: bool


def scan_licenses(
    docs: DataFrame, signatures: Sequence[Signature] = SIGNATURES
) -> DataFrame:
    """Scan each document's full text and add `n_words` and `licenses` (`Detection`s by position).

    Words are sequences of ASCII letters, digits and non-ASCII characters. Null or empty text has
    no words and no detections. See `resolve_overlaps` for how overlapping detections are handled.
    """
    scanner = Scanner(signatures)

    def scan_batch(texts: pa.Array) -> dict:
        results = [
            scanner.scan(text) for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        return {
            "n_words": [n for n, _ in results],
            "licenses": [hits for _, hits in results],
        }

    return with_struct_fields(
        docs, apply_text_kernel(null_to_empty("text"), scan_batch, _SCHEMA)
    )


class Scanner:
    """License scanner that compiles signatures and indexes them by keyword."""

    def __init__(self, signatures: Sequence[Signature]):
        self.signatures = list(signatures)
        self.patterns = [
            re.compile(f" (?:{s.pattern})(?= )".encode()) for s in signatures
        ]
        self.gates: dict[bytes, list[int]] = defaultdict(list)
        for rule_id, signature in enumerate(signatures):
            for keyword in signature.keywords.split():
                self.gates[keyword.encode()].append(rule_id)
        self.keywords = frozenset(self.gates)

    def scan(self, text: bytes) -> tuple[int, list[Detection]]:
        """Return the word count and detections for UTF-8 text, with overlaps resolved."""
        words = text.translate(_NORMALIZATION_TABLE).split()
        candidate_ids = {
            i for word in self.keywords.intersection(words) for i in self.gates[word]
        }
        if not candidate_ids:
            return len(words), []
        padded_text = b" ".join([b"", *words, b""])
        detections = [
            hit for i in sorted(candidate_ids) for hit in self.matches(i, padded_text)
        ]
        return len(words), resolve_overlaps(detections)

    def matches(self, rule_id: int, padded_text: bytes) -> Iterator[Detection]:
        """Yield one signature's matches in normalized text with a space around every word."""
        signature = self.signatures[rule_id]
        offset = 0
        start = 0
        for match in self.patterns[rule_id].finditer(padded_text):
            start += padded_text.count(b" ", offset, match.start())
            offset = match.start()
            stop = start + match[0].count(b" ")
            yield Detection(
                signature.label, start, stop, signature.priority, signature.is_pinned
            )


def resolve_overlaps(detections: list[Detection]) -> list[Detection]:
    """Resolve overlaps in detections given in rule order and return the result sorted by position.

    First drop detections contained in another of equal or higher priority; if both span and
    priority tie, keep the earlier rule's. Then drop those that overlap a retained detection of
    higher priority. Pinned detections are always kept.
    """
    max_stops: dict[int, int] = {}
    outermost = []
    for hit in sorted(
        detections, key=lambda hit: (hit.first_word, -hit.stop_word, -hit.priority)
    ):
        is_contained = any(
            p >= hit.priority and stop >= hit.stop_word for p, stop in max_stops.items()
        )
        if hit.is_pinned or not is_contained:
            outermost.append(hit)
        max_stops[hit.priority] = max(max_stops.get(hit.priority, 0), hit.stop_word)

    word_priorities: dict[int, int] = {}
    resolved = []
    for hit in sorted(outermost, key=lambda hit: -hit.priority):
        span = range(hit.first_word, hit.stop_word)
        if hit.is_pinned or all(
            word_priorities.get(i, hit.priority) == hit.priority for i in span
        ):
            resolved.append(hit)
            for i in span:
                word_priorities.setdefault(i, hit.priority)
    return sorted(resolved, key=lambda hit: (hit.first_word, hit.stop_word, hit.label))
