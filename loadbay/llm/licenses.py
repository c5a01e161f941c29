"""Detect licenses and rights notices in text using prioritized regex rules."""

import re
from collections.abc import Iterator, Sequence
from math import prod
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.llm.corpus import text_bytes
from loadbay.llm.license_rules import BASE_PHRASES, NO_LICENSE, RULES, LicenseRule
from loadbay.llm.tasks import flat_map_rows

# Lower-cases A to Z and replaces every non-alphanumeric ASCII byte with a space.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or bytes([byte]).isalnum() else ord(" ") for byte in range(256)
).lower()
# Minimum score for a text that contains a base phrase, even if the phrase is negated.
_BASE_CONFIDENCE = 0.2

_SCAN_RESULT_SCHEMA = (
    "doc_id long, n_words long, base array<struct<label: string, word: long>>, "
    "detections array<struct<label: string, start: long, stop: long, confidence: double>>, "
    "score double"
)


class _Match(NamedTuple):
    start: int
    stop: int
    number: int


def scan_licenses(docs: DataFrame, rules: Sequence[LicenseRule] = RULES) -> DataFrame:
    """Return `doc_id`, `n_words`, `base`, `detections` and `score` per row, without a shuffle.

    Words are runs of ASCII letters, digits and non-ASCII characters, indexed from 0. `base` lists
    every occurrence of a base phrase. `detections` lists the rule matches, excluding those
    contained in a match of equal or higher priority and those overlapping one of higher priority.
    Ties on span and priority are broken in favor of the earlier rule.

    `score`, from 0 to 1, combines the highest confidence of each label as independent evidence. A
    null or empty text has no words and scores 0. Duplicate rows and rows with a null id are scanned
    like any other.
    """
    scanner = LicenseScanner(rules)
    return flat_map_rows(
        docs.select(F.col("doc_id").cast("long"), text_bytes()),
        lambda doc_id, text: [(doc_id, *scanner.scan(text))],
        _SCAN_RESULT_SCHEMA,
    )


class LicenseScanner:
    """A scanner that prefilters rules by keyword, so most texts need no regex matching."""

    def __init__(self, rules: Sequence[LicenseRule] = RULES):
        self._rules = rules
        self._rules_by_keyword: dict[bytes, list[int]] = {}
        for rule_idx, rule in enumerate(rules):
            for keyword in rule.keywords:
                self._rules_by_keyword.setdefault(keyword.encode(), []).append(rule_idx)

    def scan(self, text: bytes) -> tuple[int, list[tuple], list[tuple], float]:
        """Return the word count, base phrase positions, detections and score for a text."""
        words = text.translate(_NORMALIZATION_TABLE).split()
        normalized = b" ".join([b"", *words, b""])
        keywords = self._rules_by_keyword.keys() & words
        matches = [
            _Match(start, stop, rule_idx)
            for rule_idx in {
                idx for word in keywords for idx in self._rules_by_keyword[word]
            }
            for start, stop in _places(self._rules[rule_idx].pattern, normalized)
        ]
        base_matches = sorted(
            (start, label)
            for phrase, label in BASE_PHRASES.items()
            if f" {phrase} ".encode() in normalized
            for start, _ in _places(phrase, normalized)
        )
        if not (matches or base_matches):
            return len(words), [], [], 0.0

        to_word_index = np.flatnonzero(
            np.frombuffer(normalized, np.uint8) == ord(" ")
        ).searchsorted
        detections = [
            (
                rule.label,
                int(to_word_index(start)),
                int(to_word_index(stop)),
                rule.confidence,
            )
            for start, stop, rule_idx in sorted(self._resolve(matches, len(normalized)))
            if (rule := self._rules[rule_idx]).label != NO_LICENSE
        ]
        max_confidences = {
            label: confidence
            for label, *_, confidence in sorted(
                detections, key=lambda detection: detection[3]
            )
        }
        score = max(
            1 - prod(1 - confidence for confidence in max_confidences.values()),
            _BASE_CONFIDENCE * bool(base_matches),
        )
        return (
            len(words),
            [(label, int(to_word_index(offset))) for offset, label in base_matches],
            detections,
            score,
        )

    def _resolve(self, matches: list[_Match], text_length: int) -> Iterator[_Match]:
        """Resolve overlaps in descending priority, then left to right, longest match first."""
        covered = np.zeros(text_length, bool)
        priorities = {self._rules[match.number].priority for match in matches}
        for priority in sorted(priorities, reverse=True):
            candidates = (
                match
                for match in matches
                if self._rules[match.number].priority == priority
            )
            accepted, max_stop = [], 0
            for match in sorted(candidates, key=lambda m: (m.start, -m.stop, m.number)):
                if (
                    match.stop > max_stop
                    and not covered[match.start : match.stop].any()
                ):
                    accepted.append(match)
                    max_stop = match.stop
            for match in accepted:
                covered[match.start : match.stop] = True
            yield from accepted


def _places(pattern: str, normalized: bytes) -> list[tuple[int, int]]:
    """Return the byte offsets of the spaces before and after each whole-word match."""
    return [
        match.span()
        for match in re.finditer(f" (?:{pattern})(?= )".encode(), normalized)
    ]
