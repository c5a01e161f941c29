"""Tests for license patterns, the keyword prefilter, and resolution of overlapping matches."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loadbay.llm.license_rules import RULES, LicenseRule
from loadbay.llm.licenses import LicenseScanner, scan_licenses
from tests.llm.corpora import LONG_TEXT, EDGE_CASE_ROWS, make_corpus
from tests.support.compare import assert_same_rows

# Synthetic license notices mapped to their expected labels.
LICENSE_NOTICES = {
    "Licensed under CC BY-NC-SA 4.0.": ["cc-by-nc-sa"],
    "See https://creativecommons.org/licenses/by-nd/4.0/": ["cc-by-nd"],
    "the GNU Lesser General Public\nLicense, version 2.1": ["lgpl-2.1"],
    "GNU General Public License as published by the Free Software Foundation, either version 3 "
    "of the License, or (at your option) any later version.": ["gpl-3.0-or-later"],
    "SPDX-License-Identifier: MIT OR Apache-2.0": ["mit", "apache-2.0"],
    "AGPLv3 or later": ["agpl-3.0-or-later"],
    "This is not released under the GPL v2. All Rights Reserved!": ["reserved"],
    "Copyright (c) 2024 Tea Ltd. Tous droits réservés.": ["copyright", "reserved"],
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted. No name may be used to endorse or promote products.": ["bsd-3-clause"],
    "Tee mit Milch, an Apache helicopter, a 500 cc by the road, and a general public licensee": [],
}


@pytest.mark.parametrize(("text", "labels"), LICENSE_NOTICES.items())
def test_reports_most_specific_match_per_span(text, labels):
    _, _, detections, score = LicenseScanner().scan(text.encode())
    assert [detection[0] for detection in detections] == labels
    assert (0.5 < score <= 1) == bool(labels)


def test_priority_overrides_length_and_rule_order_breaks_ties():
    def make_rule(label, pattern, priority):
        return LicenseRule(label, frozenset(pattern.split()), pattern, priority, 0.5)

    rules = [
        make_rule("long", "a b c", 0),
        make_rule("urgent", "b", 1),
        make_rule("inner", "e", 0),
    ]
    rules += [
        make_rule("first", "d e", 0),
        make_rule("second", "d e", 0),
        make_rule("astride", "e f", 0),
    ]
    _, _, detections, _ = LicenseScanner(rules).scan(b"a b c d e f")
    assert [detection[:3] for detection in detections] == [
        ("urgent", 1, 2),
        ("first", 3, 5),
        ("astride", 4, 6),
    ]


@pytest.mark.parametrize("rules", [RULES[start::10] for start in range(10)])
@settings(max_examples=15, deadline=None)
@given(data=st.data())
def test_keyword_prefilter_has_no_false_negatives(rules, data):
    for rule in rules:
        pattern = re.compile(rule.pattern.replace(r"\S+", "word"), re.ASCII)
        match = data.draw(st.from_regex(pattern, fullmatch=True))
        assert rule.keywords & set(match.split()), rule


def test_handles_edge_case_rows(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (20, f"CC-BY cc_by {LONG_TEXT} ALL\nrights, reserved"),
        (21, "cc by©"),
    ]
    findings_df = scan_licenses(make_corpus(spark, rows))
    word_pattern = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    assert_same_rows(
        findings_df.select("doc_id", "n_words", "base.word", findings_df.score > 0),
        [
            (
                doc_id,
                len(word_pattern.findall(text or "")),
                [0, 2, 60_004] * (doc_id == 20),
                doc_id == 20,
            )
            for doc_id, text in rows
        ],
    )


def test_handles_empty_corpus(spark):
    assert scan_licenses(make_corpus(spark, [])).isEmpty()
