"""Tests for license detection. All notices are synthetic."""

import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from skyledger.llm.licenses.rules import HINT, NAME, RULES, Rule
from skyledger.llm.licenses.scan import LicenseScanner, scan_licenses
from skyledger.llm.queries import license_scan
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    INTERNAL_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    documents,
    with_clashing_columns,
)

PHRASES = {
    "mit": "under the mit license",
    "apache-2": "apache license version 2",
    "cc-by-nc": "cc by nc",
}

NOTICES = {
    "Released under the MIT License.": ["mit"],
    "// SPDX-License-Identifier: MIT-0": ["mit-0"],
    " * Licensed under the Apache\n * License, Version 2.0 (the “License”)": [
        "apache-2"
    ],
    "Licensed under CC BY-NC 4.0.": ["cc-by-nc"],
    "Photo: CC BY-NC-SA 4.0": ["cc-by-nc-sa"],
    "https://creativecommons.org/licenses/by-nc-nd/3.0/": ["cc-by-nc-nd"],
    "See the GNU Lesser General Public License, version 3.": ["lgpl-3"],
    "licensed under the GNU General Public License, version 3": ["gpl-3"],
    "Either GPLv2 or the 3-clause BSD license. All rights reserved.": [
        "gpl-2",
        "bsd-3",
        "all-rights-reserved",
    ],
    "Lizenz: Namensnennung-NichtKommerziell": ["cc-by-nc"],
    "This is not licensed under the MIT license.": [],
    "Our terms are compatible with the GPL v3.": [],
    "Er kam mit dem Zug; submit licenses by Monday; acc by ncc": [],
}


def get_unsuppressed_detections(
    text: str, scanner: LicenseScanner = LicenseScanner()
) -> list[dict]:
    detections = scanner.scan(text.encode())["detections"]
    return [
        detection
        for detection in detections
        if detection["label"] and not detection["suppressed"]
    ]


def expected_phrase_stats(doc_id: int, text: str | None) -> tuple:
    lowered = (text or "").encode().lower().decode()
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    matches = [
        (start, label)
        for label, phrase in zip(PHRASES, map(str.split, PHRASES.values()))
        for start, word in enumerate(words)
        if word == phrase[0] and words[start : start + len(phrase)] == phrase
    ]
    starts = [start for start, _ in matches]
    labels = sorted({label for _, label in matches})
    extent = min(starts, default=None), max(starts, default=None)
    return doc_id, len(words), len(matches), *extent, ",".join(labels)


@pytest.mark.parametrize("text", NOTICES)
def test_detects_most_specific_labels(text):
    assert [
        detection["label"] for detection in get_unsuppressed_detections(text)
    ] == NOTICES[text]


def test_span_uses_original_byte_offsets():
    text = "Été, été… ## Released  under the\nMIT License! Fin"
    (detection,) = get_unsuppressed_detections(text)
    assert (
        text.encode()[detection["start"] : detection["end"]]
        == b"Released  under the\nMIT License"
    )
    assert detection["first_word"] == 2


def test_resolves_overlaps_by_containment_then_priority_then_rule_order():
    def detect_labels(*rules: tuple) -> list[str]:
        scanner = LicenseScanner(
            [Rule(label, kind, pattern[0], pattern) for label, kind, pattern in rules]
        )
        return [
            detection["label"]
            for detection in get_unsuppressed_detections("a b c d", scanner)
        ]

    assert detect_labels(("inner", NAME, "b c"), ("outer", HINT, "a b c")) == ["outer"]
    assert detect_labels(("weak", HINT, "a b c"), ("strong", NAME, "c d")) == ["strong"]
    assert detect_labels(("first", NAME, "b c"), ("second", NAME, "a b")) == ["first"]
    assert detect_labels(("weak", HINT, "a b"), ("strong", NAME, "a b")) == ["strong"]
    assert detect_labels() == []


@settings(
    max_examples=3,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(st.data())
def test_keyword_prefilter_has_no_false_negatives(data):
    scanner = LicenseScanner()
    assert len(RULES) > 200
    for rule_index, rule in enumerate(RULES):
        strategy = st.from_regex(rule.pattern.replace("[^ ]+", "word"), fullmatch=True)
        detections = scanner.scan(data.draw(strategy).encode())["detections"]
        assert rule_index in [detection["rule"] for detection in detections], rule


def test_phrase_counts_match_brute_force(spark, sample_texts, tmp_path):
    repeated_notice = "CC-BY-NC cc by nc_sa; under the MIT licensed, not licensed under the MIT license"
    texts = sample_texts | dict(
        enumerate([*EDGE_CASE_TEXTS, *NOTICES, repeated_notice], 10**6)
    )
    documents(spark, texts.items()).write.parquet(f"{tmp_path}/documents.parquet")
    result = license_scan(spark, str(tmp_path))
    assert_rows_equal(
        result.drop("labels", "score"),
        [expected_phrase_stats(*item) for item in texts.items()],
    )
    for row in result.collect():
        assert set(filter(None, row.base_labels.split(","))) <= set(
            row.labels.split(",")
        )
        assert 0 <= row.score <= 1 and (row.score > 0) == bool(row.labels)


def test_preserves_rows_and_columns(spark):
    docs = with_clashing_columns(
        documents(spark, [(1, "GPLv3"), (1, "GPLv3"), (None, None)])
    )
    scanned_df = scan_licenses(docs, output="payload")
    assert scanned_df.columns == ["doc_id", "text", *INTERNAL_COLUMN_NAMES]
    expected = [(1, ["gpl-3"]), (1, ["gpl-3"]), (None, [])]
    assert_rows_equal(scanned_df.select("doc_id", "payload.detections.label"), expected)
    assert scan_licenses(docs.limit(0)).collect() == []
