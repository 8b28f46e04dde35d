"""Test license notice matching against a naive word search, and SPDX expressions against hand-computed results."""

import random
import re

import pytest

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    random_text,
    read_table_rows,
)
from vecgroups.llm.jobs import scan_licenses
from vecgroups.llm.license_expressions import LicenseTerms, evaluate_expression
from vecgroups.llm.license_scan import NOTICES, find_licenses

BASE_NOTICE_LABELS = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


def split_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def find_notice_positions(text, notices):
    words = split_words(text)
    phrases = [(split_words(phrase), label) for phrase, label in notices.items()]
    return sorted(
        (i, label)
        for phrase, label in phrases
        for i in range(len(words))
        if words[i : i + len(phrase)] == phrase
    )


@pytest.mark.parametrize(
    ("text", "labels", "terms"),
    [
        ("mit", "mit", LicenseTerms.PERMISSIVE),
        ("gpl-3.0-or-later or apache-2.0", "apache-2 gpl-3", LicenseTerms.PERMISSIVE),
        ("mit or isc and gpl-2.0+", "gpl-2 isc mit", LicenseTerms.PERMISSIVE),
        ("(mit or isc) and gpl-2.0+", "gpl-2 isc mit", LicenseTerms.COPYLEFT),
        (
            "mit and gpl-2.0-only with classpath-exception-2.0",
            "gpl-2 mit",
            LicenseTerms.WEAK_COPYLEFT,
        ),
        ("gpl-2.0 with font-exception-2.0", "gpl-2", LicenseTerms.COPYLEFT),
        (
            "cc-by-4.0 and cc-by-nc-sa-4.0",
            "cc-by-4 cc-by-nc-sa-4",
            LicenseTerms.RESTRICTED,
        ),
        ("licenseref-mine", "licenseref-mine", LicenseTerms.UNKNOWN),
        ("mit */ or gpl-2.0", "mit", LicenseTerms.PERMISSIVE),
        ("lgpl-2.1. and so on", "lgpl-2.1", LicenseTerms.WEAK_COPYLEFT),
        ("mit)\nand gpl-2.0", "mit", LicenseTerms.PERMISSIVE),
        pytest.param(
            "(" * 5000 + "cc0-1.0" + ")" * 5000,
            "cc0-1",
            LicenseTerms.PUBLIC_DOMAIN,
            id="deeply nested",
        ),
    ],
)
def test_evaluates_license_expressions(text, labels, terms):
    assert evaluate_expression(text) == (set(labels.split()), terms)


@pytest.mark.parametrize(
    "text",
    ["", "or mit", "mit or", "(mit", "()", "(mit or isc) with x", "mit with a with b"],
)
def test_rejects_malformed_expressions(text):
    with pytest.raises(ValueError):
        evaluate_expression(text)


@pytest.mark.parametrize(
    "notices",
    [NOTICES, {"cc cc": "twice", "CC, cc": "again", "cc by": "by", "é": "accent"}],
)
def test_finds_all_occurrences_of_each_phrase(as_docs, notices):
    rng = random.Random(3)
    fragments = [
        "Under the ",
        "MIT ",
        "license",
        "CC",
        "-",
        " by",
        "_NC",
        "é",
        "\n",
        "Apache License,",
        " Version 2",
        ".0",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "cc by",
        "nc",
        "cc cc cc",
        random_text(20_000) + " CC-BY-NC",
    ]
    texts += ["".join(rng.choices(fragments, k=30)) for _ in range(1000)]
    rows = collect_sorted(find_licenses(as_docs(texts), notices))
    matches = [
        [(finding.word, finding.label) for finding in row.licenses] for row in rows
    ]
    assert matches == [find_notice_positions(text, notices) for text in texts]
    assert [row.n_words for row in rows] == [len(split_words(text)) for text in texts]


def test_derives_license_terms_from_spdx_tags_and_notices(as_docs):
    expected = {
        "é // SPDX-License-Identifier: (GPL-2.0 OR MIT)": (
            ["gpl-2", "mit"],
            "permissive",
            0.9975,
        ),
        "SPDX-License-Identifier: MIT AND": ([], None, 0),
        "MIT is no notice": ([], None, 0),
        "All rights reserved. All rights reserved.": (
            ["all-rights-reserved"] * 2,
            "restricted",
            0.7,
        ),
        "All rights reserved. Under the MIT license.": (
            ["all-rights-reserved", "mit"],
            "permissive",
            0.91,
        ),
        "Under the MIT license, images CC BY-NC": (
            ["mit", "cc-by-nc"],
            "restricted",
            0.91,
        ),
    }
    for row in find_licenses(as_docs(list(expected))).collect():
        labels = [finding.label for finding in row.licenses]
        assert (
            labels,
            row.license_terms,
            round(row.license_confidence, 6),
        ) == expected[row.text]


def test_scan_licenses_matches_naive_search(spark, larger_sample_dir):
    texts = {
        doc["doc_id"]: doc["text"]
        for doc in read_table_rows(larger_sample_dir, "documents")
    }
    rows = scan_licenses(spark, larger_sample_dir).collect()
    for row in rows:
        matches = find_notice_positions(texts[row.doc_id], BASE_NOTICE_LABELS)
        starts = [start for start, _ in matches]
        labels = sorted({label for _, label in matches})
        assert (row.first_word, row.last_word) == (
            min(starts, default=None),
            max(starts, default=None),
        )
        assert (row.n_base, row.base_labels) == (len(matches), ",".join(labels))
        assert set(labels) <= set(row.labels.split(",")) and 0 <= row.score <= 1
    assert len(rows) == len(texts) and any(row.n_base for row in rows)
