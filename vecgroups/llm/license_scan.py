"""Detect declared licenses in text using notice phrases and SPDX identifier tags."""

import re
from collections.abc import Iterator, Mapping
from contextlib import suppress
from typing import Any, NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import aggregate, array_distinct, lit, transform, when

from vecgroups.llm.license_expressions import (
    LICENSE_FAMILIES,
    LicenseTerms,
    evaluate_expression,
    get_license_terms,
)
from vecgroups.llm.texts import (
    to_byte_buffer,
    pad_texts,
    clean_text_column,
    with_computed_columns,
)

# Maps license notice phrases to license labels.
NOTICES = {
    "under the MIT license": "mit",
    "permission is hereby granted, free of charge, to any person obtaining a copy": "mit",
    "Apache License, Version 2": "apache-2",
    "apache.org/licenses/LICENSE-2.0": "apache-2",
    "redistribution and use in source and binary forms": "bsd",
    "under the BSD license": "bsd",
    "permission to use, copy, modify, and/or distribute this software for any purpose": "isc",
    "Boost Software License": "bsl-1",
    "Mozilla Public License": "mpl",
    "Eclipse Public License": "epl",
    "GNU Lesser General Public License": "lgpl",
    "GNU Library General Public License": "lgpl",
    "GNU General Public License": "gpl",
    "GNU Affero General Public License": "agpl",
    "GNU Free Documentation License": "gfdl",
    "CC BY 3.0": "cc-by",
    "CC BY 4.0": "cc-by",
    "Creative Commons Attribution 3.0": "cc-by",
    "Creative Commons Attribution 4.0": "cc-by",
    "Creative Commons Attribution License": "cc-by",
    "CC BY-SA": "cc-by-sa",
    "Creative Commons Attribution-ShareAlike": "cc-by-sa",
    "creativecommons.org/licenses/by-sa": "cc-by-sa",
    "CC BY-NC": "cc-by-nc",
    "Creative Commons Attribution-NonCommercial": "cc-by-nc",
    "creativecommons.org/licenses/by-nc": "cc-by-nc",
    "CC BY-ND": "cc-by-nd",
    "Creative Commons Attribution-NoDerivatives": "cc-by-nd",
    "creativecommons.org/licenses/by-nd": "cc-by-nd",
    "CC0 1.0": "cc0-1",
    "free and unencumbered software released into the public domain": "unlicense",
    "dedicated to the public domain": "public-domain",
    "all rights reserved": "all-rights-reserved",
}
SPDX_TAG = "SPDX-License-Identifier"

# Confidence that a text declares a license, given a single finding of each type.
TAG_CONFIDENCE = 0.95
NOTICE_CONFIDENCE = 0.7

_ALL_RIGHTS_RESERVED = "all-rights-reserved"
_TAG_SEPARATOR = re.compile(r"""["']?[ \t]*:[ \t]*["']?""")
# Translation table that lowercases ASCII letters, keeps digits and non-ASCII bytes, and maps the rest to spaces.
_WORDS_ONLY = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()
_FINDINGS_SCHEMA = (
    "n_words bigint, license_terms string, "
    "licenses array<struct<label: string, phrase: string, word: bigint, terms: string>>"
)


class _Finding(NamedTuple):
    word: int
    label: str
    phrase: str
    terms: LicenseTerms


def find_licenses(
    docs: DataFrame,
    notices: Mapping[str, str] = NOTICES,
    families: Mapping[str, LicenseTerms] = LICENSE_FAMILIES,
    text: str = "text",
) -> DataFrame:
    """Scan each full text and add its declared ``licenses`` and effective ``license_terms``.

    ``n_words`` counts runs of ASCII letters, digits and non-ASCII characters. A single Aho-Corasick
    automaton finds all occurrences of the notice phrases and the SPDX tag, including overlapping
    ones, ignoring ASCII case and punctuation. Each entry in ``licenses`` has the ``label``, the matched
    ``phrase``, the zero-based index of its first ``word``, and its ``terms``; entries are sorted by word
    index and label. An SPDX tag produces one entry per license in its expression, each with the terms
    of the whole expression. Malformed expressions are skipped.

    ``license_terms`` holds the strictest terms found, except that any license grant overrides "all rights reserved".
    ``license_confidence`` increases from 0 towards 1 with each distinct finding. Texts with no
    findings, including null or empty texts, have null terms and confidence 0.
    """
    automaton = _build_automaton([*notices, SPDX_TAG])

    def scan_batch(texts: pa.Array) -> dict[str, Any]:
        data, offsets = to_byte_buffer(pad_texts(texts, " ", " "))
        normalized, source_positions, word_starts = _normalize_whitespace(data, offsets)
        first_word_indices = np.searchsorted(word_starts, offsets)
        lowercased = data.tobytes().lower().decode("latin-1")
        findings_by_row = [[] for _ in range(len(texts))]
        for match_end, (length, phrases) in automaton.iter(normalized):
            start = source_positions[match_end - length + 2]
            end = source_positions[match_end]
            row = np.searchsorted(offsets, start, "right") - 1
            word_index = int(
                np.searchsorted(word_starts, start) - first_word_indices[row]
            )
            for phrase in phrases:
                if phrase == SPDX_TAG:
                    findings_by_row[row].extend(
                        _parse_spdx_tag(
                            lowercased, end, offsets[row + 1], word_index, families
                        )
                    )
                else:
                    findings_by_row[row].append(
                        _Finding(
                            word_index,
                            notices[phrase],
                            phrase,
                            get_license_terms(notices[phrase], families),
                        )
                    )
        return {
            "n_words": np.diff(first_word_indices),
            "license_terms": [
                _get_strictest_terms(findings) for findings in findings_by_row
            ],
            "licenses": [
                [
                    (f.label, f.phrase, f.word, f.terms.name.lower())
                    for f in sorted(findings)
                ]
                for findings in findings_by_row
            ],
        }

    distinct_findings = array_distinct(
        transform("licenses", lambda finding: finding.dropFields("word"))
    )
    uncertainty = aggregate(
        distinct_findings,
        lit(1.0),
        lambda acc, finding: acc
        * (
            1
            - when(finding.phrase == SPDX_TAG, TAG_CONFIDENCE).otherwise(
                NOTICE_CONFIDENCE
            )
        ),
    )
    return with_computed_columns(
        docs, clean_text_column(text), scan_batch, _FINDINGS_SCHEMA
    ).withColumn("license_confidence", 1 - uncertainty)


def _build_automaton(phrases: list[str]) -> ahocorasick.Automaton:
    """Build an Aho-Corasick automaton of normalized, space-delimited phrases, as UTF-8 bytes decoded as Latin-1."""
    automaton = ahocorasick.Automaton()
    for phrase in phrases:
        words = phrase.encode().translate(_WORDS_ONLY).split()
        if not words:
            raise ValueError(f"the phrase {phrase!r} has no words")
        key = b" ".join([b"", *words, b""]).decode("latin-1")
        automaton.add_word(key, (len(key), [*automaton.get(key, (0, []))[1], phrase]))
    automaton.make_automaton()
    return automaton


def _normalize_whitespace(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[str, np.ndarray, np.ndarray]:
    """Normalize padded texts; return the result, each character's source offset, and each word's source offset.

    Words are separated by one space and texts by two, so a phrase cannot match across text boundaries.
    """
    translated = np.frombuffer(data.tobytes().translate(_WORDS_ONLY), np.uint8)
    keep_mask = translated != 0x20
    word_boundaries = np.flatnonzero(np.diff(keep_mask, prepend=False))
    keep_mask[word_boundaries[1::2]] = keep_mask[offsets[:-1]] = True
    source_positions = np.flatnonzero(keep_mask)
    return (
        translated[source_positions].tobytes().decode("latin-1"),
        source_positions,
        word_boundaries[::2].copy(),
    )


def _parse_spdx_tag(
    text: str,
    start: int,
    end: int,
    word_index: int,
    families: Mapping[str, LicenseTerms],
) -> Iterator[_Finding]:
    if separator := _TAG_SEPARATOR.match(text, start, end):
        with suppress(ValueError):
            labels, terms = evaluate_expression(text, separator.end(), end, families)
            yield from (
                _Finding(word_index, label, SPDX_TAG, terms) for label in labels
            )


def _get_strictest_terms(findings: list[_Finding]) -> str | None:
    effective_findings = [
        finding for finding in findings if finding.label != _ALL_RIGHTS_RESERVED
    ] or findings
    return (
        max(finding.terms for finding in effective_findings).name.lower()
        if effective_findings
        else None
    )
