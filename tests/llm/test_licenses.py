"""Tests for license detection rules and the resolution of overlapping detections."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from steadyfit.llm.license_rules import SIGNATURES
from steadyfit.llm.licenses import Detection, Scanner, resolve_overlaps, scan_licenses
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_sorted, documents, generate_text

SCANNER = Scanner(SIGNATURES)

NOTICES = {
    "Released under the MIT License.": {"mit"},
    "# Licensed under the Apache\n# License, Version 2.0": {"apache-2"},
    "This work is licensed under the GNU General Public License, version 3.": {"gpl-3"},
    "the GNU Lesser General Public License v2.1": {"lgpl-2.1"},
    "GNU General Public License as published by the Free Software Foundation; either version 2 of"
    " the License, or (at your option) any later version": {"gpl-2-or-later"},
    "// SPDX-License-Identifier: BSD-3-Clause": {"bsd-3-clause"},
    "https://creativecommons.org/licenses/by-nc-sa/4.0/": {"cc-by-nc-sa"},
    "Creative Commons Attribution-ShareAlike 4.0": {"cc-by-sa"},
    "Licensed under CC BY-NC-ND 4.0": {"cc-by-nc", "cc-by-nc-nd"},
    "Either GPLv3 or the Mozilla Public Licence 2.0": {"gpl-3", "mpl-2"},
    "This photo is not in the public domain. Tous droits réservés.": {
        "not-public-domain",
        "all-rights-reserved",
    },
    "Er kam mit dem Apache-Hubschrauber; submit licenses to the general.": set(),
}


@pytest.mark.parametrize("text, labels", NOTICES.items())
def test_detects_license_notices(text, labels):
    assert {hit.label for hit in SCANNER.scan(text.encode())[1]} == labels


@settings(deadline=None, max_examples=1500)
@given(st.sampled_from(SIGNATURES), st.data())
def test_every_pattern_match_contains_a_signature_keyword(signature, data):
    match = data.draw(st.from_regex(signature.pattern, fullmatch=True))
    assert set(match.split(" ")) & set(signature.keywords.split())


def test_resolves_overlaps_by_containment_then_priority():
    outer = Detection("outer", 0, 6, 60, False)
    inner = Detection("inner", 1, 3, 60, False)
    same_span = outer._replace(label="a twin")
    pinned = Detection("pinned", 2, 4, 10, True)
    higher_priority = Detection("stronger", 5, 9, 80, False)
    assert resolve_overlaps([inner, outer, same_span, pinned]) == [outer, pinned]
    assert resolve_overlaps([outer, higher_priority]) == [higher_priority]


def test_word_offsets_are_relative_to_full_text(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        f"{generate_text(50_000, 1, 'fr')} CC-BY-NC cc_by_nc écc by nc",
    ]
    rows = collect_sorted(scan_licenses(documents(spark, texts)))
    word_pattern = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    assert [row["n_words"] for row in rows] == [
        len(word_pattern.findall(text or "")) for text in texts
    ]
    offsets = [[hit["first_word"] for hit in row["licenses"]] for row in rows]
    assert offsets == [[]] * len(EDGE_CASE_TEXTS) + [[50_000, 50_003]]
