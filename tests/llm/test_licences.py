import re
from collections import Counter
from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import (
    create_documents_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    read_rows,
)
from wickline.llm import licences, queries
from wickline.llm.licence_texts import FULL_LICENCE_TEXTS, TEMPLATES

FULL_TEXTS = dict(reversed(TEMPLATES))
MATCHER = licences.Matcher(TEMPLATES, 0.8)
TEXT_STRATEGY = st.lists(st.sampled_from("abc"), max_size=25).map(" ".join)


def names(text):
    return [match.licence for match in MATCHER.matches(text.encode())]


def brute_force(text: bytes, templates, threshold):
    """Find matches by computing Dice similarity for every window and template, without pruning."""
    spans = [word.span() for word in re.finditer(rb"[0-9a-z]+", text.lower())]
    bigrams = list(pairwise(licences.normalised(text)))
    candidates = set()
    for name, template_text in templates:
        template_counts = Counter(pairwise(licences.normalised(template_text.encode())))
        size = template_counts.total()
        for start in range(-size, len(bigrams)):
            window = range(max(start, 0), min(start + size, len(bigrams)))
            if hits := [i for i in window if bigrams[i] in template_counts]:
                passage_counts = Counter(bigrams[hits[0] : hits[-1] + 1])
                overlap = (passage_counts & template_counts).total()
                total = passage_counts.total() + size
                named_span = spans[hits[0]][0], name, spans[hits[-1] + 1][1]
                candidates.add((total - 3 * overlap, *named_span, 2 * overlap / total))
    matches = []
    for _, start, name, end, dice in sorted(candidates):
        if dice >= threshold and all(end <= a or b <= start for _, _, a, b in matches):
            matches.append((name, dice, start, end))
    return sorted(matches, key=lambda match: match[2])


def test_each_template_matches_only_itself():
    matcher = licences.Matcher(TEMPLATES, 0.8)
    for name, text in TEMPLATES:
        matches = matcher.matches(
            f"{generate_text(1, 30)}.\n{text}\n{generate_text(2, 30)}".encode()
        )
        assert [match[:2] for match in matches] == [(name, 1.0)]


@settings(max_examples=400, deadline=None)
@given(
    TEXT_STRATEGY,
    st.lists(TEXT_STRATEGY, max_size=3),
    st.sampled_from([0.3, 0.5, 0.8, 1.0]),
)
def test_size_pruning_preserves_matches_and_ties_break_by_position_and_name(
    text, template_texts, threshold
):
    templates = [
        (f"T{9 - n}", template_text)
        for n, template_text in enumerate(template_texts * 2)
    ]
    matches = licences.Matcher(templates, threshold).matches(text.encode())
    assert matches == brute_force(text.encode(), templates, threshold)


@pytest.mark.parametrize(
    ("name", "text"), FULL_LICENCE_TEXTS, ids=dict(FULL_LICENCE_TEXTS)
)
def test_detects_full_licence_with_or_without_appendix(name, text):
    terms = re.split("END OF TERMS AND CONDITIONS|\nExhibit A - |\nADDENDUM", text)[0]
    assert (
        names(text)
        == names(f"{generate_text(1, 50)}\n# {terms}".replace("\n", "\n# "))
        == [name]
    )


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            "This project is licensed under the MIT License - see the LICENSE file.",
            ["MIT"],
        ),
        ("Copyright 2020 Example Corp, all rights reserved.", ["All-Rights-Reserved"]),
        ("This work is licensed under CC BY-SA 3.0", ["CC-BY-SA-3.0"]),
        ("Released under the GNU General Public License, version 3.0", ["GPL-3.0"]),
        ("Why not? Licensed under the MIT License", ["MIT"]),
        ("Not licensed under the MIT License.", []),
        ("It isn't distributed under the MIT License.", []),
        ("This work is licensed under the Example License.", []),
        ("Licensed under the Apache License, Version 1.1", []),
        ("Released under the GNU General Public License, version 2.7", []),
    ],
)
def test_notice_requires_matching_name_and_version_without_negation(text, expected):
    assert names(text) == expected


def test_detects_reworded_licence_in_comments():
    edited_text = (
        FULL_TEXTS["BSD-3-Clause"]
        .replace("the copyright holder", "Example Ltd")
        .lower()
    )
    assert names("\n".join(f" * {line}" for line in edited_text.splitlines())) == [
        "BSD-3-Clause"
    ]
    assert names("LICENCED  UNDER the MIT licence") == ["MIT"]


def test_ignores_licence_mentions_that_are_not_notices():
    assert (
        names(
            "We wondered whether the MIT License would suit the project, and all rights too."
        )
        == []
    )


def test_scan_returns_byte_spans_and_handles_edge_cases_and_empty_input(spark):
    text = "Größe 1.\nAll rights reserved.\nand so on\nReleased under the MIT License."
    rows = [(1, text), (2, "All rights reserved.\n" * 300), *make_edge_case_rows()]
    results = licences.scan_licences(create_documents_df(spark, rows)).collect()
    assert sort_rows((row.doc_id, len(row.matches)) for row in results) == sort_rows(
        [(1, 2), (2, 300), *((doc_id, 0) for doc_id, _ in make_edge_case_rows())]
    )
    spans = [text.encode()[match.start : match.end] for match in dict(results)[1]]
    assert spans == [b"All rights reserved", b"Released under the MIT License"]
    assert licences.scan_licences(create_documents_df(spark, [])).collect() == []


def test_scan_accepts_custom_or_empty_templates(spark):
    docs = create_documents_df(spark, [(1, "For internal use only.")])
    result_df = licences.scan_licences(
        docs, [("Internal", "for internal use only"), ("Blank", "")]
    )
    assert [match.licence for match in result_df.first().matches] == ["Internal"]
    assert licences.scan_licences(docs, []).first().matches == []


def test_licence_query_detects_notices_in_documents(spark, small_dir):
    licences_by_doc = {
        row.doc_id: row.licences.split(",")
        for row in queries.document_licences(spark, small_dir).collect()
    }
    for name, phrase in {
        "MIT": "the MIT License",
        "GPL-3.0": "General Public License, version 3",
    }.items():
        expected_ids = {
            doc_id for doc_id, text in read_rows(spark, small_dir) if phrase in text
        }
        assert (
            expected_ids
            and {
                doc_id for doc_id in licences_by_doc if name in licences_by_doc[doc_id]
            }
            == expected_ids
        )
