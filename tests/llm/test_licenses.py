"""Tests for patience alignment and license detection. The modified notices are synthetic."""

import textwrap
from itertools import combinations, pairwise

from hypothesis import given, settings
from hypothesis import strategies as st

from dealerlake.llm.license_templates import TEMPLATES, Template
from dealerlake.llm.licenses import scan_licenses
from dealerlake.llm.patience import align, longest_increasing
from dealerlake.llm.queries import document_licenses
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_dicts,
    create_docs_df,
    generate_text,
    table,
    with_extra_columns,
)

MIT = TEMPLATES[0].text

LICENSE_STATEMENTS = {
    "Released under the MIT License": "MIT",
    "Licensed under the Apache License, Version 2.0": "Apache-2.0",
    "This work is licensed under the GNU General Public License, version 3": "GPL-3.0",
    "Licensed under CC BY-NC 4.0": "CC-BY-NC-4.0",
    "All rights reserved": "LicenseRef-All-Rights-Reserved",
}


def scan(spark, texts, **options):
    return collect_dicts(scan_licenses(create_docs_df(spark, texts), **options))


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 9), max_size=9, unique=True))
def test_finds_longest_increasing_subsequence(values):
    subsequence = [value for _, value in longest_increasing(list(enumerate(values)))]
    assert (
        subsequence
        == sorted(subsequence)
        == [value for value in values if value in subsequence]
    )
    assert not any(
        list(candidate) == sorted(candidate)
        for candidate in combinations(values, len(subsequence) + 1)
    )


@settings(deadline=None, database=None)
@given(st.text("abcdef", max_size=30), st.text("abcdef", max_size=30))
def test_alignment_is_common_subsequence(text, template):
    pairs = align(text, template)
    assert all(
        text[text_idx] == template[template_idx] for text_idx, template_idx in pairs
    )
    assert all(a < c and b < d for (a, b), (c, d) in pairwise(pairs))
    assert len(align(text, text)) == len(text)


def test_repeated_words_are_anchors_when_unique_within_gap():
    assert align("a-x-b-x-c", "axbxc") == [(0, 0), (2, 1), (4, 2), (6, 3), (8, 4)]


def test_detects_license_for_every_template(spark):
    rows = scan(
        spark,
        [
            f"{generate_text(n, 40)}.\n{template.text}\n{generate_text(-n, 40)}"
            for n, template in enumerate(TEMPLATES)
        ],
    )
    assert [(row["license"], row["coverage"], len(row["notices"])) for row in rows] == [
        (template.license, 1.0, 1) for template in TEMPLATES
    ]


def test_formatting_is_ignored_and_edits_reduce_coverage(spark):
    commented = textwrap.indent(textwrap.fill(MIT.upper().replace('"', "“"), 40), " * ")
    edited = MIT.replace("free of charge", "gratis").replace(
        "merge, publish", "merge, print, frame"
    )
    reordered = " ".join(sorted(MIT.split()))
    rows = scan(
        spark,
        [
            commented,
            edited,
            MIT[:200],
            reordered,
            "Released under the Homemade License",
        ],
    )
    assert [row["license"] for row in rows] == ["MIT", "MIT", None, None, None]
    assert rows[0]["coverage"] == 1 and 0.9 < rows[1]["coverage"] < 1


def test_long_insertion_does_not_reduce_coverage(spark):
    words = MIT.split()
    texts = [
        " ".join([*words[:pos], *["filler"] * count, *words[pos:]])
        for pos in (2, 40, 75)
        for count in (9, 30, 80)
    ]
    for text, row in zip(texts, scan(spark, texts), strict=True):
        assert row["notices"] == [
            {"license": "MIT", "coverage": 1, "start": 0, "end": len(text) - 1}
        ]


def test_detects_bsd_3_clause_with_long_holder_name(spark):
    bsd_text = next(
        template.text for template in TEMPLATES if template.license == "BSD-3-Clause"
    )
    # The copyright holder names are fictitious.
    holders = [" ".join(f"Holder{n}" for n in range(count)) for count in (9, 40, 90)]
    holders.append(
        "the Board of Trustees of the Northern Example Institute for Applied Widget Research and Design"
    )
    rows = scan(
        spark, [bsd_text.replace("the copyright holder", holder) for holder in holders]
    )
    assert [(row["license"], len(row["notices"])) for row in rows] == [
        ("BSD-3-Clause", 1)
    ] * len(holders)
    assert all(0.95 < row["coverage"] < 1 for row in rows)


def test_detects_nested_notice_and_ignores_scattered_words(spark):
    filler = "filler " * 10
    with_nested_notice = MIT.replace(
        "merge,", f"merge, {filler} All rights reserved. {filler}"
    )
    rows = scan(
        spark,
        [with_nested_notice, f" {filler}".join(MIT.split()), f"{MIT} {filler} {MIT}"],
    )
    assert [[notice["license"] for notice in row["notices"]] for row in rows] == [
        ["MIT", "LicenseRef-All-Rights-Reserved"],
        [],
        ["MIT", "MIT"],
    ]


def test_notice_offsets_are_in_code_points(spark):
    text = f"🙂 ñandú. {'. '.join(LICENSE_STATEMENTS)}. All rights reserved. All rights reserved."
    (row,) = scan(spark, [text])
    actual = sorted(
        (text[notice["start"] : notice["end"]], notice["license"])
        for notice in row["notices"]
    )
    assert actual == sorted(
        [
            *LICENSE_STATEMENTS.items(),
            *[("All rights reserved", "LicenseRef-All-Rights-Reserved")] * 2,
        ]
    )


def test_breaks_ties_by_template_order(spark):
    tied_templates = [
        Template("B", "free for all uses"),
        Template("A", "free for all uses"),
    ]
    assert (
        scan(spark, ["Free for all uses"], templates=tied_templates)[0]["license"]
        == "B"
    )


def test_edge_case_rows_have_no_license_and_long_texts_are_fully_scanned(spark):
    long_text = f"{generate_text(5, 200_000)} {'the license ' * 20_000}{MIT}"
    docs_df = table(
        spark,
        [
            *((1, text) for text in EDGE_CASE_TEXTS),
            (2, long_text),
            (None, MIT),
            (None, MIT),
        ],
    )
    rows = collect_dicts(scan_licenses(with_extra_columns(docs_df, "license", "start")))
    assert [(row["license"], row["coverage"]) for row in rows] == [(None, 0)] * len(
        EDGE_CASE_TEXTS
    ) + [("MIT", 1)] * 3
    assert (
        rows[0]["start"] == "extra"
        and scan(spark, []) == []
        and scan(spark, [None])[0]["notices"] == []
    )


def test_report_detects_license_statements_in_sample(spark, sample, documents):
    for row in collect_dicts(document_licenses(spark, sample)):
        text, detected = documents[row["doc_id"]], {
            notice["license"] for notice in row["notices"]
        }
        assert detected >= {
            license_id
            for statement, license_id in LICENSE_STATEMENTS.items()
            if statement in text
        }
        assert not detected or any(
            word in text for word in ("icense", "rights", "Released")
        )
