"""Tests for license detection. The reference runs every rule and compares all matches pairwise."""

import random
import re

from orderlake.llm import queries
from orderlake.llm.license_rules import RULES, parse_rules
from orderlake.llm.license_scan import scan_licenses
from tests.comparison import assert_rows_equal, collect_dicts, collect_tuples
from tests.llm.corpus import (
    get_executed_plan,
    make_documents,
    make_edge_case_documents,
    stored_rows,
    table,
)

# Synthetic license notices mapped to their expected detection labels.
NOTICES = {
    "Released under the MIT License.": ["mit"],
    "// SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2.0-or-later"],
    "Licensed under the Apache License,\n * Version 2.0": ["apache-2.0"],
    "the GNU Lesser General Public License v2.1": ["lgpl-2.1"],
    "GNU AFFERO GENERAL PUBLIC LICENSE Version 3": ["agpl-3.0"],
    "https://creativecommons.org/licenses/by-nc-sa/4.0/": ["cc-by-nc-sa"],
    "Creative Commons Attribution-NonCommercial-NoDerivatives": ["cc-by-nc-nd"],
    "Dual: BSD 3-Clause or MPL-2.0. Alle Rechte vorbehalten.": [
        *("bsd-3-clause", "mpl-2.0", "proprietary")
    ],
    "a permit license, MIT licensees, ÉMIT License, mit\u00a0license, general public": [],
}


def plain_scan(row: dict) -> tuple:
    lowercase_text = re.sub("[A-Z]", lambda match: match[0].lower(), row["text"] or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_text)
    normalized = f" {' '.join(words)} "
    matches = [
        (
            normalized.count(" ", 0, match.start()),
            normalized.count(" ", 0, match.end()),
            rule,
        )
        for rule in RULES
        for match in re.finditer(f" (?:{rule.pattern})(?= )", normalized)
    ]
    matches.sort(
        key=lambda match: (match[0] - match[1], -match[2].priority, match[2].label)
    )
    outermost = [
        (start, end, rule)
        for index, (start, end, rule) in enumerate(matches)
        if not any(
            other_start <= start and end <= other_end
            for other_start, other_end, _ in matches[:index]
        )
    ]
    selected_rules = [
        rule
        for start, end, rule in outermost
        if not any(
            a < end and start < b and r.priority > rule.priority
            for a, b, r in outermost
        )
    ]
    phrases = {
        "mit license": "mit",
        "apache license": "apache",
        "general public license": "gpl",
    }
    base_matches = {
        start: label
        for phrase, label in phrases.items()
        for start in range(len(words))
        if words[start : start + phrase.count(" ") + 1] == phrase.split()
    }
    return (
        *(
            row["doc_id"],
            len(words),
            len(base_matches),
            min(base_matches, default=None),
            max(base_matches, default=None),
        ),
        ",".join(sorted({*base_matches.values()})),
        ",".join(
            sorted({*base_matches.values(), *(rule.label for rule in selected_rules)})
        ),
        max((rule.confidence for rule in selected_rules), default=0.0),
    )


def test_rule_set_has_at_least_200_patterns_and_no_duplicates():
    assert len({rule.pattern for rule in RULES}) == len(RULES) >= 200


def test_notices_get_most_specific_label(spark):
    scanned_df = scan_licenses(table(spark, make_documents(NOTICES))).orderBy("doc_id")
    assert [
        row[0] for row in collect_tuples(scanned_df.select("detections.label"))
    ] == list(NOTICES.values())
    assert collect_dicts(scanned_df)[3]["labels"] == "gpl,lgpl-2.1"


def test_random_notices_and_edge_cases_match_reference_without_prefilter(spark):
    rng = random.Random(0)
    fragments = [
        *NOTICES,
        "gnu",
        "general public",
        "license",
        "mit",
        "version 2",
        "or later",
        "bsd",
    ]
    docs = make_edge_case_documents() + make_documents(
        " ".join(rng.choices(fragments, k=9)) for _ in range(150)
    )
    assert_rows_equal(
        scan_licenses(table(spark, docs)).drop("detections"), map(plain_scan, docs)
    )
    assert scan_licenses(table(spark, [])).isEmpty()


def test_overlapping_matches_resolve_by_containment_then_priority(spark):
    rules = [
        *parse_rules("strong BB cc\nequal CC dd", priority=2, confidence=0.9),
        *parse_rules(
            "weak AA bb\ntwin BB cc\nwide XX bb cc yy", priority=1, confidence=0.4
        ),
    ]
    texts = ["aa bb cc dd", "xx bb cc yy", "aa bb bb cc"]
    scanned_rows = collect_dicts(
        scan_licenses(table(spark, make_documents(texts)), rules).orderBy("doc_id")
    )
    assert [
        [tuple(detection.values())[:3] for detection in row["detections"]]
        for row in scanned_rows
    ] == [
        [(1, 3, "strong"), (2, 4, "equal")],
        [(0, 4, "wide")],
        [(0, 2, "weak"), (2, 4, "strong")],
    ]


def test_detects_every_repeated_notice_in_long_text(spark):
    scanned_df = scan_licenses(table(spark, make_documents(["MIT License. " * 30_000])))
    assert collect_tuples(
        scanned_df.selectExpr("n_base", "last_word", "size(detections)")
    ) == [(30_000, 59_998, 30_000)]


def test_stored_corpus_is_scanned_without_shuffle_or_python_udfs(spark, small_export):
    scanned_df = queries.license_labels(spark, small_export)
    assert_rows_equal(
        scanned_df.drop("detections"), map(plain_scan, stored_rows(small_export))
    )
    assert not re.search("Exchange|Python|Arrow", get_executed_plan(scanned_df))
