"""Test the license scan against a pure-Python reference. All notices here are synthetic."""

import random
import re

import pytest
from hypothesis import Phase, find, settings
from hypothesis import strategies as st
from pyspark.sql.functions import size

from tests.llm.corpora import documents, make_edge_case_rows
from tests.support import assert_rows_equal, read_records
from tillflow.llm import plans
from tillflow.llm.license_rules import RULES
from tillflow.llm.licenses import scan_licenses

FAMILIES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
NOTICES = {
    "Released under the MIT License.": ["mit"],
    "Submit licenses; mit licenseé, ÉMIT license, acc by": [],
    "GNU Lesser General Public License, version 3": ["lgpl-3.0"],
    "GNU GPL v2.0 or (at your option) any later version": ["gpl-2.0-or-later"],
    "CC BY-NC-SA 4.0, but the figures are CC-BY": ["cc-by", "cc-by-nc-sa-4.0"],
    "// SPDX-License-Identifier: MIT OR Apache-2.0": ["mit-or-apache-2.0"],
    "This is not licensed under the Apache License 2.0": ["not-apache"],
    "Not in the public domain. ALL RIGHTS\nRESERVED": [
        "all-rights-reserved",
        "not-public-domain",
    ],
}


def tokenize_license_text(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def brute_force(text):
    """Run every rule without prefiltering and resolve overlaps by comparing all detection pairs."""
    tokens = tokenize_license_text(text)
    detections = []
    line = "".join(f" {word}" for word in tokens) + " "
    for rule_id, rule in enumerate(RULES):
        for match in re.finditer(f" (?:{rule.pattern})(?= )", line):
            start = line.count(" ", 0, match.start())
            detections.append(
                (set(range(start, start + match[0].count(" "))), rule_id, rule)
            )

    def suppresses(other, candidate):
        if other[2].priority != candidate[2].priority:
            return other[2].priority > candidate[2].priority and other[0] & candidate[0]
        return (
            other[0] > candidate[0]
            or other[0] == candidate[0]
            and other[1] < candidate[1]
        )

    retained_rules = [
        candidate[2]
        for candidate in detections
        if not any(suppresses(other, candidate) for other in detections)
    ]
    score = max((rule.confidence for rule in retained_rules), default=0.0)
    return (
        len(tokens),
        len(detections),
        sorted({rule.label for rule in retained_rules}),
        score,
    )


def summary(docs):
    return scan_licenses(docs).select(
        "doc_id", "n_words", size("detections"), "labels", "score"
    )


@pytest.fixture(scope="module")
def examples():
    """Generate one matching text per rule."""
    generate_only = settings(database=None, phases=[Phase.generate])
    strategies = (st.from_regex(rule.pattern, fullmatch=True) for rule in RULES)
    return [
        find(strategy, bool, settings=generate_only, random=random.Random(0))
        for strategy in strategies
    ]


def test_plan_matches_reference_without_python_udfs_or_shuffles(spark, corpus_dir):
    expected = []
    for row in read_records(corpus_dir, "documents"):
        tokens = tokenize_license_text(row["text"])
        label_by_pos = {
            start: label
            for phrase, label in FAMILIES.items()
            for start, word in enumerate(tokens)
            if phrase.startswith(word)
            and f"{' '.join(tokens[start:][:4])} ".startswith(f"{phrase} ")
        }
        _, _, labels, score = brute_force(row["text"])
        pos_bounds = min(label_by_pos, default=None), max(label_by_pos, default=None)
        label_strings = (
            ",".join(sorted({*label_by_pos.values(), *extra})) for extra in ([], labels)
        )
        expected.append(
            (
                row["doc_id"],
                len(tokens),
                len(label_by_pos),
                *pos_bounds,
                *label_strings,
                score,
            )
        )
    result_df = plans.license_mentions(spark, corpus_dir)
    assert_rows_equal(result_df, expected)
    physical_plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("EvalPython|Exchange", physical_plan)


def test_overlaps_are_resolved(spark):
    result_df = scan_licenses(documents(spark, enumerate(NOTICES))).select(
        "text", "labels"
    )
    assert dict(result_df.collect()) == NOTICES


def test_every_rule_passes_prefilter_and_labels_its_example(spark, examples):
    assert len(set(RULES)) > 250
    for row in scan_licenses(documents(spark, enumerate(examples))).collect():
        assert row.doc_id in [detection.rule for detection in row.detections], row.text
        assert RULES[row.doc_id].label in row.labels, row.text


def test_random_notice_combinations_match_brute_force(spark, examples):
    rng = random.Random(0)
    suffixes = ["or later", "sa", "2 0"] * 30
    fragments = examples + [text.split(" ", 1)[-1] for text in examples] + suffixes
    texts = [", ".join(rng.choices(fragments, k=12)) for _ in range(150)]
    expected = [(doc_id, *brute_force(text)) for doc_id, text in enumerate(texts)]
    assert_rows_equal(summary(documents(spark, enumerate(texts))), expected)


def test_edge_case_rows(spark, odd_docs, no_docs):
    expected = [
        (doc_id, *brute_force(text)) for doc_id, text, *_ in make_edge_case_rows()
    ]
    assert_rows_equal(summary(odd_docs), expected)
    assert summary(no_docs).collect() == []
    many_matches_df = documents(spark, [(1, "CC BY-NC; " * 30_000)])
    assert_rows_equal(
        summary(many_matches_df), [(1, 90_000, 60_000, ["cc-by-nc"], 0.6)]
    )
