"""Tests for license signatures, keyword prefilters and overlaps. All notices are synthetic."""

import re
from re import _parser

import pytest
from pyspark.sql.functions import expr

from tests.builders import make_df
from tests.comparison import assert_same_table, collect_sorted_rows, run_sql
from tests.llm.corpus import with_conflicting_columns
from zonewatt.llm import queries
from zonewatt.llm.license_signatures import SIGNATURES, Signature
from zonewatt.llm.licenses import Scanner, scan_licenses

SCANNER = Scanner()


def scan_labels(text, scanner=SCANNER):
    return [
        match.label for match in scanner.scan(text.encode())[1] if not match.suppressed
    ]


@pytest.mark.parametrize(
    ("text", "labels"),
    [
        ("Released under the MIT\nLicense.", ["mit"]),
        ("Licensed under the Apache License, Version 2.0.", ["apache-2"]),
        ("under the GNU General Public License, version 3.", ["gpl-3"]),
        ("the GNU Lesser General Public License v2.1", ["lgpl-2.1"]),
        ("the GNU Affero General Public License", ["agpl"]),
        ("Dual: GPLv2 or 3-clause BSD license", ["gpl-2", "bsd-3-clause"]),
        ("CC BY-NC-SA 4.0; photo CC BY", ["cc-by-nc-sa", "cc-by"]),
        ("Creative Commons Attribution-ShareAlike 4.0 International", ["cc-by-sa"]),
        ("https://creativecommons.org/licenses/by-nd/4.0/", ["cc-by-nd"]),
        ("// SPDX-License-Identifier: MPL-2.0", ["mpl-2"]),
        ("© 2020. Tous droits réservés.", ["all-rights-reserved"]),
        ("Ein Fahrer mit Lizenz; submit license plates", []),
    ],
)
def test_notices_get_their_most_specific_label(text, labels):
    assert scan_labels(text) == labels


def generate_regex_examples(parsed_pattern):
    """Generate matches for every branch of a parsed regex, expanding each repeat at most once."""
    texts = [""]
    for opcode, value in parsed_pattern:
        if opcode == _parser.LITERAL:
            parts = [chr(value)]
        elif opcode == _parser.SUBPATTERN:
            parts = generate_regex_examples(value[-1])
        elif opcode == _parser.BRANCH:
            parts = [
                text for branch in value[1] for text in generate_regex_examples(branch)
            ]
        elif opcode == _parser.MAX_REPEAT:
            parts = [""] * (value[0] == 0) + generate_regex_examples(value[2])
        elif opcode == _parser.IN:
            parts = generate_regex_examples(value[:1])
        else:
            parts = [chr(value[0]) if opcode == _parser.RANGE else "x"]
        texts = [text + part for text in texts for part in parts]
    return texts


def test_keyword_prefilters_have_no_false_negatives():
    assert len(SIGNATURES) > 300
    for rule in SIGNATURES:
        scanner = Scanner([rule])
        for text in generate_regex_examples(_parser.parse(rule.pattern)):
            assert re.fullmatch(rule.pattern, text)
            assert scan_labels(text, scanner) == [rule.label], text


def test_resolves_overlaps_by_containment_then_priority_then_order():
    rules = [
        ("inner", "b", 99),
        ("left", "a b c", 10),
        ("right", "c d", 20),
        ("twin", "c d", 20),
    ]
    scanner = Scanner(
        [
            Signature(label, pattern[0], pattern, "name", p)
            for label, pattern, p in rules
        ]
    )
    assert scan_labels("a b c", scanner) == ["left"]
    assert scan_labels("a b c d b b", scanner) == ["right", "inner", "inner"]


def test_handles_edge_case_texts(odd_docs, no_docs):
    docs = odd_docs.withColumn("text", expr("if(doc_id = 9, text || ' GPLv3', text)"))
    scanned_df = scan_licenses(with_conflicting_columns(docs, "detections", "licenses"))
    actual = collect_sorted_rows(
        scanned_df, "doc_id", "n_words", "licenses", "license_score"
    )
    assert [row[1] for row in actual] == [60, 2, 0, 0, 0, 5, 60, 60, 60, 120_001, 1]
    assert [row for row in actual if row[2:] != ([], 0.0)] == [
        (9, 120_001, ["gpl-3"], 0.8)
    ]
    assert scan_licenses(no_docs).collect() == []


def test_query_matches_reference_sql_and_keeps_suppressed_base_labels(
    spark, tiny_tables, tmp_path
):
    texts = [
        "CC-BY-NC-SA cc_by_nc",
        "under the MIT licenseé",
        "Apache License, Version 20",
        None,
    ]
    extra_docs = make_df(spark, "doc_id bigint, text string", enumerate(texts, -4))
    docs = queries.read_table(spark, tiny_tables, "documents").select("doc_id", "text")
    docs.union(extra_docs).write.parquet(f"{tmp_path}/documents.parquet")
    actual = queries.license_findings(spark, str(tmp_path)).toArrow().sort_by("doc_id")
    expected = run_sql(queries.BASE_PHRASE_PLACES_SQL, str(tmp_path))
    assert_same_table(actual.select(expected.column_names), expected)
    assert actual["labels"][0].as_py() == "cc-by-nc,cc-by-nc-sa"
