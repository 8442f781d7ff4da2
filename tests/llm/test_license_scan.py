"""Test license scanning against reference SQL and expression trees. All notices are synthetic."""

import random

import duckdb
import pytest

from shelfscout.llm import queries
from shelfscout.llm.license_scan import (
    filter_by_license,
    scan_licenses,
    build_standard_notices,
)
from shelfscout.llm.license_terms import (
    Category,
    MalformedExpressionError,
    LicensePolicy,
    evaluate,
    tokenize_expression,
    resolve_terms,
)
from tests.llm.samples import (
    to_multiset,
    documents,
    make_edge_case_documents,
    make_random_text,
)

TAG = "SPDX-License-Identifier:"

# Each case is (text, expected category, expected license).
LICENSE_CASES = [
    ("Nothing to see, nor in accby or cc bye.", None, None),
    ("Licensed under CC BY-NC 4.0.", "restricted", "cc-by-nc-4.0"),
    ("é😀 Creative Commons\nAttribution-ShareAlike", "copyleft", "cc-by-sa"),
    ("the GNU General Public License, version 3.", "copyleft", "gpl-3.0"),
    ("the GNU Lesser\n * General Public Licence v2.1", "weak_copyleft", "lgpl-2.1"),
    ("(c) Nobody. ALL RIGHTS RESERVED.", "proprietary", "reserved"),
    ("All rights reserved. Released under the MIT License.", "permissive", "mit"),
    (
        "MIT license; parts under the Mozilla Public License 2.0",
        "weak_copyleft",
        "mpl-2.0",
    ),
    (f"/* {TAG} GPL-2.0-only OR MIT */", "permissive", "mit"),
    (f"<!-- {TAG} CC-BY-NC-4.0 or Apache-2.0-->", "permissive", "apache-2.0"),
    (f"# {TAG} (MIT OR ISC) AND AGPL-3.0+\nOR 0BSD", "copyleft", "agpl-3.0+"),
    (f"{TAG} MIT. Or so they say", "permissive", "mit"),
    (f"{TAG} LicenseRef-Mine", "unknown", "licenseref-mine"),
    (f"{TAG} (MIT OR", "unknown", "( mit or"),
    (TAG, "unknown", ""),
    ("An SPDX license identifier is a short name.", None, None),
]


def _classify_expression(expression):
    return evaluate(tokenize_expression(expression)[0]).category


def test_base_notices_match_reference_sql(spark, corpus_rows, tmp_path):
    rng = random.Random(0)
    fragments = [
        "cc",
        "CC",
        "by",
        "all rights",
        "reserved",
        "General",
        "public\nLICENSE",
        "é",
        "K",
    ]
    separators = [" ", " ", "-", "_", "\x00", "\x7f", ". ", "", "\xa0", "\x85", "1"]
    fuzz_texts = [
        "".join(rng.choice(fragments) + rng.choice(separators) for _ in range(60))
        for _ in range(200)
    ]
    rows = [
        *corpus_rows,
        *make_edge_case_documents(),
        *enumerate(fuzz_texts),
        (7, make_random_text(1, 50_000) + " cc by"),
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    with duckdb.connect() as conn:
        conn.read_parquet(f"{tmp_path}/documents.parquet/*.parquet").create_view(
            "documents"
        )
        expected = conn.sql(queries.BASE_NOTICES_SQL)
        result_df = queries.license_scan(spark, str(tmp_path))
        assert to_multiset(result_df.select(*expected.columns)) == to_multiset(
            expected.fetchall()
        )
    for row in result_df.collect():
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert 0 <= row.score <= 1 and (row.score > 0) == bool(row.labels)


def test_most_restrictive_finding_determines_category(spark):
    docs_df = documents(
        spark, [(doc_id, text) for doc_id, (text, *_) in enumerate(LICENSE_CASES)]
    )
    result_rows = scan_licenses(docs_df).orderBy("doc_id").collect()
    assert [(row.category, row.licence) for row in result_rows] == [
        case[1:] for case in LICENSE_CASES
    ]
    spans = [
        [
            (finding.kind, finding.labels, text[finding.start : finding.end])
            for finding in row.findings
        ]
        for row, (text, *_) in zip(result_rows, LICENSE_CASES)
    ]
    assert spans[2][0] == (
        "notice",
        ["cc-by-sa"],
        "Creative Commons\nAttribution-ShareAlike",
    )
    assert spans[2][1] == ("nested", ["cc-by"], "Creative Commons\nAttribution")
    assert spans[8] == [("tag", ["gpl-2.0-only", "mit"], f"{TAG} GPL-2.0-only OR MIT")]

    filtered_df = filter_by_license(
        docs_df, Category.WEAK_COPYLEFT, keep_unstated=False
    )
    assert filtered_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in filtered_df.collect()) == [4, 6, 7, 8, 9, 11]


def test_every_standard_notice_has_a_category():
    assert Category.UNKNOWN not in {
        resolve_terms(label).category for label in build_standard_notices().values()
    }


def test_handles_custom_notices_invalid_utf8_and_empty_table(spark):
    # The 0xFF byte deliberately makes the text invalid UTF-8.
    corrupt_df = spark.sql(
        "SELECT 1 AS doc_id, string(X'FF') || ' Nur für uns' AS text"
    )
    (row,) = scan_licenses(
        corrupt_df, {"nur FÜR uns": "x", "Nur für uns!": "proprietary"}
    ).collect()
    assert (row.n_words, row.category, row.findings[0].word) == (4, "proprietary", 1)
    assert scan_licenses(documents(spark, [])).collect() == []


def _random_expression(rng, depth):
    """Return a minimally parenthesized random expression, its root operator and its category."""
    if depth == 0 or rng.random() < 0.2:
        name, category = rng.choice(
            [
                ("CC0-1.0", Category.PUBLIC_DOMAIN),
                ("Apache-2.0 WITH LLVM-exception", Category.PERMISSIVE),
                ("GPL-2.0+ with Classpath-exception-2.0", Category.WEAK_COPYLEFT),
                ("GPL-3.0-or-later WITH Some-exception", Category.COPYLEFT),
                ("CC-BY-NC-SA-4.0", Category.RESTRICTED),
                ("DocumentRef-a:LicenseRef-b", Category.UNKNOWN),
            ]
        )
        return name, None, category
    operator = rng.choice(["AND", "OR"])
    operands = [_random_expression(rng, depth - 1) for _ in range(2)]
    texts = [
        f"({text})" if (operator, child_op) == ("AND", "OR") else text
        for text, child_op, _ in operands
    ]
    category = {"AND": max, "OR": min}[operator](operand[2] for operand in operands)
    return f" {operator} ".join(texts), operator, category


def test_expression_category_matches_source_tree():
    rng = random.Random(0)
    for _ in range(500):
        expression, _, category = _random_expression(rng, 4)
        assert _classify_expression(expression) == category, expression
    assert (
        _classify_expression("(" * 50_000 + "MIT" + ")" * 50_000) == Category.PERMISSIVE
    )


@pytest.mark.parametrize(
    "expression",
    [
        "",
        "()",
        "MIT AND",
        "OR MIT",
        "(MIT",
        "MIT)",
        "MIT OR OR ISC",
        "(MIT OR ISC) WITH x",
    ],
)
def test_rejects_malformed_expressions(expression):
    with pytest.raises(MalformedExpressionError):
        _classify_expression(expression)


def _random_expression_with_solutions(rng, license_ids, depth):
    """Return a fully parenthesized random expression and the license sets that satisfy it."""
    if depth == 0 or rng.random() < 0.2:
        return (license_id := rng.choice(license_ids)), [{license_id}]
    (left, left_sets), (right, right_sets) = (
        _random_expression_with_solutions(rng, license_ids, depth - 1) for _ in range(2)
    )
    if rng.random() < 0.5:
        return f"({left} OR {right})", left_sets + right_sets
    return f"({left} AND {right})", [a | b for a in left_sets for b in right_sets]


def test_policy_accepts_expression_if_any_solution_is_allowed():
    rng = random.Random(1)
    license_ids = ["CC0-1.0", "MIT", "MPL-2.0", "GPL-3.0-only", "LicenseRef-a"]
    for _ in range(500):
        expression, solutions = _random_expression_with_solutions(rng, license_ids, 3)
        allowed = set(rng.sample(license_ids, rng.randint(0, len(license_ids))))
        policy = LicensePolicy(allowed=allowed, denied=set(license_ids) - allowed)
        terms = evaluate(tokenize_expression(expression)[0], policy)
        assert policy.accepts(terms) == any(
            solution <= allowed for solution in solutions
        ), (expression, allowed)


def test_most_specific_policy_rule_takes_precedence(spark):
    rules = {
        "allowed": ["MPL", "GPL-2.0-only WITH Classpath-exception-2.0", "Zlib"],
        "denied": ["MPL-1.1", "GPL", "Apache", "zlib"],
    }
    expected = {
        f"{TAG} Apache-2.0 OR MPL-2.0": ("mpl-2.0", True),
        f"{TAG} Apache-2.0 AND MPL-2.0": ("apache-2.0", False),
        f"{TAG} MPL-1.1": ("mpl-1.1", False),
        f"{TAG} {rules['allowed'][1]}": (rules["allowed"][1].lower(), True),
        f"{TAG} Zlib": ("zlib", False),
        f"{TAG} MPL-2.0 WITH x AND": ("mpl-2.0 with x and", False),
        "Mozilla Public License 2.0, with parts under the Apache License": (
            "apache",
            False,
        ),
        "MIT License": ("mit", True),
        None: (None, None),
    }
    docs_df = documents(spark, list(enumerate(expected)))
    scanned_df = scan_licenses(docs_df, policy=LicensePolicy(**rules)).orderBy("doc_id")
    assert scanned_df.select("licence", "usable").collect() == list(expected.values())
    retained_texts = {row.text for row in filter_by_license(docs_df, **rules).collect()}
    assert retained_texts == {
        text for text, (_, usable) in expected.items() if usable is not False
    }
