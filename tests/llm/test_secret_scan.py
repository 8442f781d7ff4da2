"""All credentials in these tests are synthetic."""

import hashlib
import math
import random
import re
import uuid
from itertools import pairwise

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import array, col, expr, lit

from shelfscout.llm import queries, randomness
from shelfscout.llm.secret_scan import filter_random_tokens, scan_secrets
from tests.llm.samples import (
    to_multiset,
    documents,
    make_edge_case_documents,
    uses_python_workers,
)

SECRET_NAME_PATTERN = "password|passwd|secret|token|api_?key"
RULES = [
    ("assign", rf"""(?ai)({SECRET_NAME_PATTERN})["']? *[:=] *["']?([\w+/.=-]+)""", 6),
    ("access", r"()(AKIA[A-Z0-9]+)", 20),
    ("hex", r"()([0-9a-f]+)", 24),
]

FRAGMENTS = [
    *("token", "PassWord", "api_key", "APIKEY", "ſecret", "toKen", "passwd"),
    *(
        ":",
        "=",
        " = ",
        "'",
        '"',
        " ",
        "\n",
        "😀",
        "é",
        "abc",
        "AKIA",
        "MADEUP00",
        "0123456789ab",
    ),
]


def expected_base_result(doc_id, text):
    spans = sorted(
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, pattern, min_length) in enumerate(RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[2]) >= min_length
    )
    serialized_spans = ",".join(
        f"{kind}:{start}:{end}" for start, _, kind, end in spans
    )
    counts = (sum(span[2] == kind for span in spans) for kind, _, _ in RULES)
    return (
        doc_id,
        *counts,
        hashlib.sha256(serialized_spans.encode()).hexdigest(),
        serialized_spans,
    )


def collect_base_findings(result_df):
    for *leading_fields, spans in result_df.collect():
        yield *leading_fields, ",".join(
            span for span in spans.split(",") if not span.startswith("random")
        )


def test_base_spans_match_reference_on_edge_cases(spark, tmp_path):
    rng = random.Random(0)
    rows = [
        *make_edge_case_documents(),
        *((i, "".join(rng.choices(FRAGMENTS, k=60))) for i in range(400)),
        (
            500,
            f"token:token:abcdefg AKIA{'A' * 15} AKIA{'B' * 16} {'a' * 23} secret={'b' * 24}",
        ),
        (501, "😀 token=abcdef " * 5000),
    ]
    table = pa.table(list(map(list, zip(*rows))), ["doc_id", "text"])
    pq.write_table(
        table.append_column("secrets", table["text"]), tmp_path / "documents.parquet"
    )
    result_df = queries.secret_scan(spark, str(tmp_path))
    assert not uses_python_workers(result_df)
    assert to_multiset(collect_base_findings(result_df)) == to_multiset(
        expected_base_result(*row) for row in rows
    )


def test_sample_corpus_matches_reference(spark, corpus_folder, corpus_rows):
    result_df = queries.secret_scan(spark, corpus_folder)
    assert to_multiset(collect_base_findings(result_df)) == to_multiset(
        expected_base_result(*row) for row in corpus_rows
    )
    assert (
        result_df.filter("spans != '' AND n_assign + n_access + n_hex = 0").count() == 0
    )


def test_randomness_tests_flag_keys_and_ignore_non_random_tokens(spark):
    rng = random.Random(1)
    keys = [
        "".join(rng.choices(alphabet, k=length))
        for alphabet in randomness.ALPHABETS.values()
        for length in (24, 40, 200)
        for _ in range(20)
    ]
    non_random_tokens = [
        "donaudampfschifffahrtsgesellschaft",
        "AbstractSingletonProxyFactoryBean",
        "/usr/local/share/applications/editor",
        "MAXIMUM_NUMBER_OF_OPEN_CONNECTIONS",
        "0000000000000000000000000001",
        "0123456789abcdef0123456789abcdef",
        "-" * 40,
    ]
    rows = [
        (i, f"é see {token}.") for i, token in enumerate([*keys, *non_random_tokens])
    ]
    spans_df = scan_secrets(documents(spark, rows)).selectExpr(
        "doc_id", "inline(secrets)"
    )
    detected = {
        rows[i][1][start:end]
        for i, _, start, end in spans_df.filter("kind = 'random'").collect()
    }
    assert detected <= set(keys)
    assert len(detected) >= 0.97 * len(keys)


def test_detects_prefixed_keys_keys_in_urls_and_uuids(spark):
    rng = random.Random(2)

    def generate_key(alphabet_name):
        return "".join(rng.choices(randomness.ALPHABETS[alphabet_name], k=40))

    templates = {
        "key_{}": lambda: generate_key("base36"),
        "made_up-live-{}": lambda: generate_key("base64"),
        "https://example.org/api/hooks/{}": lambda: generate_key("base64url"),
        "id_{}": lambda: str(uuid.UUID(int=rng.getrandbits(128), version=4)),
    }
    cases = [
        (template, make_key())
        for template, make_key in templates.items()
        for _ in range(200)
    ]
    texts = [f"see {template.format(key)} now" for template, key in cases]
    spans_by_doc = dict(
        scan_secrets(documents(spark, list(enumerate(texts)))).collect()
    )
    detected_templates = [
        template
        for doc_id, (template, key) in enumerate(cases)
        if any(
            key in texts[doc_id][span.start : span.end] for span in spans_by_doc[doc_id]
        )
    ]
    assert min(map(detected_templates.count, templates)) >= 0.95 * 200


def reference_p_value(token, alphabet):
    def chi_squared_test(bins):
        expected = [len(token) * len(symbols) / len(alphabet) for symbols in bins]
        observed = [sum(map(token.count, symbols)) for symbols in bins]
        statistic = sum((obs - exp) ** 2 / exp for obs, exp in zip(observed, expected))
        dof = len(bins) - 1
        z = (math.cbrt(statistic / dof) - 1 + 2 / 9 / dof) / math.sqrt(2 / 9 / dof)
        return math.erfc(z / math.sqrt(2)) / 2

    classes = [
        matches
        for pattern in randomness.SYMBOL_CLASSES
        if (matches := re.findall(pattern, alphabet))
    ]
    p_values = [chi_squared_test(bins) for bins in (alphabet, classes) if len(bins) > 1]
    mean = (len(alphabet) - 1) / 2
    variance = (len(alphabet) ** 2 - 1) / 12
    products = [
        (a - mean) * (b - mean) for a, b in pairwise(map(alphabet.index, token))
    ]
    for total in (
        sum(math.copysign(1, product) for product in products),
        sum(products) / variance,
    ):
        p_values.append(math.erfc(abs(total) / math.sqrt(2 * len(products))))
    return min(min(p_values) * len(p_values), 1)


def test_p_values_match_reference(spark):
    rng, expected = random.Random(3), {}
    for alphabet in randomness.ALPHABETS.values():
        for length in range(0, 200, 10):
            # Include every symbol so the token cannot match a smaller alphabet.
            symbols = [
                *alphabet,
                *rng.choices(alphabet[: rng.randint(8, 64)], k=length),
            ]
            token = "".join(rng.sample(symbols, len(symbols)))
            expected[token] = reference_p_value(token, alphabet)
    tokens_df = spark.createDataFrame(pa.table({"token": list(expected)}))
    result_df = tokens_df.select("token", randomness.randomness_p_value(col("token")))
    assert dict(result_df.collect()) == pytest.approx(expected, abs=1e-6)


@pytest.mark.parametrize(
    ("token", "failing"),
    [
        ("7788" * 16, {"symbols", "classes"}),
        ("08192a3b4c5d6e7f" * 4, {"runs", "serial"}),
        (hashlib.sha256(b"made up").hexdigest(), set()),
    ],
)
def test_each_randomness_test_detects_its_target_pattern(spark, token, failing):
    token = lit(token)
    alphabet = lit(randomness.ALPHABETS["hex"])
    standardized = randomness.standardize_symbols(token, alphabet)
    p_values_df = spark.range(1).select(
        randomness.symbol_chi_squared_test(token, alphabet).alias("symbols"),
        randomness.class_chi_squared_test(token, alphabet).alias("classes"),
        randomness.runs_test(standardized).alias("runs"),
        randomness.serial_correlation_test(standardized).alias("serial"),
    )
    assert {
        name for name, p in p_values_df.first().asDict().items() if p < 0.001
    } == failing


@pytest.mark.parametrize(
    ("tokens", "surviving"),
    [
        ([(20, 0.009), (20, 0.008)], []),
        ([(20, 0.009), (20, 0.5)], [0.009, 0.5]),
        ([(20, 0.008), (180, 0.5)], [0.5]),
        ([(180, 0.008), (20, 0.5)], [0.008, 0.5]),
    ],
)
def test_step_up_procedure_favors_retaining_long_tokens(spark, tokens, surviving):
    struct_exprs = (
        f"named_struct('start', 0, 'end', {length}, 'p_value', {p}D)"
        for length, p in tokens
    )
    retained_tokens = filter_random_tokens(array(*map(expr, struct_exprs)), 0.01)
    assert spark.range(1).select(retained_tokens["p_value"]).first()[0] == surviving


def test_empty_table(spark):
    assert scan_secrets(documents(spark, [])).collect() == []
