"""Detect the license terms of each document in a single pass, without a shuffle.

A single Aho-Corasick automaton matches all notice phrases and SPDX tags against the normalized
text, ignoring case, punctuation and line breaks between words. The expression following a tag is
then parsed from the original text and evaluated by ``license_terms``.
"""

from __future__ import annotations

import math
import re
from collections.abc import Collection, Iterator, Mapping
from functools import partial
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    inline,
    lit,
    make_valid_utf8,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from shelfscout.llm import arrays, corpus, license_terms
from shelfscout.llm.license_terms import (
    Category,
    MalformedExpressionError,
    LicensePolicy,
    LicenseTerms,
)

# The three most common license phrases, normalized and mapped to their labels.
BASE_NOTICES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# License names and distinctive excerpts, mapped to their labels and known versions.
NAMED_LICENSES = {
    "general public license": ("gpl", "2.0", "3.0"),
    "gnu gpl": ("gpl", "2.0", "3.0"),
    "lesser general public license": ("lgpl", "2.1", "3.0"),
    "library general public license": ("lgpl", "2.0"),
    "affero general public license": ("agpl", "3.0"),
    "free documentation license": ("gfdl", "1.2", "1.3"),
    "mozilla public license": ("mpl", "1.1", "2.0"),
    "eclipse public license": ("epl", "1.0", "2.0"),
    "european union public license": ("eupl", "1.1", "1.2"),
    "open database license": ("odbl", "1.0"),
    "business source license": ("busl", "1.1"),
    "server side public license": ("sspl", "1.0"),
    "apache license": ("apache", "1.1", "2.0"),
    "boost software license": ("bsl", "1.0"),
    "mit license": ("mit",),
    "permission is hereby granted free of charge": ("mit",),
    "bsd license": ("bsd",),
    "bsd 2 clause": ("bsd-2-clause",),
    "bsd 3 clause": ("bsd-3-clause",),
    "redistribution and use in source and binary forms": ("bsd",),
    "isc license": ("isc",),
    "free and unencumbered software": ("unlicense",),
    "released into the public domain": ("public-domain",),
    "creative commons zero": ("cc0", "1.0"),
    "cc0 license": ("cc0",),
    "cc0 1 0": ("cc0-1.0",),
    "proprietary and confidential": ("proprietary",),
}

# Creative Commons conditions beyond attribution, mapped to their long-form spellings.
CC_CONDITIONS = {
    "": ("",),
    "sa": ("sharealike", "share alike"),
    "nd": ("noderivatives", "noderivs", "no derivatives"),
    "nc": ("noncommercial", "non commercial"),
    "nc sa": ("noncommercial sharealike", "non commercial share alike"),
    "nc nd": ("noncommercial noderivatives", "noncommercial noderivs"),
}
CC_VERSIONS = ("2.0", "2.5", "3.0", "4.0")

SPDX_TAG = "spdx license identifier"

# Confidence that each kind of finding is a license declaration. These are heuristics, not measured
# rates. A notice contained in a longer notice or in a tag is 'nested'.
CONFIDENCE_BY_KIND = {"tag": 0.99, "notice": 0.8, "malformed_tag": 0.5, "nested": 0.0}

SCAN_SCHEMA = (
    "n_words BIGINT, findings ARRAY<STRUCT<kind: STRING, phrase: STRING, labels: ARRAY<STRING>,"
    " word: BIGINT, start: BIGINT, end: BIGINT>>, category STRING, licence STRING, score DOUBLE,"
    " usable BOOLEAN"
)

# Words consist of digits, letters and non-ASCII bytes; every other byte maps to a space.
_NORMALIZATION_TABLE = bytes(
    c if c > 0x7F or chr(c).isalnum() else 0x20 for c in range(256)
).lower()
_COLON_PATTERN = re.compile(r"[ \t]*+:")


class Finding(NamedTuple):
    """A matched notice or tag, with its zero-based first ``word`` index and code point span."""

    kind: str
    phrase: str
    labels: list[str]
    word: int
    start: int
    end: int
    terms: LicenseTerms


def build_standard_notices() -> dict[str, str]:
    """Map each known phrase to its label, including versioned variants and British spellings."""
    licenses = dict(NAMED_LICENSES)
    for conditions, spellings in CC_CONDITIONS.items():
        short_name = f"cc by {conditions}".strip()
        for name in (
            short_name,
            *(f"creative commons attribution {s}".strip() for s in spellings),
        ):
            licenses[name] = (short_name.replace(" ", "-"), *CC_VERSIONS)
    notices = dict(BASE_NOTICES)
    for name, (label, *versions) in licenses.items():
        notices[name] = label
        for version in versions:
            for number in (version, version.removesuffix(".0")):
                for prefix in ("", "v", "v ", "version "):
                    notices[f"{name} {prefix}{number}"] = f"{label}-{version}"
    return notices | {
        name.replace("license", "licence"): notices[name] for name in notices
    }


def _normalize_words(text: str) -> str:
    """Normalize text to words with a space on each side, using one character per UTF-8 byte."""
    return b" ".join(
        [b"", *text.encode().translate(_NORMALIZATION_TABLE).split(), b""]
    ).decode("latin-1")


def _build_automaton(notices: Mapping[str, str]) -> ahocorasick.Automaton:
    """Build an automaton that emits each match's normalized phrase and label (None for tags)."""
    automaton = ahocorasick.Automaton()
    for phrase, label in {**notices, SPDX_TAG: None}.items():
        if not (normalized := _normalize_words(phrase)).strip(" "):
            raise ValueError(f"The notice {phrase!r} has no words.")
        automaton.add_word(
            normalized, (normalized[1:-1].encode("latin-1").decode(), label)
        )
    automaton.make_automaton()
    return automaton


def _word_spans(text: str) -> np.ndarray:
    """Return the start and end offsets of each word, in code points."""
    normalized = np.frombuffer(_NORMALIZATION_TABLE, np.uint8)[
        np.minimum(arrays.code_points(text), 0xFF)
    ]
    return np.flatnonzero(
        np.diff(normalized != 0x20, prepend=False, append=False)
    ).reshape(-1, 2)


def _parse_spdx_tag(
    text: str, word_index: int, start: int, expression_start: int, policy: LicensePolicy
) -> Finding:
    tokens, end = license_terms.tokenize_expression(text, expression_start)
    try:
        kind, terms = "tag", license_terms.evaluate(tokens, policy)
    except MalformedExpressionError:
        kind, terms = "malformed_tag", LicenseTerms(Category.UNKNOWN, " ".join(tokens))
    return Finding(
        kind,
        SPDX_TAG,
        license_terms.extract_licenses(tokens),
        word_index,
        start,
        end,
        terms,
    )


def _iter_findings(
    automaton: ahocorasick.Automaton, policy: LicensePolicy, text: str, normalized: str
) -> Iterator[Finding]:
    spans, offset, words_seen = None, 0, 0
    for match_end, (phrase, label) in automaton.iter(normalized):
        spans = _word_spans(text) if spans is None else spans
        offset, words_seen = match_end, words_seen + normalized.count(
            " ", offset, match_end
        )
        word_index = words_seen - phrase.count(" ") - 1
        start = int(spans[word_index, 0])
        end = int(spans[words_seen - 1, 1])
        if label is not None:
            terms = license_terms.resolve_terms(label)
            yield Finding("notice", phrase, [label], word_index, start, end, terms)
        elif colon := _COLON_PATTERN.match(text, end):
            yield _parse_spdx_tag(text, word_index, start, colon.end(), policy)


def _mark_nested_findings(findings: Iterator[Finding]) -> Iterator[Finding]:
    """Sort findings by start and mark nested ones, so 'CC BY' inside 'CC BY-NC' is ignored."""
    max_end = 0
    for finding in sorted(findings, key=lambda f: (f.start, -f.end)):
        yield finding._replace(kind="nested") if finding.end <= max_end else finding
        max_end = max(max_end, finding.end)


def _scan(automaton: ahocorasick.Automaton, policy: LicensePolicy, text: str) -> dict:
    normalized = _normalize_words(text)
    findings = list(
        _mark_nested_findings(_iter_findings(automaton, policy, text, normalized))
    )
    declarations = {(f.kind, f.terms) for f in findings if f.kind != "nested"}
    declared_terms = [terms for _, terms in declarations]
    # When a license is also present, 'all rights reserved' is just copyright boilerplate.
    licenses = [terms for terms in declared_terms if terms.licence != "reserved"]
    strictest = max(licenses or declared_terms, key=policy.burden, default=None)
    return {
        "n_words": normalized.count(" ") - 1,
        "findings": [finding._asdict() for finding in findings],
        "category": strictest and strictest.category.name.lower(),
        "licence": strictest and strictest.licence,
        "score": 1.0
        - math.prod(1 - CONFIDENCE_BY_KIND[kind] for kind, _ in declarations),
        "usable": strictest and policy.accepts(strictest),
    }


def detect_license_terms(
    text: Column,
    notices: Mapping[str, str] | None = None,
    policy: LicensePolicy = LicensePolicy(),
) -> Column:
    """Return a struct column of detected license terms; ``notices`` maps extra phrases to labels.

    ``findings`` lists every match, including overlaps, with its ``kind``, ``phrase``, ``labels``,
    first ``word`` and span. All declarations in a text apply together, so ``category`` and
    ``licence`` come from the most restrictive one under ``policy``, and ``usable`` indicates
    whether the policy accepts it. All three are null if nothing is declared. ``score`` is the
    confidence, from 0 to 1, that the text declares any terms. Invalid UTF-8 bytes count as letters.
    """
    phrases = build_standard_notices() | dict(notices or {})
    result_type = to_arrow_type(StructType.fromDDL(SCAN_SCHEMA))

    @arrow_udf(SCAN_SCHEMA)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scan_text = partial(_scan, _build_automaton(phrases), policy)
        for texts in batches:
            yield pa.array(
                [scan_text(value.as_py() or "") for value in texts], result_type
            )

    return scan(make_valid_utf8(text))


def scan_licenses(
    docs: DataFrame,
    notices: Mapping[str, str] | None = None,
    policy: LicensePolicy = LicensePolicy(),
) -> DataFrame:
    """Return ``doc_id`` and the ``detect_license_terms`` fields for each row, including duplicates.

    Null or empty text has no words, no findings and a score of 0. Long text is not truncated.
    Other columns are dropped, and empty input produces an empty result.
    """
    scan = detect_license_terms(corpus.text(), notices, policy).alias("scan")
    return docs.select(corpus.doc_id(), scan).select("doc_id", "scan.*")


def filter_by_license(
    docs: DataFrame,
    strictest: Category = Category.PERMISSIVE,
    keep_unstated: bool = True,
    allowed: Collection[str] = (),
    denied: Collection[str] = (),
) -> DataFrame:
    """Keep rows whose license is no more restrictive than ``strictest``, preserving all columns.

    ``allowed`` and ``denied`` override that limit as in ``LicensePolicy``. If a text offers a
    choice of licenses, one acceptable option is enough. Null or empty text declares no terms.
    """
    terms = detect_license_terms(
        corpus.text(), policy=LicensePolicy(strictest, allowed, denied)
    )
    return (
        docs.select(struct("*").alias("row"), inline(array(terms)))
        .where(coalesce("usable", lit(keep_unstated)))
        .select("row.*")
    )
