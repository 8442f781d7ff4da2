"""License classification, acceptance policies and SPDX expression evaluation."""

from __future__ import annotations

import re
from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass
from enum import IntEnum
from typing import NamedTuple


class Category(IntEnum):
    """License categories, ordered from least to most restrictive."""

    PUBLIC_DOMAIN = 0
    PERMISSIVE = 1
    WEAK_COPYLEFT = 2
    COPYLEFT = 3
    RESTRICTED = 4
    UNKNOWN = 5
    PROPRIETARY = 6


# Lowercase SPDX identifiers without versions. 'reserved' means no rights are granted.
LICENSE_FAMILIES = {
    Category.PUBLIC_DOMAIN: ("cc0", "unlicense", "0bsd", "pddl", "public-domain"),
    Category.PERMISSIVE: (
        *(
            "mit",
            "apache",
            "bsd",
            "bsd-2-clause",
            "bsd-3-clause",
            "isc",
            "zlib",
            "bsl",
            "psf",
        ),
        *("cc-by", "odc-by"),
    ),
    Category.WEAK_COPYLEFT: ("lgpl", "mpl", "epl", "cddl"),
    Category.COPYLEFT: ("gpl", "agpl", "gfdl", "eupl", "odbl", "cc-by-sa"),
    Category.RESTRICTED: (
        "cc-by-nc",
        "cc-by-nd",
        "cc-by-nc-sa",
        "cc-by-nc-nd",
        "busl",
        "sspl",
    ),
    Category.PROPRIETARY: ("reserved", "proprietary"),
}

# SPDX exceptions that allow linking to copyleft work without inheriting its license.
LINKING_EXCEPTIONS = (
    "classpath-exception",
    "gcc-exception",
    "bison-exception",
    "autoconf-exception",
    "font-exception",
    "linux-syscall-note",
)

# Operator precedence; higher values bind more tightly.
PRECEDENCE = {"or": 1, "and": 2, "with": 3}

_CATEGORY_BY_FAMILY = {
    family: category
    for category in LICENSE_FAMILIES
    for family in LICENSE_FAMILIES[category]
}
_VERSION_PATTERN = re.compile(r"(-[0-9.]++)?(-only|-or-later|\+)?$")
_EXCEPTION_PATTERN = re.compile(r" with [^ ]++$")
_IDENTIFIER_PATTERN = r"[a-z0-9]++(?:[.-][a-z0-9]++)*+"
_TOKEN_PATTERN = re.compile(
    rf"[ \t]*+([()]|(?:documentref-{_IDENTIFIER_PATTERN}:)?{_IDENTIFIER_PATTERN}\+?)",
    re.ASCII | re.IGNORECASE,
)


class MalformedExpressionError(ValueError):
    """Raised for a missing operand or parenthesis, or WITH applied to a compound expression."""


class LicenseTerms(NamedTuple):
    """The category and determining license of an expression's least restrictive option."""

    category: Category
    licence: str


def license_family(identifier: str) -> str:
    """Strip the version from an identifier, e.g. 'gpl-2.0-or-later' becomes 'gpl'."""
    return identifier[: _VERSION_PATTERN.search(identifier).start()]


@dataclass(frozen=True)
class LicensePolicy:
    """A policy that accepts categories up to ``strictest``, with allowlist and denylist overrides.

    ``allowed`` and ``denied`` entries are case-insensitive and name a family such as 'GPL', a
    license such as 'GPL-2.0-only' or a license 'WITH' an exception. The most specific rule takes
    precedence, and ``denied`` wins ties.
    """

    strictest: Category = Category.PERMISSIVE
    allowed: Collection[str] = ()
    denied: Collection[str] = ()

    def accepts(self, terms: LicenseTerms) -> bool:
        """Return whether the policy permits these terms."""
        license_id = _EXCEPTION_PATTERN.sub("", terms.licence)
        for name in (terms.licence, license_id, license_family(license_id)):
            if name in map(str.lower, self.denied):
                return False
            if name in map(str.lower, self.allowed):
                return True
        return terms.category <= self.strictest

    def burden(self, terms: LicenseTerms) -> tuple[bool, LicenseTerms]:
        """Return a sort key for increasing restrictiveness, with rejected terms last."""
        return not self.accepts(terms), terms


def resolve_terms(operand: str | LicenseTerms) -> LicenseTerms:
    """Look up the terms of a license identifier, or return already evaluated terms unchanged."""
    if isinstance(operand, LicenseTerms):
        return operand
    return LicenseTerms(
        _CATEGORY_BY_FAMILY.get(license_family(operand), Category.UNKNOWN), operand
    )


def tokenize_expression(text: str, start: int = 0) -> tuple[list[str], int]:
    """Return the lowercase tokens and end offset of the expression at ``start``.

    Tokenization stops at the end of the line, at an unsupported character such as a comment
    terminator, or where a word follows a complete operand with no operator between them.
    """
    tokens, after_operand = [], False
    while match := _TOKEN_PATTERN.match(text, start):
        token = match[1].lower()
        if after_operand and token != ")" and token not in PRECEDENCE:
            break
        tokens.append(token)
        start = match.end()
        after_operand = token != "(" and token not in PRECEDENCE
    return tokens, start


def extract_licenses(tokens: list[str]) -> list[str]:
    """Return the license identifiers in an expression, excluding exceptions."""
    return [
        token
        for prev_token, token in zip(["(", *tokens], tokens)
        if prev_token != "with" and token not in ("(", ")", *PRECEDENCE)
    ]


def to_postfix(tokens: Iterable[str]) -> Iterator[str]:
    """Convert infix tokens to postfix order using Dijkstra's shunting-yard algorithm."""
    operator_stack, expects_operand = [], True
    for token in tokens:
        if expects_operand == (token == ")" or token in PRECEDENCE):
            raise MalformedExpressionError(f"{token!r} is out of place.")
        expects_operand = token == "(" or token in PRECEDENCE
        if token == "(":
            operator_stack.append(token)
        elif token == ")":
            while operator_stack and operator_stack[-1] != "(":
                yield operator_stack.pop()
            if not operator_stack:
                raise MalformedExpressionError(
                    "A bracket is closed that was never opened."
                )
            operator_stack.pop()
        elif token in PRECEDENCE:
            while (
                operator_stack
                and PRECEDENCE.get(operator_stack[-1], 0) >= PRECEDENCE[token]
            ):
                yield operator_stack.pop()
            operator_stack.append(token)
        else:
            yield token
    if expects_operand or "(" in operator_stack:
        raise MalformedExpressionError("The expression ends too early.")
    yield from reversed(operator_stack)


def _apply_exception(
    license_id: str | LicenseTerms, exception: str | LicenseTerms
) -> LicenseTerms:
    if isinstance(license_id, LicenseTerms) or isinstance(exception, LicenseTerms):
        raise MalformedExpressionError("WITH joins one licence and one exception.")
    category = resolve_terms(license_id).category
    if (
        category == Category.COPYLEFT
        and license_family(exception) in LINKING_EXCEPTIONS
    ):
        category = Category.WEAK_COPYLEFT
    return LicenseTerms(category, f"{license_id} with {exception}")


def evaluate(
    tokens: Iterable[str], policy: LicensePolicy = LicensePolicy()
) -> LicenseTerms:
    """Evaluate an SPDX expression: OR takes the less restrictive operand, AND the stricter one."""
    operands: list[str | LicenseTerms] = []
    for token in to_postfix(tokens):
        if token not in PRECEDENCE:
            operands.append(token)
            continue
        right, left = operands.pop(), operands.pop()
        if token == "with":
            operands.append(_apply_exception(left, right))
        else:
            choose = min if token == "or" else max
            operands.append(
                choose(resolve_terms(left), resolve_terms(right), key=policy.burden)
            )
    return resolve_terms(operands.pop())
