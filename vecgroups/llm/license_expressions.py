"""Licence expressions such as ``(MIT OR GPL-2.0+ WITH Classpath-exception-2.0) AND ISC``."""

import re
import sys
from collections.abc import Iterator, Mapping
from enum import IntEnum
from typing import NamedTuple


class LicenseTerms(IntEnum):
    """Categories of license terms, ordered from least to most restrictive."""

    PUBLIC_DOMAIN = 0
    PERMISSIVE = 1
    WEAK_COPYLEFT = 2
    COPYLEFT = 3
    UNKNOWN = 4
    RESTRICTED = 5


# Terms for each license family. Labels are assigned to families by longest prefix match.
LICENSE_FAMILIES = {
    **dict.fromkeys(
        ["cc0", "unlicense", "0bsd", "wtfpl", "public-domain"],
        LicenseTerms.PUBLIC_DOMAIN,
    ),
    **dict.fromkeys(
        ["mit", "apache", "bsd", "isc", "zlib", "bsl", "psf", "python", "cc-by"],
        LicenseTerms.PERMISSIVE,
    ),
    **dict.fromkeys(
        ["lgpl", "mpl", "epl", "cddl", "artistic"], LicenseTerms.WEAK_COPYLEFT
    ),
    **dict.fromkeys(
        ["gpl", "agpl", "gfdl", "eupl", "odbl", "cc-by-sa"], LicenseTerms.COPYLEFT
    ),
    **dict.fromkeys(
        ["cc-by-nc", "cc-by-nd", "busl", "sspl", "all-rights-reserved"],
        LicenseTerms.RESTRICTED,
    ),
}
# License exceptions that allow a copyleft work to be linked into other works.
LINKING_EXCEPTIONS = (
    "classpath-exception",
    "gcc-exception",
    "llvm-exception",
    "linux-syscall-note",
)

_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_TOKEN = re.compile(r"[ \t]*([()]|[a-z0-9](?:[a-z0-9.:-]*[a-z0-9])?\+?)")
_REDUNDANT_SUFFIX = re.compile(r"(\.0)?(-only|-or-later|\+)?$")


class LicenseExpression(NamedTuple):
    """An expression's license labels and the least restrictive terms that satisfy it."""

    labels: frozenset[str]
    terms: LicenseTerms


def normalize_license_id(identifier: str) -> str:
    """Strip version qualifiers from a license id, e.g. ``gpl-3.0-or-later`` becomes ``gpl-3``."""
    return _REDUNDANT_SUFFIX.sub("", identifier, count=1)


def get_license_terms(
    label: str, families: Mapping[str, LicenseTerms] = LICENSE_FAMILIES
) -> LicenseTerms:
    """Return the terms of the label's license family, or ``UNKNOWN`` if no family matches."""
    matching_families = (
        family for family in families if f"{label}-".startswith(f"{family}-")
    )
    return families.get(
        max(matching_families, key=len, default=None), LicenseTerms.UNKNOWN
    )


def evaluate_expression(
    text: str,
    start: int = 0,
    end: int = sys.maxsize,
    families: Mapping[str, LicenseTerms] = LICENSE_FAMILIES,
) -> LicenseExpression:
    """Evaluate the lowercase expression at the start of ``text[start:end]``; raise ``ValueError`` if malformed.

    ``or`` takes the less restrictive terms and ``and`` the more restrictive. ``with`` a linking exception downgrades
    copyleft to weak copyleft. Parsing stops at the end of the line or at the first unexpected token.
    """

    def resolve_operand(operand: str | LicenseExpression) -> LicenseExpression:
        if isinstance(operand, LicenseExpression):
            return operand
        return LicenseExpression(
            frozenset([normalize_license_id(operand)]),
            get_license_terms(normalize_license_id(operand), families),
        )

    stack: list[str | LicenseExpression] = []
    for token in _to_postfix(text, start, end):
        if token not in _PRECEDENCE:
            stack.append(token)
            continue
        right, left = stack.pop(), stack.pop()
        if token == "with":
            if not (isinstance(left, str) and isinstance(right, str)):
                raise ValueError("'with' joins one licence and one exception")
            labels, terms = resolve_operand(left)
            exception_applies = terms == LicenseTerms.COPYLEFT and right.startswith(
                LINKING_EXCEPTIONS
            )
            stack.append(
                LicenseExpression(
                    labels, LicenseTerms.WEAK_COPYLEFT if exception_applies else terms
                )
            )
        else:
            left = resolve_operand(left)
            right = resolve_operand(right)
            combine_terms = min if token == "or" else max
            stack.append(
                LicenseExpression(
                    left.labels | right.labels, combine_terms(left.terms, right.terms)
                )
            )
    return resolve_operand(stack.pop())


def _to_postfix(text: str, position: int, end: int) -> Iterator[str]:
    """Yield the expression's tokens in postfix order using the shunting-yard algorithm."""
    operator_stack = []
    depth = 0
    expect_operand = True
    while match := _TOKEN.match(text, position, end):
        token, position = match[1], match.end()
        if expect_operand and token == "(":
            operator_stack.append(token)
            depth += 1
        elif expect_operand and token != ")" and token not in _PRECEDENCE:
            expect_operand = False
            yield token
        elif not expect_operand and token in _PRECEDENCE:
            while (
                operator_stack
                and _PRECEDENCE.get(operator_stack[-1], 0) >= _PRECEDENCE[token]
            ):
                yield operator_stack.pop()
            operator_stack.append(token)
            expect_operand = True
        elif not expect_operand and token == ")" and depth:
            yield from iter(operator_stack.pop, "(")
            depth -= 1
        else:
            break
    if expect_operand or depth:
        raise ValueError("a licence or a closing parenthesis is missing")
    yield from reversed(operator_stack)
