"""License families, their notice phrases, and evaluation of SPDX license expressions."""

import re
from collections.abc import Iterator
from typing import NamedTuple

# Permissiveness of each license family, from 0 to 1. Used to rank documents; not legal advice.
OPENNESS_SCORES = {
    "public-domain": 1.0,
    "mit": 0.9,
    "bsd": 0.9,
    "isc": 0.9,
    "zlib": 0.9,
    "apache": 0.9,
    "cc-by": 0.8,
    "mpl": 0.7,
    "epl": 0.7,
    "lgpl": 0.6,
    "cc-by-sa": 0.6,
    "gfdl": 0.6,
    "gpl": 0.4,
    "agpl": 0.3,
    "unknown": 0.2,
    "cc-by-nc": 0.1,
    "cc-by-nd": 0.1,
    "proprietary": 0.0,
}

# Added to the openness score of a license that has an exception, such as a linking exception.
EXCEPTION_BONUS = 0.1

# Lowercase notice phrases mapped to license families. Base notices are reported even inside longer matches.
BASE_NOTICES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}
NOTICES = {
    **BASE_NOTICES,
    "mit licence": "mit",
    "permission is hereby granted free of charge": "mit",
    "apache licence": "apache",
    "general public licence": "gpl",
    "gnu gpl": "gpl",
    "lesser general public license": "lgpl",
    "library general public license": "lgpl",
    "affero general public license": "agpl",
    "gnu free documentation license": "gfdl",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "isc license": "isc",
    "zlib license": "zlib",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "cc by": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "creative commons attribution": "cc-by",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution noderivatives": "cc-by-nd",
    "cc0 1 0": "public-domain",
    "into the public domain": "public-domain",
    "all rights reserved": "proprietary",
}

# Lowercase SPDX identifier prefixes mapped to license families.
IDENTIFIER_FAMILIES = {
    **{family: family for family in OPENNESS_SCORES},
    "0bsd": "bsd",
    "cc0": "public-domain",
    "unlicense": "public-domain",
}

_PRECEDENCE = {"or": 1, "and": 2, "with": 3}


class LicenseTerms(NamedTuple):
    """The license families in an expression and the openness score of its most permissive option."""

    families: frozenset[str]
    openness: float


def get_license_family(identifier: str) -> str:
    """Return the license family for the longest known prefix of an identifier such as ``cc-by-nc-4.0``."""
    parts = identifier.rstrip("+").split("-", 3)
    prefixes = ("-".join(parts[:count]) for count in range(len(parts), 0, -1))
    return next(
        (
            IDENTIFIER_FAMILIES[prefix]
            for prefix in prefixes
            if prefix in IDENTIFIER_FAMILIES
        ),
        "unknown",
    )


def evaluate_spdx_expression(expression: str) -> LicenseTerms:
    """Evaluate a case-insensitive SPDX license expression.

    OR takes the higher openness of its operands and AND the lower. WITH has the highest precedence and OR the lowest.

    Raises:
        ValueError: If the expression is malformed.
    """

    def to_terms(operand: str | LicenseTerms) -> LicenseTerms:
        if isinstance(operand, LicenseTerms):
            return operand
        return LicenseTerms(
            frozenset([get_license_family(operand)]),
            OPENNESS_SCORES[get_license_family(operand)],
        )

    stack: list[str | LicenseTerms] = []
    for token in _to_postfix(re.findall(r"[()]|[^\s()]+", expression.lower())):
        if token not in _PRECEDENCE:
            stack.append(token)
            continue
        right, left = stack.pop(), stack.pop()
        if token != "with":
            left = to_terms(left)
            right = to_terms(right)
            combine = max if token == "or" else min
            stack.append(
                LicenseTerms(
                    left.families | right.families,
                    combine(left.openness, right.openness),
                )
            )
        elif isinstance(left, str) and isinstance(right, str):
            stack.append(
                LicenseTerms(
                    to_terms(left).families,
                    min(1.0, to_terms(left).openness + EXCEPTION_BONUS),
                )
            )
        else:
            raise ValueError("WITH must stand between a licence and an exception")
    return to_terms(stack.pop())


def _to_postfix(tokens: list[str]) -> Iterator[str]:
    """Convert infix tokens to postfix order with the shunting-yard algorithm."""
    operator_stack, expects_operand = [], True
    for token in tokens:
        if expects_operand == (token in _PRECEDENCE or token == ")"):
            raise ValueError(f"unexpected {token!r}")
        if token == "(":
            operator_stack.append(token)
        elif token == ")":
            while operator_stack and operator_stack[-1] != "(":
                yield operator_stack.pop()
            if not operator_stack:
                raise ValueError("unexpected ')'")
            operator_stack.pop()
        elif token in _PRECEDENCE:
            while (
                operator_stack
                and _PRECEDENCE.get(operator_stack[-1], 0) >= _PRECEDENCE[token]
            ):
                yield operator_stack.pop()
            operator_stack.append(token)
        else:
            yield token
        expects_operand = token in _PRECEDENCE or token == "("
    if expects_operand or "(" in operator_stack:
        raise ValueError("unexpected end")
    yield from reversed(operator_stack)
