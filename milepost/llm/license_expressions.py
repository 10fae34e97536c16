"""Licence expressions such as `(MIT OR GPL-2.0+ WITH Classpath-exception-2.0) AND CC-BY-4.0`, and what they demand."""

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from enum import IntEnum


class LicenseTerms(IntEnum):
    """Licence categories, ordered from least to most restrictive."""

    PUBLIC_DOMAIN = 0
    PERMISSIVE = 1
    WEAK_COPYLEFT = 2
    COPYLEFT = 3
    NON_COMMERCIAL = 4
    RESTRICTED = 5
    UNKNOWN = 6


# Terms of each licence family, keyed by SPDX identifier prefix.
FAMILIES = {
    "cc0": LicenseTerms.PUBLIC_DOMAIN,
    "unlicense": LicenseTerms.PUBLIC_DOMAIN,
    "public-domain": LicenseTerms.PUBLIC_DOMAIN,
    "mit": LicenseTerms.PERMISSIVE,
    "apache": LicenseTerms.PERMISSIVE,
    "bsd": LicenseTerms.PERMISSIVE,
    "bsl": LicenseTerms.PERMISSIVE,
    "isc": LicenseTerms.PERMISSIVE,
    "zlib": LicenseTerms.PERMISSIVE,
    "cc-by": LicenseTerms.PERMISSIVE,
    "lgpl": LicenseTerms.WEAK_COPYLEFT,
    "mpl": LicenseTerms.WEAK_COPYLEFT,
    "epl": LicenseTerms.WEAK_COPYLEFT,
    "gpl": LicenseTerms.COPYLEFT,
    "agpl": LicenseTerms.COPYLEFT,
    "gfdl": LicenseTerms.COPYLEFT,
    "cc-by-sa": LicenseTerms.COPYLEFT,
    "cc-by-nc": LicenseTerms.NON_COMMERCIAL,
    "cc-by-nd": LicenseTerms.RESTRICTED,
    "cc-by-nc-nd": LicenseTerms.RESTRICTED,
    "proprietary": LicenseTerms.RESTRICTED,
    "unknown": LicenseTerms.UNKNOWN,
}

# Prefixes of the SPDX exceptions that limit copyleft to the licensed work itself.
_LINKING_EXCEPTIONS = (
    "autoconf-",
    "bison-",
    "classpath-",
    "font-",
    "gcc-",
    "linux-syscall-",
    "llvm-",
)

IDENTIFIER = r"[A-Za-z0-9](?:[A-Za-z0-9.:-]*[A-Za-z0-9])?\+?"
_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_ATOM_PRECEDENCE = 4


@dataclass(frozen=True)
class Expression:
    """An evaluated expression. `binding` is the precedence of its outermost operator."""

    text: str
    terms: LicenseTerms
    families: frozenset[str]
    binding: int = _ATOM_PRECEDENCE

    def as_operand(self, operator: str) -> str:
        return self.text if self.binding >= _PRECEDENCE[operator] else f"({self.text})"


def single_license(identifier: str) -> Expression:
    """Build an expression for one lower-case licence identifier, resolving its family by longest prefix match."""
    stem = identifier.rstrip("+") + "-"
    family = max(
        (name for name in FAMILIES if stem.startswith(f"{name}-")),
        key=len,
        default="unknown",
    )
    return Expression(identifier, FAMILIES[family], frozenset([family]))


def combine(operator: str, operands: Iterable[Expression]) -> Expression:
    """Deduplicate and combine operands. `or` takes the least restrictive terms and `and` the most restrictive."""
    operands = list(dict.fromkeys(operands))
    if len(operands) == 1:
        return operands[0]
    return Expression(
        f" {operator.upper()} ".join(
            operand.as_operand(operator) for operand in operands
        ),
        (min if operator == "or" else max)(operand.terms for operand in operands),
        frozenset().union(*(operand.families for operand in operands)),
        _PRECEDENCE[operator],
    )


def evaluate(expression: str) -> Expression:
    """Parse and evaluate an expression, ignoring case. Raises ValueError if it is malformed."""
    # Accumulate the operands of a chain of the same operator and combine them once, so long chains take linear time.
    stack: list[tuple[str, list[Expression]]] = []
    for token in to_postfix(re.findall(rf"{IDENTIFIER}|\S", expression.lower())):
        if token not in _PRECEDENCE:
            stack.append(("and", [single_license(token)]))
            continue
        right = combine(*stack.pop())
        operator, operands = stack[-1]
        if token == operator:
            operands.append(right)
        elif token == "with":
            stack[-1] = ("and", [_with_exception(combine(operator, operands), right)])
        else:
            stack[-1] = (token, [combine(operator, operands), right])
    return combine(*stack.pop())


def to_postfix(tokens: Sequence[str]) -> list[str]:
    """Convert infix tokens to postfix with the shunting-yard algorithm. Precedence is `with` > `and` > `or`."""
    output, op_stack, expects_operand = [], [], True
    for token in tokens:
        if expects_operand and token == "(":
            op_stack.append(token)
        elif (
            expects_operand
            and token not in _PRECEDENCE
            and re.fullmatch(IDENTIFIER, token)
        ):
            output.append(token)
            expects_operand = False
        elif not expects_operand and (token in _PRECEDENCE or token == ")"):
            while (
                op_stack
                and op_stack[-1] != "("
                and _PRECEDENCE[op_stack[-1]] >= _PRECEDENCE.get(token, 0)
            ):
                output.append(op_stack.pop())
            if token != ")":
                op_stack.append(token)
                expects_operand = True
            elif op_stack:
                op_stack.pop()
            else:
                raise ValueError("a bracket is closed that was never opened")
        else:
            raise ValueError(f"unexpected {token!r}")
    if expects_operand or "(" in op_stack:
        raise ValueError("the expression is incomplete")
    return output + op_stack[::-1]


def _with_exception(base_license: Expression, exception: Expression) -> Expression:
    if (
        base_license.binding != _ATOM_PRECEDENCE
        or exception.binding != _ATOM_PRECEDENCE
    ):
        raise ValueError("WITH joins one licence and one exception")
    is_relaxed = (
        base_license.terms == LicenseTerms.COPYLEFT
        and exception.text.startswith(_LINKING_EXCEPTIONS)
    )
    terms = LicenseTerms.WEAK_COPYLEFT if is_relaxed else base_license.terms
    return Expression(
        f"{base_license.text} WITH {exception.text}",
        terms,
        base_license.families,
        _PRECEDENCE["with"],
    )
