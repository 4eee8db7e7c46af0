"""Parse and evaluate licence expressions such as ``MIT OR GPL-2.0+ WITH Classpath-exception-2.0``.

The syntax is that of SPDX: WITH binds more tightly than AND, and AND more tightly than OR.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass, field

PRECEDENCE = {"or": 1, "and": 2, "with": 3}
# Fraction of a license's restrictions that an exception removes.
EXCEPTION_BONUS = 0.25
# OR allows choosing the more permissive operand, while AND imposes the more restrictive one.
OPERATIONS = {
    "or": max,
    "and": min,
    "with": lambda score, _: score + EXCEPTION_BONUS * (1 - score),
}
TOKEN_PATTERN = re.compile(r"[()]|[a-z0-9](?:[a-z0-9.:-]*[a-z0-9])?\+?|\S")


@dataclass(frozen=True)
class Expression:
    """A parsed license expression: its infix and postfix tokens and its end offset in the input."""

    infix: tuple[str, ...]
    postfix: tuple[str, ...]
    end: int = field(default=0, compare=False)

    @classmethod
    def of(cls, label: str) -> "Expression":
        """Create an expression for a single license."""
        return cls((label,), (label,))

    @classmethod
    def parse(cls, line: str, to_label: Callable[[str], str] = str) -> "Expression":
        """Parse the expression at the start of ``line`` using the shunting-yard algorithm.

        Parsing stops at the first token that cannot continue the expression, such as a comment
        terminator. Raises ValueError if the expression is incomplete at that point.
        """
        infix = []
        output = []
        operator_stack = []
        expects_operand = True
        depth = 0
        end = 0
        for match in TOKEN_PATTERN.finditer(line.lower()):
            token = match[0]
            is_identifier = (
                token.isascii() and token[0].isalnum() and token not in PRECEDENCE
            )
            if expects_operand and token == "(":
                operator_stack.append(token)
                depth += 1
            elif expects_operand and is_identifier:
                token, expects_operand = to_label(token), False
                output.append(token)
            elif not expects_operand and token in PRECEDENCE:
                while (
                    operator_stack
                    and PRECEDENCE.get(operator_stack[-1], 0) >= PRECEDENCE[token]
                ):
                    output.append(operator_stack.pop())
                operator_stack.append(token)
                expects_operand = True
            elif not expects_operand and token == ")" and depth:
                while (operator := operator_stack.pop()) != "(":
                    output.append(operator)
                depth -= 1
            else:
                break
            infix.append(token)
            end = match.end()
        if expects_operand or depth:
            raise ValueError("incomplete licence expression")
        return cls(tuple(infix), (*output, *reversed(operator_stack)), end)

    @property
    def labels(self) -> set[str]:
        """The licenses and exceptions referenced by the expression."""
        return set(self.postfix) - PRECEDENCE.keys()

    def freedom(self, score_license: Callable[[str], float]) -> float:
        """Compute the expression's permissiveness, from 0 to 1, from its per-license scores."""
        stack = []
        for token in self.postfix:
            if token in OPERATIONS:
                right = stack.pop()
                stack.append(OPERATIONS[token](stack.pop(), right))
            else:
                stack.append(score_license(token))
        return stack.pop()

    def text(self, within_and: bool = False) -> str:
        """Format the expression, parenthesizing a top-level OR if ``within_and`` is set."""
        joined = " ".join(
            token.upper() if token in PRECEDENCE else token for token in self.infix
        )
        formatted = joined.replace("( ", "(").replace(" )", ")")
        return (
            f"({formatted})" if within_and and self.postfix[-1] == "or" else formatted
        )
