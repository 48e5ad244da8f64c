"""Parse and evaluate arithmetic formulas stored as data.

Each formula is parsed once, on an executor, into its operand names and a postfix program. Spark
then evaluates the programs as a column expression, so a single query plan handles any number of
formulas and the formula table is never collected to the driver.
"""

import re
from collections.abc import Callable, Iterable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from marketloom.functions.columns import ColumnOrName
from marketloom.functions.numbers import UNSIGNED_NUMBER_PATTERN
from marketloom.functions.text import TRIMMED_CHARACTERS

# A postfix instruction: an operator, a constant, or an operand index.
Step = tuple[str, float | None]
CONSTANT, OPERAND = "constant", "operand"
PRECEDENCE = {"(": 0, "+": 1, "-": 1, "*": 2, "/": 2, "negate": 3}
SMALLEST_DIVISOR = 1e-10


def read_arithmetic(
    text: str, signs: Mapping[str, str] | None = None
) -> tuple[list[str], list[Step]]:
    """Parse a formula into its distinct operand names and a postfix program. Raises ``ValueError`` if malformed.

    Any non-numeric text between operators is an operand name. Parentheses opened inside a name are
    part of that name, along with their contents. ``signs`` maps additional characters to operators.
    """
    operand_indices: dict[str, int] = {}

    def parse_term(token: str) -> Step:
        if re.fullmatch(UNSIGNED_NUMBER_PATTERN, token):
            return CONSTANT, float(token)
        return OPERAND, operand_indices.setdefault(token, len(operand_indices))

    program = list(_to_postfix(_tokenize(text, signs or {}), parse_term))
    return list(operand_indices), program


def compile_formula(
    text: ColumnOrName,
    parser: Callable[[str], tuple[list[str], list[Step]]] = read_arithmetic,
) -> Column:
    """Compile a formula to a struct of ``operands`` and ``program``, with any ``parser`` error in ``problem``."""
    schema = StructType.fromDDL(
        "operands array<string>, program array<struct<action: string, number: double>>, problem string"
    )

    def try_parse(formula: str) -> tuple:
        try:
            return *parser(formula), None
        except ValueError as error:
            return None, None, str(error)

    @F.arrow_udf(schema)
    def parse_formulas(formulas: pa.Array) -> pa.Array:
        return pa.array(
            list(map(try_parse, formulas.to_pylist())), to_arrow_type(schema)
        )

    return parse_formulas(text)


def evaluate_formula(program: ColumnOrName, operands: ColumnOrName) -> Column:
    """Evaluate a program against an array of operand values; return null for a null operand or near-zero divisor."""

    def apply_step(stack: Column, step: Column) -> Column:
        right, left = F.get(stack, 0), F.get(stack, 1)
        result = (
            F.when(step.action == CONSTANT, step.number)
            .when(step.action == OPERAND, F.get(operands, step.number.cast("int")))
            .when(step.action == "+", left + right)
            .when(step.action == "-", left - right)
            .when(step.action == "*", left * right)
            .when(F.abs(right) >= SMALLEST_DIVISOR, left / right)
        )
        remaining = F.when(step.number.isNotNull(), stack).otherwise(
            F.slice(stack, 3, F.size(stack))
        )
        return F.concat(F.array(result), remaining)

    return F.get(F.aggregate(program, F.array().cast("array<double>"), apply_step), 0)


def _tokenize(text: str, signs: Mapping[str, str]) -> Iterator[str]:
    token, depth = "", 0
    for pos, character in enumerate(text):
        symbol = signs.get(character, character)
        in_exponent = character in "+-" and re.fullmatch(
            UNSIGNED_NUMBER_PATTERN, token + text[pos : pos + 2]
        )
        if depth or in_exponent or symbol not in "+-*/()" or (symbol == "(" and token):
            depth += (character == "(") - (character == ")")
            token = (token + character).lstrip(TRIMMED_CHARACTERS)
            continue
        if token:
            yield token.rstrip(TRIMMED_CHARACTERS)
        token = ""
        yield symbol
    if depth:
        raise ValueError("a parenthesis in a name is not closed")
    if token:
        yield token.rstrip(TRIMMED_CHARACTERS)


def _to_postfix(
    tokens: Iterable[str], parse_term: Callable[[str], Step]
) -> Iterator[Step]:
    """Convert infix tokens to postfix using Dijkstra's shunting-yard algorithm."""
    operator_stack, expects_term = [], True

    def pop_operators(min_precedence: int) -> Iterator[Step]:
        while operator_stack and PRECEDENCE[operator_stack[-1]] >= min_precedence:
            operator = operator_stack.pop()
            yield from (
                [(CONSTANT, -1.0), ("*", None)]
                if operator == "negate"
                else [(operator, None)]
            )

    for token in tokens:
        match expects_term, token:
            case True, "+":
                pass
            case True, "-" | "(":
                operator_stack.append("negate" if token == "-" else token)
            case True, _ if token not in ("*", "/", ")"):
                yield parse_term(token)
                expects_term = False
            case False, "+" | "-" | "*" | "/":
                yield from pop_operators(PRECEDENCE[token])
                operator_stack.append(token)
                expects_term = True
            case False, ")" if "(" in operator_stack:
                yield from pop_operators(1)
                operator_stack.pop()
            case _:
                raise ValueError(f"unexpected {token!r}")
    if expects_term or "(" in operator_stack:
        raise ValueError("the formula ends too early")
    yield from pop_operators(1)
