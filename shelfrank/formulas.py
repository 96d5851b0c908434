"""Compile buyer-defined filter formulas from Python syntax to Spark SQL.

    (cpu_benchmark + coalesce(gpu_benchmark, 0)) / price >= 8
    matches(model, 'UX 1[345]-') and not panel == 'TN' and brand not in ('Acer', 'MSI')
    number(spec('autonomie_max')) >= 7 and 'ans' in spec('garantie') and price < median(price, by=brand)

Identifiers refer to feature columns. Arithmetic uses doubles and returns null on null input or division by
zero. A predicate on null is false, so its negation is true. Only the syntax listed here is accepted, and
Python never evaluates it, so an untrusted formula can only filter rows.

    spec(label)                 the text of any scraped spec
    number(text)                the first token parsed as a number
    matches(text, pattern)      whether the text contains a regex match
    lower(text), abs(number), coalesce(value, ...), missing(value)
    median, mean, lowest and highest(number, by=value)    aggregate over the product's group, or globally without `by`
"""

import ast
import hashlib
from typing import NamedTuple

from shelfrank.functions.sql import literal
from shelfrank.functions.text import number, token_at
from shelfrank.sources.schemas import BOOLEAN, CATALOG_SCHEMA, TEXT

_NUMBER = "a number"
_TEXT = "text"
_TEST = "a condition"

_ARITHMETIC_TEMPLATES = {
    ast.Add: "({} + {})",
    ast.Sub: "({} - {})",
    ast.Mult: "({} * {})",
    ast.Div: "try_divide({}, {})",
    ast.Pow: "nanvl(pow({}, {}), NULL)",
}
_COMPARISON_OPERATORS = {
    ast.Eq: "=",
    ast.NotEq: "<>",
    ast.Lt: "<",
    ast.LtE: "<=",
    ast.Gt: ">",
    ast.GtE: ">=",
}
_AGGREGATE_FUNCTIONS = {
    "median": "median",
    "mean": "avg",
    "lowest": "min",
    "highest": "max",
}


class FormulaError(ValueError):
    """Raised when a formula is invalid or cannot be applied."""


class GroupAggregate(NamedTuple):
    """A SQL aggregate `statistic` of `value`, grouped by the non-null `by` key, or global if `by` is None."""

    statistic: str
    value: str
    by: str | None


class _Term(NamedTuple):
    sql: str
    kind: str


def _make_helper_column_name(prefix: str, definition: object) -> str:
    """Derive a deterministic column name from `definition`, so formulas can share helper columns."""
    return f"{prefix}_{hashlib.sha256(repr(definition).encode()).hexdigest()[:12]}"


class Formula:
    """A validated formula, with its non-nullable SQL `condition` and its dependencies.

    `columns` lists the required feature and spec columns. `labels` and `figures` map helper columns to
    spec labels and aggregates respectively, and `patterns` lists the regular expressions used.
    """

    def __init__(self, text: str):
        self.text = text
        self.columns: list[str] = []
        self.labels: dict[str, str] = {}
        self.figures: dict[str, GroupAggregate] = {}
        self.patterns: list[str] = []
        try:
            tree = ast.parse(text.strip(), mode="eval")
        except SyntaxError as error:
            raise self._refusal(error.msg) from None
        self.condition = self._sql(tree.body, _TEST)

    def _refusal(self, reason: str) -> FormulaError:
        return FormulaError(f"Unusable formula {self.text!r}: {reason}")

    def _sql(self, node: ast.expr, expected_type: str) -> str:
        term = self._term(node)
        if term.kind != expected_type:
            raise self._refusal(
                f"{ast.unparse(node)} is {term.kind}, where {expected_type} is needed"
            )
        return term.sql

    def _term(self, node: ast.expr) -> _Term:
        match node:
            case ast.Constant(bool(value)):
                return _Term(literal(value), _TEST)
            case ast.Constant(int(value) | float(value)):
                return _Term(literal(float(str(value))), _NUMBER)
            case ast.Constant(str(value)):
                return _Term(literal(value), _TEXT)
            case ast.Name(name):
                return self._feature(name)
            case ast.UnaryOp(ast.USub(), operand):
                return _Term(f"(-{self._sql(operand, _NUMBER)})", _NUMBER)
            case ast.UnaryOp(ast.Not(), operand):
                return _Term(f"(NOT {self._sql(operand, _TEST)})", _TEST)
            case ast.BinOp(left, op, right) if type(op) in _ARITHMETIC_TEMPLATES:
                operands = (self._sql(side, _NUMBER) for side in (left, right))
                return _Term(_ARITHMETIC_TEMPLATES[type(op)].format(*operands), _NUMBER)
            case ast.BoolOp(bool_op, operands):
                separator = " AND " if isinstance(bool_op, ast.And) else " OR "
                return _Term(
                    f"({separator.join(self._sql(operand, _TEST) for operand in operands)})",
                    _TEST,
                )
            case ast.Compare(first, ops, comparators):
                return _Term(
                    f"({' AND '.join(map(self._comparison, [first, *comparators], ops, comparators))})",
                    _TEST,
                )
            case ast.Call(
                ast.Name(name), [value], ([] | [ast.keyword("by")]) as keywords
            ) if (name in _AGGREGATE_FUNCTIONS):
                group_key = self._term(keywords[0].value).sql if keywords else None
                aggregate = GroupAggregate(
                    _AGGREGATE_FUNCTIONS[name], self._sql(value, _NUMBER), group_key
                )
                self.figures[
                    column := _make_helper_column_name("figure", aggregate)
                ] = aggregate
                return _Term(column, _NUMBER)
            case ast.Call(ast.Name(name), args, []):
                return self._call(name, args)
        raise self._refusal(f"{ast.unparse(node)} is not supported")

    def _feature(self, name: str) -> _Term:
        if name not in CATALOG_SCHEMA.names:
            raise self._refusal(f"unknown column {name}")
        self.columns.append(name)
        if CATALOG_SCHEMA[name].dataType == BOOLEAN:
            return _Term(f"({name} IS TRUE)", _TEST)
        return (
            _Term(name, _TEXT)
            if CATALOG_SCHEMA[name].dataType == TEXT
            else _Term(f"double({name})", _NUMBER)
        )

    def _comparison(self, left: ast.expr, op: ast.cmpop, right: ast.expr) -> str:
        left_term = self._term(left)
        match op, right:
            case ast.NotIn(), _:
                return f"(NOT {self._comparison(left, ast.In(), right)})"
            case ast.In(), ast.List(items) | ast.Tuple(items) if items:
                predicate = f"{left_term.sql} IN ({', '.join(self._sql(item, left_term.kind) for item in items)})"
            case ast.In(), _:
                predicate = (
                    f"contains({self._sql(right, _TEXT)}, {self._sql(left, _TEXT)})"
                )
            case _ if type(op) in _COMPARISON_OPERATORS:
                predicate = f"{left_term.sql} {_COMPARISON_OPERATORS[type(op)]} {self._sql(right, left_term.kind)}"
            case _:
                raise self._refusal("write == or missing(...) instead of 'is'")
        return f"(({predicate}) IS TRUE)"

    def _call(self, name: str, args: list[ast.expr]) -> _Term:
        match name, args:
            case "spec", [ast.Constant(str(label))]:
                self.labels[column := _make_helper_column_name("spec", label)] = label
                self.columns.append(column)
                return _Term(column, _TEXT)
            case "number", [text]:
                return _Term(number(token_at(self._sql(text, _TEXT), 0)), _NUMBER)
            case "matches", [text, ast.Constant(str(pattern))]:
                self.patterns.append(pattern)
                return _Term(
                    f"(({self._sql(text, _TEXT)} RLIKE {literal(pattern)}) IS TRUE)",
                    _TEST,
                )
            case "lower", [text]:
                return _Term(f"lower({self._sql(text, _TEXT)})", _TEXT)
            case "abs", [value]:
                return _Term(f"abs({self._sql(value, _NUMBER)})", _NUMBER)
            case "missing", [value]:
                return _Term(f"({self._term(value).sql} IS NULL)", _TEST)
            case "coalesce", [first, *_]:
                result_type = self._term(first).kind
                return _Term(
                    f"coalesce({', '.join(self._sql(value, result_type) for value in args)})",
                    result_type,
                )
        raise self._refusal(f"there is no function {name} with these arguments")
