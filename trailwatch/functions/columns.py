"""General-purpose helpers for building column expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from string import Formatter
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat, lit, when

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def text_or_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def first_match(
    branches: Iterable[tuple[Column, Any]], otherwise: Any = None
) -> Column:
    """Build a CASE WHEN expression from ``(condition, value)`` pairs, evaluated in order."""
    case_expr = None
    for condition, value in branches:
        case_expr = (
            when(condition, value)
            if case_expr is None
            else case_expr.when(condition, value)
        )
    return lit(otherwise) if case_expr is None else case_expr.otherwise(otherwise)


def switch(
    key: ColumnOrName, cases: Mapping[Any, Any], otherwise: Any = None
) -> Column:
    """Look up each row's key in ``cases``, falling back to ``otherwise``."""
    key = column(key)
    return first_match(
        ((key == case, value) for case, value in cases.items()), otherwise
    )


def render_template(template: str, **values: Column) -> Column:
    """Fill each ``{name}`` placeholder from the matching keyword argument, or else that column."""
    parts = []
    for literal, name, _, _ in Formatter().parse(template):
        if literal:
            parts.append(lit(literal))
        if name:
            parts.append(column(values.get(name, name)).cast("string"))
    return concat(*parts)


def sql_text(text: str) -> str:
    """Quote text as a Spark SQL string literal, escaping ``${`` to prevent variable substitution."""
    return (
        "'" + text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{") + "'"
    )


def quote_identifier(name: str) -> str:
    """Quote a name or path as a Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"
