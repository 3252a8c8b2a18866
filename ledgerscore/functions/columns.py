"""Helpers for writing column expressions."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning a Column input unchanged."""
    return F.col(value) if isinstance(value, str) else value


def with_expensive_columns(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that must be evaluated only once per row, such as parser output.

    Predicate pushdown inlines projected expressions into the filter, so they would be re-evaluated
    for every reference. Wrapping them in a single-row generator prevents this.
    """
    passthrough_cols = [name for name in rows.columns if name not in columns]
    return rows.withColumns(columns).selectExpr(
        *passthrough_cols, f"inline(array(struct({', '.join(columns)})))"
    )


def with_sql_columns(rows: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Add or replace columns from SQL expressions. Large expressions build much faster as SQL than with the Column API."""
    existing_exprs = {name: f"`{name}`" for name in rows.columns}
    return rows.selectExpr(
        *(
            existing_exprs
            | {name: f"{sql} AS `{name}`" for name, sql in columns.items()}
        ).values()
    )


def sql_string_literal(text: str) -> str:
    """Return a SQL expression that evaluates to ``text``, hex-encoded to avoid escaping."""
    return f"string(X'{text.encode().hex()}')"


def sql_double(number: float) -> str:
    """Return a SQL expression for a double without losing precision."""
    return f"double('{float(number)!r}')"
