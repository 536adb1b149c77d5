"""Column expressions for prices and amounts. Predicates never return null, so negation is safe.

Spark orders NaN above every number, so a plain ``price > 0`` filter would accept it.
"""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

_FINITE_SQL = "abs({0}) < float('inf')"
_VALID_PRICE_SQL = f"{_FINITE_SQL} AND {{0}} != 0"
_POSITIVE_SQL = "{0} > 0 AND {0} < float('inf')"


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with OR."""
    return reduce(operator.or_, conditions)


def all_finite(*columns: str) -> Column:
    """Check that none of the columns is null, NaN or infinite."""
    return _all_satisfy(_FINITE_SQL, columns)


def all_valid_prices(*columns: str) -> Column:
    """Check that all columns hold a finite, non-zero price.

    Gateways send zero for a missing price. Negative prices are valid: spreads can trade below zero.
    """
    return _all_satisfy(_VALID_PRICE_SQL, columns)


def all_positive(*columns: str) -> Column:
    """Check that all columns are finite and greater than zero."""
    return _all_satisfy(_POSITIVE_SQL, columns)


def valid_price_or_null(column: str) -> Column:
    """Return the price if it is valid, otherwise null."""
    return F.expr(f"if({_VALID_PRICE_SQL.format(column)}, {column}, NULL)")


def as_double(column: str) -> Column:
    """Cast a measure to double for arithmetic."""
    return F.expr(f"CAST({column} AS double)")


def total_book_volume(columns: Iterable[str]) -> Column:
    """Sum order-book volumes as doubles, treating negative or non-finite values as zero."""
    return F.expr(
        " + ".join(
            f"if({_POSITIVE_SQL.format(column)}, {column}, 0D)" for column in columns
        )
    )


def finite_abs(column: str) -> Column:
    """Return the absolute value as a double, or zero if not finite. Summed for price checksums."""
    return F.expr(f"if({_FINITE_SQL.format(column)}, abs({column}), 0D)")


def _all_satisfy(predicate_sql: str, columns: Iterable[str]) -> Column:
    return F.expr(
        " AND ".join(
            f"{column} IS NOT NULL AND {predicate_sql.format(column)}"
            for column in columns
        )
    )
