"""Helpers for building scalar expressions."""

from collections.abc import Callable, Iterable
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# A valid year has exactly four digits.
MIN_YEAR = 1000
MAX_YEAR = 9999


def literal(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND; true if there are none."""
    conditions = list(conditions)
    return reduce(and_, conditions) if conditions else F.lit(True)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR; false if there are none."""
    conditions = list(conditions)
    return reduce(or_, conditions) if conditions else F.lit(False)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once per row however often `func` references it."""
    return F.get(F.transform(F.array(value), lambda bound: func(bound)), 0)


def is_finite(column: str) -> Column:
    """Check that a number is neither NaN nor infinite; null for null input."""
    return F.expr(
        f"`{column}` > double('-Infinity') AND `{column}` < double('Infinity')"
    )


def contains_any(text: Column | str, phrases: Iterable[str]) -> Column:
    """Check whether the text contains any phrase as a case-insensitive substring; null for null input."""
    lowercased = F.lower(text)
    return any_of(F.contains(lowercased, F.lit(phrase.lower())) for phrase in phrases)


def count_at_most_sql(sorted_array: str, size: int, value: str) -> str:
    """Return SQL that counts items <= `value` by binary search in an ascending array of `size` items."""
    steps = ", ".join(str(1 << bit) for bit in reversed(range(size.bit_length())))
    is_at_most = f"get({sorted_array}, _at + _step - 1) <= {value}"
    return f"aggregate(array({steps}), 0, (_at, _step) -> if({is_at_most}, _at + _step, _at))"


def is_year_sql(year: str) -> str:
    """Return SQL that checks whether an integer expression is a valid year."""
    return f"{year} >= {MIN_YEAR} AND {year} <= {MAX_YEAR}"


def year_date_sql(year: str) -> str:
    """Return SQL that converts an integer year to 1 January of that year; null if it is invalid."""
    return f"CASE WHEN {is_year_sql(year)} THEN make_date(int({year}), 1, 1) END"


def build_url(identifier: Column | str, template: str) -> Column:
    """Build a URL by substituting the form-encoded identifier for '{}'; null for null input."""
    prefix, placeholder, suffix = template.partition("{}")
    if not placeholder:
        raise ValueError(f"the link template {template!r} has no '{{}}'")
    return F.concat(F.lit(prefix), F.url_encode(identifier), F.lit(suffix))
