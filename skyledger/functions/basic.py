"""Basic string, numeric and boolean column expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, coalesce, col, lit, pmod, trim


def as_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def is_blank(text: Column | str) -> Column:
    """Return whether the string is empty or contains only spaces; null for null input."""
    return trim(text) == ""


def holds(condition: Column) -> Column:
    """Coalesce a null condition to false so it can be safely negated or stored."""
    return coalesce(condition, lit(False))


def all_present(*columns: str) -> Column:
    """Return whether all columns are non-null.

    Unlike `dropna`, this predicate is pushed down to the Parquet scan.
    """
    condition = lit(True)
    for column in columns:
        condition &= col(column).isNotNull()
    return condition


def floor_div(value: Column | str, divisor: int) -> Column:
    """Perform integer floor division, exact over the bigint range."""
    value, divisor = as_column(value), lit(divisor)
    return call_function("div", value - pmod(value, divisor), divisor)
