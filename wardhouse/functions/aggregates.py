"""Aggregate expressions shared across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardhouse.functions.columns import ColumnOrName

MONEY_TOTAL_TYPE = "decimal(22,2)"


def total(value: ColumnOrName) -> Column:
    """Sum a column, returning 0 if there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def sum_money(amount: ColumnOrName) -> Column:
    """Sum monetary amounts, exact to the cent, returning 0 if there are no non-null values."""
    return total(amount).cast(MONEY_TOTAL_TYPE)


def count_distinct_if(column: str, flag_column: str) -> Column:
    """Count the distinct values of ``column`` in rows where ``flag_column`` is true.

    Spark shuffles one copy of the input per distinct expression. A FILTER clause reuses the copy for
    ``count_distinct(column)``, whereas ``count_distinct(when(flag_column, column))`` would add another.
    """
    return F.expr(f"count(DISTINCT `{column}`) FILTER (WHERE `{flag_column}`)")
