"""Measure arithmetic with the empty-value rules of the reports.

A count over no rows, or a count of zero, is *blank* (NULL), and a sum without
values is blank.  A ratio with a blank side is blank, and division by zero is
blank rather than an error.  Money is summed as decimals so totals, ranks and
ties do not depend on the order in which partial sums are combined.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(38,9)"


def blank_zero(c: Column) -> Column:
    """NULL when the count is 0."""
    return F.nullif(c, F.lit(0))


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as double; NULL when either is NULL or the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def money_sum(c: Column) -> Column:
    """Order-independent sum of a double money column (NULL when it has no values)."""
    return F.sum(c.cast(MONEY))
