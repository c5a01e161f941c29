"""Order amount aggregations that ignore NaN and infinite values."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def finite_or_null(amount: Column) -> Column:
    """Return the amount, or null if it is infinite or NaN."""
    return F.when(F.abs(amount) < float("inf"), amount)


def sum_revenue(amount: Column) -> Column:
    """Sum the finite amounts, including refunds. Return 0 if there are none."""
    return F.coalesce(F.sum(finite_or_null(amount)), F.lit(0.0))
