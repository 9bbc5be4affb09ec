"""Column expressions for prices and numbers.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Closes are compared exactly after rounding to six decimals; equality of two
# averages decides a crossover, and binary floating point would turn ties into
# false trends.
EXACT_PRICE = "decimal(18,6)"


def is_finite(c: Column) -> Column:
    """True when ``c`` is a number: not NULL, not NaN and not infinite."""
    return (
        c.isNotNull()
        & ~F.isnan(c)
        & (c != F.lit(float("inf")))
        & (c != F.lit(float("-inf")))
    )


def finite_or_null(c: Column) -> Column:
    """``c`` when it is a finite number, else NULL (NaN and infinities become NULL)."""
    return F.when(is_finite(c), c)


def exact_price(c: Column) -> Column:
    """The value rounded to six decimals as ``decimal(18,6)``; NULL when unusable."""
    return finite_or_null(c).try_cast(EXACT_PRICE)


def two_decimals(c: Column) -> Column:
    """Two-decimal text of a price; a missing price prints as ``nan``."""
    return F.when(c.isNull(), F.lit("nan")).otherwise(F.format_string("%.2f", c))
