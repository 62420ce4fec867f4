"""Money arithmetic that does not depend on row order.

Amounts are doubles in the tables. Summing doubles gives results that change with partitioning, so
sums go through a fixed-point decimal of whole cents and come back as double.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from starlayer.functions._col import as_col

# Room for 26 digits before the point; a sum of these widens to decimal(38, 2).
CENTS_TYPE = "decimal(28,2)"


def is_finite(c: "Column | str") -> Column:
    """True for a non-NULL value that is neither NaN nor infinite."""
    x = as_col(c)
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def cents(c: "Column | str") -> Column:
    """The amount rounded to the cent as a decimal; NULL for NULL, NaN and infinite values."""
    x = as_col(c)
    return F.when(is_finite(x), x.try_cast(CENTS_TYPE))


def exact_sum(c: "Column | str") -> Column:
    """Aggregate: sum of the finite amounts, exact to the cent, as double; NULL when there is none."""
    return F.sum(cents(c)).cast("double")
