"""Sums, products and ratios that follow management accounting rules for nulls and zeros.

Amounts are summed as decimals, so totals are exact regardless of row order and can safely be
compared with zero. They are cast to double only for division or allocation.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

MONEY_TOTAL_TYPE = "decimal(38,2)"
QUANTITY_TOTAL_TYPE = "decimal(38,3)"

# Negative results above this threshold are rounding errors, not losses.
LOSS_THRESHOLD = -0.005


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def total(value: ColumnOrName, where: Column | None = None) -> Column:
    """Sum the values, optionally filtered by `where`; return 0 if there are none."""
    return F.zeroifnull(
        F.sum(value if where is None else F.when(where, as_column(value)))
    )


def money_total(value: ColumnOrName, where: Column | None = None) -> Column:
    """Return `total` cast to the output type for monetary amounts."""
    return total(value, where).cast(MONEY_TOTAL_TYPE)


def quantity_total(value: ColumnOrName, where: Column | None = None) -> Column:
    """Return `total` cast to the output type for case quantities."""
    return total(value, where).cast(QUANTITY_TOTAL_TYPE)


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide as doubles; return null if the denominator is zero or either operand is null."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def ratio_or_zero(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return `ratio` with nulls replaced by 0, so an undefined share allocates nothing."""
    return F.zeroifnull(ratio(numerator, denominator))


def checked_cast_sql(expr: str, decimal_type: str) -> str:
    """Build SQL for a narrowing cast that raises on overflow, regardless of ANSI mode."""
    overflow = f"raise_error(concat({expr}, ' is too large for {decimal_type}'))"
    return f"if({expr} IS NULL, NULL, coalesce(try_cast({expr} AS {decimal_type}), {overflow}))"


def exact_product(quantity: str, rate: ColumnOrName) -> Column:
    """Multiply a summed case quantity by a rate of up to 18 digits without precision loss.

    Spark rounds a product whose declared precision exceeds 38 digits, so the sum is first
    narrowed to 19 digits. Quantities of 10^16 cases or more raise an overflow error.
    """
    return F.expr(checked_cast_sql(quantity, "decimal(19,3)")) * as_column(rate)


def apply_tolerance(difference: Column, tolerance: float) -> Column:
    """Return the difference, or exactly 0 if its absolute value is below the tolerance."""
    return F.when(F.abs(difference) < tolerance, 0.0).otherwise(difference)
