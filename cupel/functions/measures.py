"""Column expressions for amounts, quantities and prices, which are 32-bit integers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cupel.functions.errors import raise_value_error

INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def expected_amount(quantity: Column, price: Column) -> Column:
    """Multiply quantity by absolute price, using bigint to avoid overflow."""
    return quantity.cast("bigint") * F.abs(price.cast("bigint"))


def repair_amount(
    amount: Column, quantity: Column, price: Column, strict: bool = False
) -> Column:
    """Recompute the amount, falling back to a positive `amount` if quantity or price is null."""
    repaired = F.coalesce(expected_amount(quantity, price), F.when(amount > 0, amount))
    return _downcast_to_int(repaired, strict)


def repair_price(
    amount: Column, quantity: Column, price: Column, strict: bool = False
) -> Column:
    """Return the price if positive, else the repaired `amount` per unit, truncated toward zero."""
    unit_price = F.call_function(
        "div", amount.cast("bigint"), F.when(quantity != 0, quantity)
    )
    return F.when(price > 0, price).otherwise(_downcast_to_int(unit_price, strict))


def is_inconsistent(amount: Column, quantity: Column, price: Column) -> Column:
    """Return true unless all three are positive and amount equals quantity * price. Never null."""
    is_valid = (
        (quantity > 0) & (price > 0) & (amount == quantity.cast("bigint") * price)
    )
    return ~is_valid.eqNullSafe(True)


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 if it has no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def _downcast_to_int(value: Column, strict: bool) -> Column:
    int_value = value.try_cast("int")
    if not strict:
        return int_value
    overflow_error = raise_value_error(value, "does not fit 32 bits")
    return F.when(~value.between(INT_MIN, INT_MAX), overflow_error).otherwise(int_value)
