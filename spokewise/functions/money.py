"""Money expressions.  Amounts are exact decimals; results become doubles last."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from spokewise.schemas import MONEY

# How a line's discount is applied.
PER_LINE = "per_line"   # quantity * price - discount: the discount is taken once
PER_UNIT = "per_unit"   # quantity * (price - discount): taken on every unit
RATE = "rate"           # quantity * price * (1 - discount): the discount is a rate
DISCOUNT_MODES = (PER_LINE, PER_UNIT, RATE)


def to_cents(c: Column | str) -> Column:
    """Round a money value half away from zero to cents, as ``decimal(12,2)``.

    Values that do not fit become null instead of failing the job.
    """
    col = F.col(c) if isinstance(c, str) else c
    return col.try_cast(MONEY)


def discount_pct(discount: Column | str, price: Column | str) -> Column:
    """``discount / price * 100`` as a double; 0 when the price is 0 or null."""
    d = (F.col(discount) if isinstance(discount, str) else discount).cast("double")
    p = (F.col(price) if isinstance(price, str) else price).cast("double")
    return F.when(p != 0, d / p * 100).otherwise(F.lit(0.0))


def line_amount(quantity: Column | str, price: Column | str, discount: Column | str,
                mode: str = PER_UNIT) -> Column:
    """Exact amount of an order line; null when any input is null."""
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    p = F.col(price) if isinstance(price, str) else price
    d = F.col(discount) if isinstance(discount, str) else discount
    if mode == PER_LINE:
        return q * p - d
    if mode == PER_UNIT:
        return q * (p - d)
    if mode == RATE:
        return q * p * (F.lit(1) - d)
    raise ValueError(f"unknown discount mode {mode!r}; expected one of {DISCOUNT_MODES}")
