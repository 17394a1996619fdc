"""Net position, valuation, trade label and rounding."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from vatio.schemas import BUY, SELL


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def net_position(capacity: Column | str, commitment: Column | str) -> Column:
    """Capacity minus commitment in kWh; null when either side is null."""
    return _col(capacity) - _col(commitment)


def value_position(net: Column | str, price: Column | str, scale: float = 1_000_000.0) -> Column:
    """Money value of a position, in millions: ``net * price / scale`` in that order."""
    return (_col(net) * _col(price)) / F.lit(scale)


def trade_side(amount: Column | str) -> Column:
    """``Compra`` (buy) when the amount is below zero, otherwise ``Vender`` (sell).

    Zero and a missing amount read as a sale. The test is ``< 0`` on purpose:
    Spark orders NaN above every number, so ``>= 0`` would differ on NaN.
    """
    return F.when(_col(amount) < 0, F.lit(BUY)).otherwise(F.lit(SELL))


def round_half_even(value: Column | str, digits: int = 2) -> Column:
    """Round like NumPy: scale, round half to even, unscale; ``-0.0`` becomes ``0.0``.

    ``rint`` on the scaled double reproduces NumPy's result bit for bit, where
    Spark's ``round`` (half up on the decimal value) and ``bround`` differ.
    """
    scale = float(10 ** digits)
    return F.rint(_col(value) * F.lit(scale)) / F.lit(scale) + F.lit(0.0)
