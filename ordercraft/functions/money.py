"""Exact money arithmetic.

Means are computed as decimal sum / count and rounded half up, instead of
``avg``, whose optimizer rewrite for short decimals goes through doubles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def mean_half_up(total: Column, count: Column, precision: int = 14,
                 scale: int = 6) -> Column:
    """total / count rounded half up to ``scale`` places; NULL when count is 0."""
    exact = total / count.cast(T.DecimalType(20, 0))
    return F.when(count > 0, F.round(exact, scale).cast(T.DecimalType(precision, scale)))


def line_amount(quantity="quantity", unit_price="unit_price") -> Column:
    """Exact quantity x unit price: decimal(21,2)."""
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    p = F.col(unit_price) if isinstance(unit_price, str) else unit_price
    return (q.cast(T.DecimalType(10, 0)) * p).cast(T.DecimalType(21, 2))
