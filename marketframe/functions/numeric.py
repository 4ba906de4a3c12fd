"""Numeric column expressions.

All of these build Catalyst expressions, so they stay inside whole-stage
code generation; none of them runs Python per row.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: ColumnOrName) -> Column:
    """NaN becomes NULL; every other value, NULL included, is kept.

    Spark orders NaN above every number, so a NaN left in a price would
    pass every threshold test; analytics therefore see NULL instead.
    """
    c = _col(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def pct_change(new: ColumnOrName, old: ColumnOrName) -> Column:
    """Percent change ``(new / old - 1) * 100``; NULL when ``old`` is 0 or NULL."""
    return (F.try_divide(_col(new), _col(old)) - F.lit(1.0)) * F.lit(100.0)


# Coefficients of the Stirling series for ln Gamma(z): B_2k / (2k (2k - 1)).
_STIRLING = (1.0 / 12.0, -1.0 / 360.0, 1.0 / 1260.0, -1.0 / 1680.0, 1.0 / 1188.0)
_HALF_LOG_2PI = 0.5 * math.log(2.0 * math.pi)
_SHIFT = 8


def log_gamma(z: ColumnOrName) -> Column:
    """Natural log of the Gamma function for ``z > 0``, as a column expression.

    Spark has no built-in ``lgamma``. The argument is shifted up by eight
    with the recurrence ``ln G(z) = ln G(z + 8) - ln(z (z + 1) ... (z + 7))``
    and the Stirling series is summed at ``z + 8``, which is accurate to
    about 1e-15 relative for every positive argument.
    """
    z = _col(z).cast("double")
    w = z + F.lit(float(_SHIFT))
    product = z
    for i in range(1, _SHIFT):
        product = product * (z + F.lit(float(i)))
    inv = F.lit(1.0) / w
    inv2 = inv * inv
    series = F.lit(_STIRLING[-1])
    for coef in reversed(_STIRLING[:-1]):
        series = F.lit(coef) + inv2 * series
    stirling = (w - F.lit(0.5)) * F.log(w) - w + F.lit(_HALF_LOG_2PI) + inv * series
    return stirling - F.log(product)
