"""Numeric column functions: half-to-even rounding, safe ratios, rates.

Rounding is half to even on the scaled value (``rint(x * 10**p) / 10**p``).
Where a result is a ratio of integers, ``ratio_rounded`` scales the integer
numerator first, so the rounding is that of the exact rational value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c: Column | str, places: int) -> Column:
    """Round a double half to even at the given number of decimal places."""
    scale = float(10**places)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


def safe_divide(num: Column | str, den: Column | str) -> Column:
    """num / den as a double, NULL when den is 0 or NULL."""
    return F.try_divide(_col(num).cast("double"), F.nullif(_col(den).cast("double"), F.lit(0.0)))


def ratio_rounded(num: Column | str, den: Column | str, factor: int, places: int) -> Column:
    """factor * num / den rounded half to even; NULL when den is 0 or NULL.

    num and den are integer columns; ``factor * 10**places`` is applied to the
    integer numerator before dividing, so ties are decided on the exact value.
    """
    scale = factor * 10**places
    scaled = _col(num).cast("bigint") * F.lit(scale).cast("bigint")
    value = F.rint(safe_divide(scaled, den))
    return value if places == 0 else value / F.lit(float(10**places))


def floor_zero(c: Column | str) -> Column:
    """Negative values become 0."""
    return F.greatest(_col(c), F.lit(0))
