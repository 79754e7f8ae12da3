"""Rounding that agrees across engines.

``round(x, 2)`` on a double rounds the binary value, so 1.005 (stored as
1.00499999...) rounds differently in different engines. Rounding a decimal
with nine places first removes that noise: the value is cut to 1e-9 and then
rounded half away from zero. Values a decimal cannot hold (NaN, infinities,
magnitudes of 1e18 and up) fall back to plain ``round``, which keeps NaN and
infinities as they are.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL_LIMIT = 1e18


def stable_round(value: Column | str, places: int = 2) -> Column:
    """Round half away from zero to ``places`` decimals, engine-independent."""
    x = F.col(value) if isinstance(value, str) else value
    exact = F.round(x.cast("decimal(28,9)"), places).cast("double")
    return F.when(F.abs(x) < F.lit(_DECIMAL_LIMIT), exact).otherwise(F.round(x, places))
