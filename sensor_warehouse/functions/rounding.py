"""Rounding of published means.

A mean of doubles carries binary noise (``2.675`` is ``2.67499999...``), so
rounding it directly to two places gives different answers on different
engines and summation orders.  Published means are first rounded to 8
decimals -- which removes the noise -- and then rounded half away from zero to
2 decimals.  Means too large for a decimal fall back to plain rounding.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_mean(mean: Column, places: int = 2, guard_places: int = 8) -> Column:
    exact = F.round(mean.try_cast(f"decimal(38,{guard_places})"), places).cast("double")
    return F.coalesce(exact, F.round(mean, places))
