"""Cell codes, great-circle distance and rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
CODE_WIDTH = 5


def pad_code(c: Column, width: int = CODE_WIDTH) -> Column:
    """Left-pad an area or cell code with '0' to ``width``; longer codes are kept whole."""
    return F.when(F.length(c) >= width, c).otherwise(F.lpad(c, width, "0"))


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in km by the haversine formula."""
    dlat = F.radians(lat2 - lat1)
    dlon = F.radians(lon2 - lon1)
    a = F.sin(dlat / 2) * F.sin(dlat / 2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.sin(
        dlon / 2
    ) * F.sin(dlon / 2)
    return F.lit(EARTH_RADIUS_KM) * 2 * F.atan2(F.sqrt(a), F.sqrt(1 - a))


def round_half_up(x: Column, digits: int = 2) -> Column:
    """``floor(x * 10^d + 0.5) / 10^d``; Spark's ``round`` differs at values like -0.125."""
    scale = float(10**digits)
    return F.floor(x * scale + 0.5) / scale
