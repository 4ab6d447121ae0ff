"""Great-circle distance from built-in trigonometry."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridelens.columns import EARTH_RADIUS_M


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def haversine_m(lat1, lng1, lat2, lng2, radius: float = EARTH_RADIUS_M) -> Column:
    """Haversine distance in metres between two points given in degrees.

    Null when any coordinate is null. The haversine term is clamped to 1 so
    rounding cannot push antipodal points outside the arc-sine domain.
    """
    phi1 = F.radians(_col(lat1))
    phi2 = F.radians(_col(lat2))
    dphi = F.radians(_col(lat2) - _col(lat1))
    dlmb = F.radians(_col(lng2) - _col(lng1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin(dlmb / 2), 2)
    a = F.when(a > 1, F.lit(1.0)).otherwise(a)
    return F.lit(2.0 * radius) * F.atan2(F.sqrt(a), F.sqrt(F.lit(1.0) - a))
