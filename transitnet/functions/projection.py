"""WGS84 longitude/latitude to UTM metres as Spark column expressions.

The transverse Mercator projection uses the Krueger series in the form given by Karney
(Journal of Geodesy 85, 2011), carried to sixth order in the third flattening, which is exact
to well under a millimetre inside a UTM zone. Everything is built from ``sin``, ``cos``,
``sinh``, ``cosh``, ``atanh`` and ``atan2`` so the projection fuses into the scan's codegen stage.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# WGS84 ellipsoid and UTM constants (EPSG:4326 datum, UTM zone definitions).
WGS84_SRID = 4326
WGS84_A = 6378137.0
WGS84_INV_F = 298.257223563
UTM_SCALE = 0.9996
UTM_FALSE_EASTING = 500000.0
UTM_FALSE_NORTHING_SOUTH = 10000000.0


def utm_zone(srid: int) -> tuple[int, bool]:
    """Zone number and hemisphere (True for north) of a WGS84 UTM SRID (32601-32660, 32701-32760)."""
    if 32601 <= srid <= 32660:
        return srid - 32600, True
    if 32701 <= srid <= 32760:
        return srid - 32700, False
    raise ValueError(f"SRID {srid} is not a WGS84 UTM zone (32601-32660 or 32701-32760)")


def central_meridian(zone: int) -> float:
    return 6.0 * zone - 183.0


def _series(inv_f: float = WGS84_INV_F, a: float = WGS84_A):
    f = 1.0 / inv_f
    n = f / (2.0 - f)
    n2, n3, n4, n5, n6 = n**2, n**3, n**4, n**5, n**6
    rectifying_radius = a / (1.0 + n) * (1.0 + n2 / 4.0 + n4 / 64.0 + n6 / 256.0)
    alpha = [
        n / 2 - 2 * n2 / 3 + 5 * n3 / 16 + 41 * n4 / 180 - 127 * n5 / 288 + 7891 * n6 / 37800,
        13 * n2 / 48 - 3 * n3 / 5 + 557 * n4 / 1440 + 281 * n5 / 630 - 1983433 * n6 / 1935360,
        61 * n3 / 240 - 103 * n4 / 140 + 15061 * n5 / 26880 + 167603 * n6 / 181440,
        49561 * n4 / 161280 - 179 * n5 / 168 + 6601661 * n6 / 7257600,
        34729 * n5 / 80640 - 3418889 * n6 / 1995840,
        212378941 * n6 / 319334400,
    ]
    eccentricity = math.sqrt(f * (2.0 - f))
    return rectifying_radius, alpha, eccentricity


def transverse_mercator_steps(
    lon: Column,
    lat: Column,
    lon0: float,
    k0: float = UTM_SCALE,
    false_easting: float = UTM_FALSE_EASTING,
    false_northing: float = 0.0,
    prefix: str = "_tm_",
) -> list[list[tuple[str, Column]]]:
    """The projection as successive column definitions.

    Each step refers to the previous step's columns by name, so that Catalyst keeps every
    intermediate (conformal latitude, Gauss-Schreiber coordinates) computed once per row
    instead of copying it into each series term.
    """
    big_a, alpha, e = _series()

    def c(name: str) -> Column:
        return F.col(prefix + name)

    step1 = [
        (prefix + "sphi", F.sin(F.radians(lat))),
        (prefix + "lam", F.radians(lon - F.lit(lon0))),
    ]
    step2 = [
        (prefix + "tau", F.sinh(F.atanh(c("sphi")) - F.lit(e) * F.atanh(F.lit(e) * c("sphi")))),
    ]
    step3 = [
        (prefix + "xi", F.atan2(c("tau"), F.cos(c("lam")))),
        (prefix + "eta", F.atanh(F.sin(c("lam")) / F.sqrt(F.lit(1.0) + c("tau") * c("tau")))),
    ]
    xi = c("xi")
    eta = c("eta")
    for j, a_j in enumerate(alpha, start=1):
        k = F.lit(2.0 * j)
        xi = xi + F.lit(a_j) * F.sin(k * c("xi")) * F.cosh(k * c("eta"))
        eta = eta + F.lit(a_j) * F.cos(k * c("xi")) * F.sinh(k * c("eta"))
    step4 = [
        (prefix + "x", F.lit(false_easting) + F.lit(k0 * big_a) * eta),
        (prefix + "y", F.lit(false_northing) + F.lit(k0 * big_a) * xi),
    ]
    return [step1, step2, step3, step4]


def project_columns(
    df: DataFrame,
    lon: str,
    lat: str,
    x: str = "x",
    y: str = "y",
    source_srid: int = WGS84_SRID,
    srid: int = 32618,
) -> DataFrame:
    """``df`` with ``x`` and ``y`` added: (lon, lat) projected to ``srid``.

    Supports WGS84 (4326) to any WGS84 UTM zone, and passes coordinates through when the two
    SRIDs are equal. Inputs are widened to double first, so 32-bit values are read exactly;
    longitude is the first coordinate.
    """
    lon_d = F.col(lon).cast("double")
    lat_d = F.col(lat).cast("double")
    if source_srid == srid:
        return df.withColumns({x: lon_d, y: lat_d})
    if source_srid != WGS84_SRID:
        raise ValueError(f"cannot project from SRID {source_srid}; only 4326 is supported")
    zone, north = utm_zone(srid)
    steps = transverse_mercator_steps(
        lon_d,
        lat_d,
        central_meridian(zone),
        false_northing=0.0 if north else UTM_FALSE_NORTHING_SOUTH,
    )
    out = df
    for step in steps:
        out = out.withColumns(dict(step))
    temps = [name for step in steps for name, _ in step]
    return out.withColumns({x: F.col("_tm_x"), y: F.col("_tm_y")}).drop(*temps)


def zone_bounds(srid: int, margin_deg: float = 6.0) -> tuple[float, float, float, float]:
    """(min_lon, max_lon, min_lat, max_lat) where a UTM zone's projection is meaningful.

    The zone's own 6 degrees of longitude widened by ``margin_deg`` on each side, and the
    hemisphere's latitudes up to 84 degrees.
    """
    zone, north = utm_zone(srid)
    lon0 = central_meridian(zone)
    lat_lo, lat_hi = (0.0, 84.0) if north else (-80.0, 0.0)
    return lon0 - 3.0 - margin_deg, lon0 + 3.0 + margin_deg, lat_lo, lat_hi
