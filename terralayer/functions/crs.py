"""Coordinate conversion from WGS 84 longitude / latitude to DHDN / Soldner Berlin (EPSG 3068).

The path is the EPSG one: WGS 84 geodetic -> geocentric, the DHDN-WGS 84 seven-parameter datum
shift applied in reverse, geocentric -> geodetic on the Bessel 1841 ellipsoid (Bowring), then the
Cassini-Soldner projection (EPSG Guidance Note 7-2 series). Every step is a native column
expression; intermediate values are bound once per vertex so the expression tree stays small.

Same SRID is the identity. SRID 0 cannot be converted: label it first (``with_srid``).
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from terralayer.functions.geometry import bind, point

WGS84 = 4326
SOLDNER_BERLIN = 3068

# Ellipsoids: semi-major axis (m) and inverse flattening.
WGS84_ELLIPSOID = (6378137.0, 298.257223563)
BESSEL_1841 = (6377397.155, 299.1528128)

# DHDN to WGS 84, position-vector convention: translations (m), rotations (arc-seconds), scale (ppm).
DHDN_TO_WGS84 = (598.1, 73.7, 418.2, 0.202, 0.045, -2.455, 6.7)

# Cassini-Soldner origin (degrees) and false easting / northing (m) of EPSG 3068.
SOLDNER_LAT0 = 52.41864827777778
SOLDNER_LON0 = 13.62720366666667
SOLDNER_FE = 40000.0
SOLDNER_FN = 10000.0


def _e2(ell):
    f = 1.0 / ell[1]
    return f * (2.0 - f)


def _meridian_arc(phi, a, e2):
    e4, e6 = e2 * e2, e2 * e2 * e2
    return a * (
        (1 - e2 / 4 - 3 * e4 / 64 - 5 * e6 / 256) * phi
        - (3 * e2 / 8 + 3 * e4 / 32 + 45 * e6 / 1024) * F.sin(2 * phi)
        + (15 * e4 / 256 + 45 * e6 / 1024) * F.sin(4 * phi)
        - (35 * e6 / 3072) * F.sin(6 * phi)
    )


def _m0(a, e2):
    phi = math.radians(SOLDNER_LAT0)
    e4, e6 = e2 * e2, e2 * e2 * e2
    return a * (
        (1 - e2 / 4 - 3 * e4 / 64 - 5 * e6 / 256) * phi
        - (3 * e2 / 8 + 3 * e4 / 32 + 45 * e6 / 1024) * math.sin(2 * phi)
        + (15 * e4 / 256 + 45 * e6 / 1024) * math.sin(4 * phi)
        - (35 * e6 / 3072) * math.sin(6 * phi)
    )


def wgs84_to_soldner(lon: Column, lat: Column) -> Column:
    """struct<x, y>: easting and northing in EPSG 3068 for WGS 84 degrees."""
    aw, _ = WGS84_ELLIPSOID
    e2w = _e2(WGS84_ELLIPSOID)
    ab, inv_fb = BESSEL_1841
    e2b = _e2(BESSEL_1841)
    bb = ab * (1.0 - 1.0 / inv_fb)
    ep2b = (ab * ab - bb * bb) / (bb * bb)
    tx, ty, tz, rxs, rys, rzs, ppm = DHDN_TO_WGS84
    sec = math.pi / (180.0 * 3600.0)
    rx, ry, rz = rxs * sec, rys * sec, rzs * sec
    scale = 1.0 + ppm * 1e-6
    m0 = _m0(ab, e2b)

    def geocentric(w):
        n = aw / F.sqrt(1.0 - e2w * F.sin(w["phi"]) ** 2)
        return bind(shift, X=n * F.cos(w["phi"]) * F.cos(w["lam"]), Y=n * F.cos(w["phi"]) * F.sin(w["lam"]),
                    Z=n * (1.0 - e2w) * F.sin(w["phi"]))

    def shift(g):
        # Inverse of Xt = T + s R Xs with R = [[1, -rz, ry], [rz, 1, -rx], [-ry, rx, 1]]: Xs = R^T (Xt - T) / s.
        dx, dy, dz = g["X"] - tx, g["Y"] - ty, g["Z"] - tz
        return bind(
            geodetic,
            X=(dx + rz * dy - ry * dz) / scale,
            Y=(-rz * dx + dy + rx * dz) / scale,
            Z=(ry * dx - rx * dy + dz) / scale,
        )

    def geodetic(g):
        p = F.sqrt(g["X"] * g["X"] + g["Y"] * g["Y"])
        return bind(lambda w: bowring(g, w), p=p, theta=F.atan2(g["Z"] * ab, p * bb))

    def bowring(g, w):
        phi = F.atan2(g["Z"] + ep2b * bb * F.sin(w["theta"]) ** 3, w["p"] - e2b * ab * F.cos(w["theta"]) ** 3)
        return bind(project, phi=phi, lam=F.atan2(g["Y"], g["X"]))

    def project(g):
        phi = g["phi"]
        A = (g["lam"] - math.radians(SOLDNER_LON0)) * F.cos(phi)
        T = F.tan(phi) ** 2
        C = e2b * F.cos(phi) ** 2 / (1.0 - e2b)
        nu = ab / F.sqrt(1.0 - e2b * F.sin(phi) ** 2)
        return bind(lambda v: finish(phi, v), A=A, T=T, C=C, nu=nu, M=_meridian_arc(phi, ab, e2b))

    def finish(phi, v):
        A, T, C, nu = v["A"], v["T"], v["C"], v["nu"]
        x = SOLDNER_FE + nu * (A - T * A ** 3 / 6.0 - (8.0 - T + 8.0 * C) * T * A ** 5 / 120.0)
        y = SOLDNER_FN + v["M"] - m0 + nu * F.tan(phi) * (A ** 2 / 2.0 + (5.0 - T + 6.0 * C) * A ** 4 / 24.0)
        return F.struct(x.alias("x"), y.alias("y"))

    return bind(geocentric, phi=F.radians(lat), lam=F.radians(lon))


def transform_geometry(g, to_srid: int = SOLDNER_BERLIN) -> Column:
    """Convert every vertex of a geometry to ``to_srid``; the same SRID is the identity.

    Supported: 4326 -> 3068. SRID 0 or any other pair raises at run time.
    """
    g = F.col(g) if isinstance(g, str) else g

    def convert(p):
        return bind(lambda q: point(q["c"]["x"], q["c"]["y"], p["z"]), c=wgs84_to_soldner(p["x"], p["y"]))

    converted = g.withField(
        "parts",
        F.transform(g["parts"], lambda part: part.withField(
            "rings", F.transform(part["rings"], lambda r: F.transform(r, convert)))),
    ).withField("srid", F.lit(to_srid))
    return (
        F.when(g.isNull(), F.lit(None))
        .when(g["srid"] == to_srid, g)
        .when((g["srid"] == WGS84) & F.lit(to_srid == SOLDNER_BERLIN), converted)
        .otherwise(F.raise_error(F.concat(F.lit("cannot convert SRID "), g["srid"].cast("string"),
                                          F.lit(f" to {to_srid}"))))
    )
