"""Planar geometry as column arithmetic.

Coordinates are projected once to UTM (Transverse Mercator on WGS84) so that
every distance and length is a plain Euclidean expression that stays inside
whole-stage code generation.  The projection uses the Krueger series in the
third flattening (6th order), accurate to well under a millimetre within the
zone.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# WGS84 ellipsoid and UTM constants.
WGS84_A = 6378137.0
WGS84_F = 1 / 298.257223563
UTM_K0 = 0.9996
UTM_FALSE_EASTING = 500000.0
UTM_FALSE_NORTHING_SOUTH = 10000000.0

_N = WGS84_F / (2 - WGS84_F)
_E2 = WGS84_F * (2 - WGS84_F)
_E = math.sqrt(_E2)
_RECT_A = WGS84_A / (1 + _N) * (1 + _N**2 / 4 + _N**4 / 64 + _N**6 / 256)

# Krueger series coefficients (forward alpha, inverse beta), orders 1..6 in n.
_ALPHA = [
    _N / 2 - 2 * _N**2 / 3 + 5 * _N**3 / 16 + 41 * _N**4 / 180 - 127 * _N**5 / 288 + 7891 * _N**6 / 37800,
    13 * _N**2 / 48 - 3 * _N**3 / 5 + 557 * _N**4 / 1440 + 281 * _N**5 / 630 - 1983433 * _N**6 / 1935360,
    61 * _N**3 / 240 - 103 * _N**4 / 140 + 15061 * _N**5 / 26880 + 167603 * _N**6 / 181440,
    49561 * _N**4 / 161280 - 179 * _N**5 / 168 + 6601661 * _N**6 / 7257600,
    34729 * _N**5 / 80640 - 3418889 * _N**6 / 1995840,
    212378941 * _N**6 / 319334400,
]
_BETA = [
    _N / 2 - 2 * _N**2 / 3 + 37 * _N**3 / 96 - _N**4 / 360 - 81 * _N**5 / 512 + 96199 * _N**6 / 604800,
    _N**2 / 48 + _N**3 / 15 - 437 * _N**4 / 1440 + 46 * _N**5 / 105 - 1118711 * _N**6 / 3870720,
    17 * _N**3 / 480 - 37 * _N**4 / 840 - 209 * _N**5 / 4480 + 5569 * _N**6 / 90720,
    4397 * _N**4 / 161280 - 11 * _N**5 / 504 - 830251 * _N**6 / 7257600,
    4583 * _N**5 / 161280 - 108847 * _N**6 / 3991680,
    20648693 * _N**6 / 638668800,
]


def central_meridian(zone: int) -> float:
    return -183.0 + 6.0 * zone


def _tmp(prefix: str) -> str:
    return f"__{prefix}"


def with_utm(df: DataFrame, lon: str, lat: str, x_out: str, y_out: str,
             zone: int = 23, south: bool = True) -> DataFrame:
    """Add UTM easting/northing columns (metres) computed from lon/lat degrees.

    The two come out of ``inline``, so each row is projected once.  As plain columns their formulas
    would be copied, each into the next, into every null check that a join on the coordinates adds.
    """
    lam0 = math.radians(central_meridian(zone))
    fn = UTM_FALSE_NORTHING_SOUTH if south else 0.0
    phi = F.radians(F.col(lat))
    lam = F.radians(F.col(lon)) - F.lit(lam0)
    t, xi, eta = _tmp("utm_t"), _tmp("utm_xi"), _tmp("utm_eta")
    sphi = F.sin(phi)
    df = df.withColumn(t, F.sinh(F.atanh(sphi) - F.lit(_E) * F.atanh(F.lit(_E) * sphi)))
    df = df.withColumn(xi, F.atan2(F.col(t), F.cos(lam))).withColumn(
        eta, F.atanh(F.sin(lam) / F.sqrt(F.lit(1.0) + F.col(t) * F.col(t))))
    xi_sum = F.col(xi)
    eta_sum = F.col(eta)
    for j, a in enumerate(_ALPHA, start=1):
        xi_sum = xi_sum + F.lit(a) * F.sin(F.lit(2.0 * j) * F.col(xi)) * F.cosh(F.lit(2.0 * j) * F.col(eta))
        eta_sum = eta_sum + F.lit(a) * F.cos(F.lit(2.0 * j) * F.col(xi)) * F.sinh(F.lit(2.0 * j) * F.col(eta))
    k = UTM_K0 * _RECT_A
    xy = F.struct((F.lit(UTM_FALSE_EASTING) + F.lit(k) * eta_sum).alias(x_out), (F.lit(fn) + F.lit(k) * xi_sum).alias(y_out))
    kept = [c for c in df.columns if c not in (t, xi, eta, x_out, y_out)]
    return df.select(*kept, F.inline(F.array(xy)))


def with_lonlat(df: DataFrame, x: str, y: str, lon_out: str, lat_out: str,
                zone: int = 23, south: bool = True) -> DataFrame:
    """Add lon/lat degree columns computed from UTM metres (inverse projection)."""
    lam0 = math.radians(central_meridian(zone))
    fn = UTM_FALSE_NORTHING_SOUTH if south else 0.0
    k = UTM_K0 * _RECT_A
    xi, eta, xp, ep, tp = (_tmp(s) for s in ("inv_xi", "inv_eta", "inv_xip", "inv_etap", "inv_taup"))
    df = df.withColumn(xi, (F.col(y) - F.lit(fn)) / F.lit(k)).withColumn(
        eta, (F.col(x) - F.lit(UTM_FALSE_EASTING)) / F.lit(k))
    xi_sum = F.col(xi)
    eta_sum = F.col(eta)
    for j, b in enumerate(_BETA, start=1):
        xi_sum = xi_sum - F.lit(b) * F.sin(F.lit(2.0 * j) * F.col(xi)) * F.cosh(F.lit(2.0 * j) * F.col(eta))
        eta_sum = eta_sum - F.lit(b) * F.cos(F.lit(2.0 * j) * F.col(xi)) * F.sinh(F.lit(2.0 * j) * F.col(eta))
    df = df.withColumn(xp, xi_sum).withColumn(ep, eta_sum)
    df = df.withColumn(tp, F.sin(F.col(xp)) / F.sqrt(F.sinh(F.col(ep)) ** 2 + F.cos(F.col(xp)) ** 2))
    # Solve tau from the conformal tau' by Newton steps (converges in 3 to machine precision).
    tau_names = []
    prev = tp
    for i in range(4):
        tau = _tmp(f"inv_tau{i}")
        tau_names.append(tau)
        tcol = F.col(prev)
        sigma = F.sinh(F.lit(_E) * F.atanh(F.lit(_E) * tcol / F.sqrt(F.lit(1.0) + tcol * tcol)))
        taup_i = tcol * F.sqrt(F.lit(1.0) + sigma * sigma) - sigma * F.sqrt(F.lit(1.0) + tcol * tcol)
        step = ((F.col(tp) - taup_i) / F.sqrt(F.lit(1.0) + taup_i * taup_i)
                * (F.lit(1.0) + F.lit(1 - _E2) * tcol * tcol)
                / (F.lit(1 - _E2) * F.sqrt(F.lit(1.0) + tcol * tcol)))
        df = df.withColumn(tau, tcol + step)
        prev = tau
    df = (df.withColumn(lat_out, F.degrees(F.atan(F.col(prev))))
            .withColumn(lon_out, F.degrees(F.lit(lam0) + F.atan2(F.sinh(F.col(ep)), F.cos(F.col(xp))))))
    return df.drop(xi, eta, xp, ep, tp, *tau_names)


def dist(x1: Column, y1: Column, x2: Column, y2: Column) -> Column:
    """Planar distance between two points."""
    dx = x1 - x2
    dy = y1 - y2
    return F.sqrt(dx * dx + dy * dy)


def seg_param(px: Column, py: Column, x1: Column, y1: Column, x2: Column, y2: Column) -> Column:
    """Clamped position t in [0, 1] of the closest point of segment (x1,y1)-(x2,y2) to p."""
    dx = x2 - x1
    dy = y2 - y1
    l2 = dx * dx + dy * dy
    raw = ((px - x1) * dx + (py - y1) * dy) / l2
    return F.when(l2 > 0, F.least(F.lit(1.0), F.greatest(F.lit(0.0), raw))).otherwise(F.lit(0.0))


def lerp(a: Column, b: Column, t: Column) -> Column:
    return a + t * (b - a)
