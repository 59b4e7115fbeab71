"""Great-circle distance and nearest-centre assignment as column expressions.

The list of centres is a small fixed parameter, so assigning a city is a
per-row expression (no join, no shuffle): the distance to every centre is
computed, centres beyond the radius are discarded and the nearest one wins.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from urbanflux.config import CITY_CENTRES, CITY_RADIUS_KM, EARTH_RADIUS_KM

UNKNOWN_CITY = "unknown"


def haversine_km(lat: Column, lon: Column, lat0: float, lon0: float,
                 radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Haversine distance in km from (lat, lon) columns to a fixed point (atan2 form)."""
    dlat = F.radians(F.lit(lat0) - lat)
    dlon = F.radians(F.lit(lon0) - lon)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(F.radians(lat)) * F.cos(F.radians(F.lit(lat0))) * F.pow(F.sin(dlon / 2), 2)
    return F.lit(2.0 * radius_km) * F.atan2(F.sqrt(a), F.sqrt(F.lit(1.0) - a))


def valid_point(lat: Column, lon: Column) -> Column:
    """Whether both coordinates are known and on the globe."""
    return lat.isNotNull() & lon.isNotNull() & lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0)


def sphere_cube(lat: Column, lon: Column, km: float) -> Column:
    """The cube, a little over ``km`` wide, that holds a point of the globe seen as a ball in space.

    Unlike cells of degrees, cubes keep their width towards the poles and know no date line.
    """
    phi, lam, size = F.radians(lat), F.radians(lon), EARTH_RADIUS_KM / (km * 1.001)
    parts = {"x": F.cos(phi) * F.cos(lam), "y": F.cos(phi) * F.sin(lam), "z": F.sin(phi)}
    return F.struct(*[F.floor(part * size).cast("int").alias(axis) for axis, part in parts.items()])


def nearby_cubes(lat: Column, lon: Column, km: float) -> Column:
    """The cubes in which all points within ``km`` lie: a point's own cube and the 26 around it."""
    own = sphere_cube(lat, lon, km)
    return F.array(*[F.struct(*[(own[axis] + step).alias(axis) for axis, step in zip("xyz", steps)])
                     for steps in product((-1, 0, 1), repeat=3)])


def nearest_city(lat: Column, lon: Column,
                 centres: Sequence[tuple[str, float, float]] = CITY_CENTRES,
                 max_km: float = CITY_RADIUS_KM, radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Single-expression form of :func:`with_nearest_city`, for use inside lambdas.

    Each centre's haversine term appears twice, so prefer
    :func:`with_nearest_city` on a DataFrame where code size matters.
    """
    phi, lam = F.radians(lat), F.radians(lon)
    terms = []
    for _, c_lat, c_lon in centres:
        s_lat = F.sin((F.lit(math.radians(c_lat)) - phi) / 2)
        s_lon = F.sin((F.lit(math.radians(c_lon)) - lam) / 2)
        terms.append(s_lat * s_lat + F.cos(phi) * F.lit(math.cos(math.radians(c_lat))) * s_lon * s_lon)
    best = F.least(*terms)
    pick = None
    for (city, _, _), t in zip(centres, terms):
        pick = F.when(t == best, F.lit(city)) if pick is None else pick.when(t == best, F.lit(city))
    dist = F.lit(2.0 * radius_km) * F.atan2(F.sqrt(best), F.sqrt(F.lit(1.0) - best))
    return F.when(valid_point(lat, lon) & (dist <= F.lit(max_km)), pick).otherwise(F.lit(UNKNOWN_CITY))


def with_nearest_city(df: DataFrame, lat: str, lon: str, out: str = "city",
                      centres: Sequence[tuple[str, float, float]] = CITY_CENTRES,
                      max_km: float = CITY_RADIUS_KM, radius_km: float = EARTH_RADIUS_KM) -> DataFrame:
    """Add column ``out``: the nearest centre of (lat, lon) within ``max_km``, else ``unknown``.

    Equal distances go to the centre listed first. Null coordinates and
    coordinates outside [-90, 90] x [-180, 180] give ``unknown``; 0 is a
    real coordinate.

    Centres are ranked by the haversine term ``a`` (distance is
    ``2R atan2(sqrt(a), sqrt(1 - a))``, increasing in ``a``), so only the
    winner's distance is computed. The per-row trigonometry is projected
    once and shared; the result is plain arithmetic that Spark compiles into
    the surrounding stage, with no join and no shuffle.
    """
    phi, lam, cos_phi = "__phi", "__lam", "__cos_phi"
    a_cols = [f"__a{i}" for i in range(len(centres))]
    base = df.select("*", F.radians(F.col(lat)).alias(phi), F.radians(F.col(lon)).alias(lam))
    base = base.withColumn(cos_phi, F.cos(F.col(phi)))
    terms = []
    for name, (_, c_lat, c_lon) in zip(a_cols, centres):
        s_lat = F.sin((F.lit(math.radians(c_lat)) - F.col(phi)) / 2)
        s_lon = F.sin((F.lit(math.radians(c_lon)) - F.col(lam)) / 2)
        terms.append((s_lat * s_lat + F.col(cos_phi) * F.lit(math.cos(math.radians(c_lat))) * s_lon * s_lon).alias(name))
    ranked = base.select("*", *terms).withColumn("__best", F.least(*[F.col(c) for c in a_cols]))
    pick = None
    for (city, _, _), c in zip(centres, a_cols):
        cond = F.col(c) == F.col("__best")
        pick = F.when(cond, F.lit(city)) if pick is None else pick.when(cond, F.lit(city))
    best = F.col("__best")
    dist = F.lit(2.0 * radius_km) * F.atan2(F.sqrt(best), F.sqrt(F.lit(1.0) - best))
    placed = F.when(valid_point(F.col(lat), F.col(lon)) & (dist <= F.lit(max_km)), pick).otherwise(F.lit(UNKNOWN_CITY))
    return seal(ranked, placed.alias(out)).drop(phi, lam, cos_phi, *a_cols, "__best")


def seal(df: DataFrame, *columns: Column) -> DataFrame:
    """Add computed columns as the output of a one-row generator.

    Filters on a projected column are pushed below the projection with the
    column's expression copied in (Catalyst does so for ``city <> 'unknown'``
    or a join's inferred ``city IS NOT NULL``), which multiplies the
    generated code of large expressions. A generator's output cannot be
    pushed through, so each expression is evaluated exactly once, here.
    """
    return df.select("*", F.inline(F.array(F.struct(*columns))))


def city_in_text(text: Column, centres: Sequence[tuple[str, float, float]] = CITY_CENTRES) -> Column:
    """First centre name (in list order) contained in the lower-cased text, else null."""
    lowered = F.lower(text)
    expr = None
    for name, _, _ in centres:
        cond = lowered.contains(name)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr
