"""Planar distances on raw degrees and nearest-centroid assignment.

Zones are fitted on raw longitude and latitude degrees with the Euclidean
distance, not a great-circle one; over one city the difference does not change
which centroid is nearest often enough to matter for demand zones, and it keeps
the model the same as the one it replaces.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def squared_distance(lat: Column | str, lon: Column | str, clat, clon) -> Column:
    """(lat - clat)^2 + (lon - clon)^2 with plain products (no pow)."""
    dlat = _col(lat) - clat
    dlon = _col(lon) - clon
    return dlat * dlat + dlon * dlon


def planar_distance(lat: Column | str, lon: Column | str, clat, clon) -> Column:
    """sqrt((lat - clat)^2 + (lon - clon)^2) in degrees."""
    return F.sqrt(squared_distance(lat, lon, clat, clon))


def nearest_zone(
    lat: Column | str,
    lon: Column | str,
    centroids: Sequence[tuple[int, float, float]],
) -> Column:
    """Zone of the nearest centroid; the lowest zone wins on equal distance.

    ``centroids`` is a small, model-sized list of ``(zone, lat, lon)``. It is
    inlined as an array literal, so assignment is a projection: no join, no
    shuffle, and the model travels with the plan. Distances are compared after
    the square root, as the model defines them, so two centroids whose
    distances round to the same double tie and the lower zone is taken.
    """
    ordered = sorted(centroids, key=lambda c: c[0])
    cents = F.array(
        *[
            F.struct(F.lit(int(z)).cast("bigint").alias("zone"), F.lit(float(a)).alias("lat"), F.lit(float(o)).alias("lon"))
            for z, a, o in ordered
        ]
    )
    la, lo = _col(lat), _col(lon)
    dists = F.transform(cents, lambda c: planar_distance(la, lo, c["lat"], c["lon"]))
    pos = F.array_position(dists, F.array_min(dists))
    return F.get(cents, (pos - 1).cast("int"))["zone"]
