"""Great-circle distance and a 3-D grid for nearest-place joins."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column,
                 radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance in km on a sphere (haversine form)."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2.0 * radius_km) * F.asin(F.sqrt(F.least(F.lit(1.0), a)))


def unit_vector(lat: Column, lon: Column) -> tuple[Column, Column, Column]:
    """Point on the unit sphere; distances there need no longitude wrap or pole care."""
    phi, lmb = F.radians(lat), F.radians(lon)
    return F.cos(phi) * F.cos(lmb), F.cos(phi) * F.sin(lmb), F.sin(phi)


def grid_cell_size(max_km: float, radius_km: float = EARTH_RADIUS_KM) -> float:
    """Cube side on the unit sphere that equals the chord of ``max_km``.

    Two points within ``max_km`` of each other lie in the same or adjacent
    cells, so a join on the 27 neighbouring cells finds every candidate.
    """
    chord = 2.0 * math.sin(min(max_km / (2.0 * radius_km), math.pi / 2))
    return max(chord, 1e-9)


def grid_cell(lat: Column, lon: Column, cell: float) -> list[Column]:
    x, y, z = unit_vector(lat, lon)
    return [F.floor(v / F.lit(cell)).cast("long") for v in (x, y, z)]
