"""Cells on the globe for joins by distance.

The globe is cut into bands of latitude, and each band into columns about as
wide as the band is high.  A point lies in one home cell; a circle covers all
cells that points within it can have as home.  Joining home cells to covered
cells thus finds every pair within a distance, also across the 180-degree
meridian and at the poles, and each pair once per side.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from driftwood.functions.values import EARTH_RADIUS_NM

#: Height of a band in degrees: six nautical miles.
CELL_DEGREES = 0.1


def _columns(band: Column, size: float) -> Column:
    """Number of columns of a band, by its edge nearer to a pole."""
    edge = F.greatest(F.abs(band * size - 90), F.abs((band + 1) * size - 90))
    return F.greatest(F.floor(F.cos(F.radians(F.least(edge, F.lit(90.0)))) * 360 / size), F.lit(1).cast("long"))


def home_cell(longitude: Column, latitude: Column, size: float = CELL_DEGREES) -> Column:
    """The cell of a point."""
    band = F.floor((latitude + 90) / size)
    columns = _columns(band, size)
    return F.struct(band.alias("band"), F.pmod(F.floor((longitude + 180) / 360 * columns), columns).alias("column"))


def cells_within(longitude: Column, latitude: Column, radius_nm: Column, size: float = CELL_DEGREES) -> Column:
    """All cells, as an array, that hold points within ``radius_nm`` of a point."""
    angle = radius_nm / EARTH_RADIUS_NM * (1 + 1e-9) + 1e-12
    high = F.degrees(angle)
    # How far east and west the circle reaches; a circle around a pole reaches everywhere.
    wide = F.when(F.abs(latitude) + high < 90, F.degrees(F.asin(F.sin(angle) / F.cos(F.radians(latitude))))).otherwise(180.0)
    bottom = F.floor((F.greatest(latitude - high, F.lit(-90.0)) + 90) / size)
    top = F.floor((F.least(latitude + high, F.lit(90.0)) + 90) / size)

    def row(band: Column) -> Column:
        columns = _columns(band, size)
        first = F.floor((longitude + 180 - wide - 1e-9) / 360 * columns)
        last = F.least(F.floor((longitude + 180 + wide + 1e-9) / 360 * columns), first + columns - 1)
        return F.transform(F.sequence(first, last), lambda c: F.struct(band.alias("band"), F.pmod(c, columns).alias("column")))

    return F.flatten(F.transform(F.sequence(bottom, top), row))
