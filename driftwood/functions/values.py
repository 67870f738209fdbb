"""Value parsing for the position log and small numeric helpers.

The log arrives as nullable text.  Two reading styles exist:

* the *lenient* reading used by the original five questions: a text that Spark
  cannot cast becomes NULL (``try_cast``), exactly like a non-ANSI cast;
* the *strict* reading of the clean load and the audits: a value must match a
  plain decimal or date-time pattern before it is cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# AIS "not available" markers (ITU-R M.1371): longitude 181, latitude 91,
# speed 102.3 knots, course 360 degrees, heading 511.
AIS_NOT_AVAILABLE = {
    "longitude": 181.0,
    "latitude": 91.0,
    "speedoverground": 102.3,
    "courseoverground": 360.0,
    "heading": 511.0,
}

DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
DATETIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z?$"
DAY_PREFIX_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( |T|$)"

EARTH_RADIUS_NM = 3440.065


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_day(c: Column | str) -> Column:
    """Calendar date the text starts with (``yyyy-mm-dd`` then end, space or ``T``).

    NULL when the prefix is not a valid date, so junk timestamps form a NULL group.
    """
    t = _col(c)
    return F.when(t.rlike(DAY_PREFIX_PATTERN), F.substring(t, 1, 10).try_cast("date"))


def cast_float(c: Column | str) -> Column:
    """Lenient 32-bit float reading; NULL when Spark cannot parse the text."""
    return _col(c).try_cast("float")


def abs_difference(a: Column | str, b: Column | str) -> Column:
    """``|a - b|`` evaluated in the operands' own (32-bit) arithmetic."""
    return F.abs(_col(a) - _col(b))


def is_decimal_text(c: Column | str) -> Column:
    """True for plain decimal numbers such as ``12``, ``-3.5`` or ``.5``."""
    return _col(c).rlike(DECIMAL_PATTERN)


def decimal_value(c: Column | str) -> Column:
    """Strict double reading: NULL unless the text is a plain decimal number."""
    t = _col(c)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def scientific_value(c: Column | str) -> Column:
    """Like :func:`decimal_value`, but the number may have an exponent."""
    t = _col(c)
    return F.when(t.rlike(DECIMAL_PATTERN.removesuffix("$") + "([eE][+-]?[0-9]+)?$"), t.try_cast("double"))


def parse_event_time(c: Column | str) -> Column:
    """Strict UTC reading of ``yyyy-mm-dd hh:mm:ss[.fff][Z]`` (``T`` allowed).

    Returns a TIMESTAMP for the instant the wall-clock text names in UTC, or
    NULL when the text has another shape or an impossible calendar value.  The
    explicit ``Z`` makes the result independent of the session time zone.
    """
    t = _col(c)
    wall = F.regexp_replace(F.regexp_replace(t, "T", " "), "Z$", "")
    return F.when(t.rlike(DATETIME_PATTERN), F.concat(wall, F.lit("Z")).try_cast("timestamp"))


def event_day(ts: Column | str) -> Column:
    """UTC calendar date of a TIMESTAMP, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int"))


def hour_start(ts: Column | str) -> Column:
    """TIMESTAMP truncated to the UTC clock hour, independent of the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(_col(ts)) / 3600) * 3600)


def position_key(lon: Column | str, lat: Column | str) -> Column:
    """Position text ``lon,lat``; NULL parts are skipped, so two NULLs give ``''``."""
    return F.concat_ws(",", _col(lon), _col(lat))


def guarded_ratio(both: Column | str, a: Column | str, b: Column | str) -> Column:
    """``both / (a + b - both)`` as a double, or 0.0 when the denominator is 0."""
    d = _col(a) + _col(b) - _col(both)
    return F.when(d == 0, F.lit(0.0)).otherwise(_col(both).cast("double") / d.cast("double"))


def short_double_text(c: Column | str) -> Column:
    """Shortest round-trip decimal text of a double, Java style.

    ``0.5``, ``1.0``, ``0.3333333333333333``; scientific with a capital ``E``
    below 0.001 or from 10^7 in magnitude (``2.44140625E-4``).
    """
    return _col(c).cast("double").cast("string")


def haversine_nm(lon1, lat1, lon2, lat2) -> Column:
    """Great-circle distance in nautical miles on a sphere of radius 3440.065; NULL if a coordinate is."""
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dphi = p2 - p1
    dlmb = F.radians(_col(lon2)) - F.radians(_col(lon1))
    h = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    # Rounding can push h past 1; ``least`` would turn a missing point into 1 as well.
    return F.lit(2 * EARTH_RADIUS_NM) * F.asin(F.when(h > 1, 1.0).otherwise(F.sqrt(h)))
