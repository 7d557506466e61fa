"""Scalar column functions.

All of them are built from ``pyspark.sql.functions``, so they run inside
whole-stage code generation with no Python worker involved.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional point (or a
# point followed by digits), optional exponent. Text such as 'nan', 'inf',
# hex or a trailing letter does not match and parses to null.
DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Mean Earth radius in statute miles used for great-circle distances.
EARTH_RADIUS_MILES = 3958.8


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def daily_rate(total: Column | str, days: int = 365) -> Column:
    """A total spread evenly over ``days`` days, in floating point."""
    return _col(total).cast("double") / F.lit(float(days))


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator`` as a double; null when either side is null
    or the denominator is 0."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def split_pieces(text: Column | str, sep: str = ",") -> Column:
    """Split text at every occurrence of ``sep``, keeping empty pieces."""
    return F.split(_col(text), re.escape(sep), -1)


def split_field(text: Column | str, index: int, parts: int = 2, sep: str = ",") -> Column:
    """Piece ``index`` of ``text`` split at ``sep``, or null unless the text
    splits into exactly ``parts`` pieces."""
    pieces = split_pieces(text, sep)
    return F.when(F.size(pieces) == parts, F.get(pieces, index))


def parse_double(text: Column | str) -> Column:
    """Trim blanks and read a decimal number; anything else gives null."""
    trimmed = F.trim(_col(text))
    return F.when(trimmed.rlike(DECIMAL_NUMBER), trimmed.try_cast("double"))


def latitude(coordinates: Column | str, sep: str = ",") -> Column:
    """First of exactly two separated numbers in a coordinates text."""
    return parse_double(split_field(coordinates, 0, 2, sep))


def longitude(coordinates: Column | str, sep: str = ",") -> Column:
    """Second of exactly two separated numbers in a coordinates text."""
    return parse_double(split_field(coordinates, 1, 2, sep))


def haversine_miles(
    lat1: Column | str,
    lon1: Column | str,
    lat2: Column | str,
    lon2: Column | str,
    radius: float = EARTH_RADIUS_MILES,
) -> Column:
    """Great-circle distance between two points given in degrees."""
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    half_dlat = (p2 - p1) / 2
    half_dlon = (F.radians(_col(lon2)) - F.radians(_col(lon1))) / 2
    a = F.pow(F.sin(half_dlat), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(half_dlon), 2)
    # Rounding can lift the root a little above 1 for opposite points.
    return F.lit(2 * radius) * F.asin(F.least(F.sqrt(a), F.lit(1.0)))


def normalized_sex(sex: Column | str) -> Column:
    """Sex code trimmed and upper-cased, so 'f ' and 'F' agree."""
    return F.upper(F.trim(_col(sex)))


def clean_code(code: Column | str) -> Column:
    """An airport code without outer spaces, letters a to z made capital; null
    if nothing is left."""
    small = "abcdefghijklmnopqrstuvwxyz"
    return F.nullif(F.translate(F.trim(_col(code)), small, small.upper()), F.lit(""))
