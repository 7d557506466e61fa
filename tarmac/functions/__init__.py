"""Column expressions evaluated by Spark over whole tables."""

from tarmac.functions.scalars import (
    DECIMAL_NUMBER,
    EARTH_RADIUS_MILES,
    daily_rate,
    haversine_miles,
    latitude,
    longitude,
    normalized_sex,
    parse_double,
    ratio,
    split_field,
    split_pieces,
)
from tarmac.functions.udfs import apply_udf

__all__ = [
    "DECIMAL_NUMBER",
    "EARTH_RADIUS_MILES",
    "apply_udf",
    "daily_rate",
    "haversine_miles",
    "latitude",
    "longitude",
    "normalized_sex",
    "parse_double",
    "ratio",
    "split_field",
    "split_pieces",
]
