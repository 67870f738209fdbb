"""Column expressions shared by the operators (all JVM-side built-ins)."""

from driftwood.functions.text import (
    WHITESPACE_TOKEN,
    first_colon_part,
    split_whitespace,
    token_weight,
)
from driftwood.functions.values import (
    AIS_NOT_AVAILABLE,
    abs_difference,
    cast_float,
    decimal_value,
    event_day,
    guarded_ratio,
    haversine_nm,
    hour_start,
    is_decimal_text,
    parse_event_time,
    position_key,
    short_double_text,
    to_day,
)

__all__ = [
    "AIS_NOT_AVAILABLE",
    "WHITESPACE_TOKEN",
    "abs_difference",
    "cast_float",
    "decimal_value",
    "event_day",
    "first_colon_part",
    "guarded_ratio",
    "haversine_nm",
    "hour_start",
    "is_decimal_text",
    "parse_event_time",
    "position_key",
    "short_double_text",
    "split_whitespace",
    "to_day",
    "token_weight",
]
