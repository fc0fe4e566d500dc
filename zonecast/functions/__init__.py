"""Column expressions. Every function takes and returns ``Column`` objects and
stays inside Spark's native expression set, so plans keep whole-stage codegen."""

from zonecast.functions.time import (
    WEEKDAY_NAMES,
    fractional_hour,
    normalize_weekday,
    parse_trip_time,
    split_datetime,
    time_slot,
    weekday_name,
)
from zonecast.functions.geometry import nearest_zone, planar_distance, squared_distance
from zonecast.functions.logistic import (
    best_class,
    linear_margin,
    logistic_loss,
    sigmoid,
)

__all__ = [
    "WEEKDAY_NAMES",
    "best_class",
    "fractional_hour",
    "linear_margin",
    "logistic_loss",
    "nearest_zone",
    "normalize_weekday",
    "parse_trip_time",
    "planar_distance",
    "sigmoid",
    "split_datetime",
    "squared_distance",
    "time_slot",
    "weekday_name",
]
