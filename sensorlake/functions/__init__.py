"""Column expressions shared by batch and streaming jobs."""

from ._util import as_col, null_if_nan
from .features import (
    MEASURES,
    VALID_RANGES,
    aqi_category,
    bucketize,
    clamp,
    comfort_index,
    day_of_week,
    fahrenheit,
    heat_index_f,
    in_range,
    is_weekend,
    kelvin,
    mysql_week,
    period_order,
    time_key,
    time_period,
    to_celsius,
)
from .logs import parse_access_log, parse_log_columns, with_parsed_log
from .text import clean_location, clean_status, standardize_name, title_case_runs

__all__ = [
    "MEASURES",
    "VALID_RANGES",
    "aqi_category",
    "as_col",
    "bucketize",
    "clamp",
    "clean_location",
    "clean_status",
    "comfort_index",
    "day_of_week",
    "fahrenheit",
    "heat_index_f",
    "in_range",
    "is_weekend",
    "kelvin",
    "mysql_week",
    "null_if_nan",
    "parse_access_log",
    "parse_log_columns",
    "period_order",
    "standardize_name",
    "time_key",
    "time_period",
    "title_case_runs",
    "to_celsius",
    "with_parsed_log",
]
