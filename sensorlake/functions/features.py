"""Derived sensor features: calendar fields, units, heat index, air quality, comfort."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ._util import as_col

# Inclusive physically valid ranges of the four measures.
VALID_RANGES = {
    "temperature_celsius": (-50.0, 60.0),
    "humidity_percent": (0.0, 100.0),
    "pressure_hpa": (900.0, 1100.0),
    "air_quality_aqi": (0.0, 500.0),
}
MEASURES = tuple(VALID_RANGES)

# Time of day by clock hour: 0-6 Night, 7-12 Morning, 13-18 Afternoon, 19-23 Evening.
PERIODS = (("Night", 0, 6), ("Morning", 7, 12), ("Afternoon", 13, 18), ("Evening", 19, 23))

# Air-quality index categories, upper bounds inclusive; above the last, Hazardous.
AQI_LEVELS = (
    (50, "Good"),
    (100, "Moderate"),
    (150, "Unhealthy for Sensitive Groups"),
    (200, "Unhealthy"),
    (300, "Very Unhealthy"),
)

# Nine-term Rothfusz regression of the heat index (T in °F, RH in %).
ROTHFUSZ = (
    -42.379,
    2.04901523,
    10.14333127,
    -0.22475541,
    -0.00683783,
    -0.05481717,
    0.00122874,
    0.00085282,
    -0.00000199,
)


def day_of_week(ts) -> Column:
    """Monday 0 … Sunday 6."""
    return F.weekday(as_col(ts))


def is_weekend(ts) -> Column:
    return day_of_week(ts) >= 5


def time_period(hour) -> Column:
    h = as_col(hour)
    expr = None
    for label, lo, hi in PERIODS:
        cond = h.between(lo, hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def period_order(hour) -> Column:
    h = as_col(hour)
    expr = None
    for i, (_, lo, hi) in enumerate(PERIODS):
        cond = h.between(lo, hi)
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr


def time_key(ts) -> Column:
    """yyyyMMddHH of the instant, as a number."""
    return F.date_format(as_col(ts), "yyyyMMddHH").cast("bigint")


def fahrenheit(t) -> Column:
    return as_col(t) * 9.0 / 5.0 + 32.0


def kelvin(t) -> Column:
    return as_col(t) + 273.15


def heat_index_f(t_celsius, humidity, formula: str = "full") -> Column:
    """Heat index in °F: the temperature itself below 80 °F, else Rothfusz.

    ``formula='truncated'`` keeps only the first four terms, a known defective
    variant kept for comparison.
    """
    tf = fahrenheit(t_celsius)
    rh = as_col(humidity)
    c = ROTHFUSZ
    terms = [F.lit(c[0]), c[1] * tf, c[2] * rh, c[3] * tf * rh]
    if formula == "full":
        terms += [
            c[4] * tf * tf,
            c[5] * rh * rh,
            c[6] * tf * tf * rh,
            c[7] * tf * rh * rh,
            c[8] * tf * tf * rh * rh,
        ]
    poly = terms[0]
    for t in terms[1:]:
        poly = poly + t
    return (
        F.when(as_col(t_celsius).isNull() | rh.isNull(), F.lit(None).cast("double"))
        .when(tf < 80.0, tf)
        .otherwise(poly)
    )


def to_celsius(tf) -> Column:
    return (as_col(tf) - 32.0) * 5.0 / 9.0


def aqi_category(aqi, levels: int = 6, null_label: str | None = "Unknown") -> Column:
    """Air-quality category.

    ``levels=6``: Good … Very Unhealthy, else Hazardous.  ``levels=3``: Good,
    Moderate, else Unhealthy.  A null index gives ``null_label``.
    """
    a = as_col(aqi)
    expr = F.when(a.isNull(), F.lit(null_label).cast("string"))
    if levels == 3:
        return expr.when(a <= 50, "Good").when(a <= 100, "Moderate").otherwise("Unhealthy")
    for bound, label in AQI_LEVELS:
        expr = expr.when(a <= bound, label)
    return expr.otherwise("Hazardous")


def _clamp01_100(x: Column) -> Column:
    return F.when(x < 0, F.lit(0.0)).when(x > 100, F.lit(100.0)).otherwise(x)


def comfort_index(t, h) -> Column:
    """Mean of 100-5|T-22| and 100-2|H-50|, each clamped to 0..100; null if either input is."""
    t, h = as_col(t), as_col(h)
    tc = _clamp01_100(100.0 - 5.0 * F.abs(t - 22.0))
    hc = _clamp01_100(100.0 - 2.0 * F.abs(h - 50.0))
    return F.when(t.isNull() | h.isNull(), F.lit(None).cast("double")).otherwise((tc + hc) / 2.0)


def clamp(x, lo: float, hi: float) -> Column:
    """Clamp into [lo, hi]; null stays null."""
    x = as_col(x)
    return F.when(x < lo, F.lit(float(lo))).when(x > hi, F.lit(float(hi))).otherwise(x)


def in_range(x, lo: float, hi: float) -> Column:
    """True inside the inclusive range, false outside, null for null."""
    return as_col(x).between(lo, hi)


def bucketize(x, edges, labels) -> Column:
    """Right-closed bins (edges[i], edges[i+1]] labelled; null outside all bins."""
    x = as_col(x)
    expr = None
    for lo, hi, label in zip(edges[:-1], edges[1:], labels):
        cond = (x > lo) & (x <= hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def mysql_week(d) -> Column:
    """Sunday-based week number 0..53 (days before the first Sunday are week 0)."""
    d = as_col(d)
    return F.floor((F.dayofyear(d) + 7 - F.dayofweek(d)) / 7).cast("int")
