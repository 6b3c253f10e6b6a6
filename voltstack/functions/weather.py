"""Weather classification and degree-day expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Base temperature of heating and cooling degree days, in degrees Celsius.
DEGREE_DAY_BASE = 18
# Standard sea-level pressure in hPa, used when a source reports none.
STANDARD_PRESSURE = 1013.25


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def weather_condition(precipitation="precipitation", wind_speed="wind_speed",
                      cloud_cover="cloud_cover", temperature="temperature_avg") -> Column:
    """First rule that holds; a comparison with NULL is false.

    precipitation > 5: Snow below 0 degrees, else Rain; wind > 50: Windy;
    cloud < 20 Clear, < 50 Partly Cloudy, < 80 Cloudy; otherwise Overcast.
    """
    p, w, c, t = _c(precipitation), _c(wind_speed), _c(cloud_cover), _c(temperature)
    heavy = F.coalesce(p > 5, F.lit(False))
    return (F.when(heavy & F.coalesce(t < 0, F.lit(False)), "Snow")
            .when(heavy, "Rain")
            .when(F.coalesce(w > 50, F.lit(False)), "Windy")
            .when(F.coalesce(c < 20, F.lit(False)), "Clear")
            .when(F.coalesce(c < 50, F.lit(False)), "Partly Cloudy")
            .when(F.coalesce(c < 80, F.lit(False)), "Cloudy")
            .otherwise("Overcast"))


def heating_degree_days(mean="temperature_mean") -> Column:
    """max(18 - mean, 0); NULL when the mean is NULL. Exact decimal arithmetic."""
    m = _c(mean)
    return F.when(m.isNotNull(), F.greatest(F.lit(DEGREE_DAY_BASE) - m, F.lit(0))).cast("decimal(5,2)")


def cooling_degree_days(mean="temperature_mean") -> Column:
    """max(mean - 18, 0); NULL when the mean is NULL."""
    m = _c(mean)
    return F.when(m.isNotNull(), F.greatest(m - F.lit(DEGREE_DAY_BASE), F.lit(0))).cast("decimal(5,2)")


def solar_proxy(cloud_cover="cloud_cover") -> Column:
    """Clear-sky share of 1000 W/m2: (100 - cloud) / 100 x 1000; NULL without cloud cover."""
    c = _c(cloud_cover)
    return (F.lit(100) - c) / 100 * 1000


def plausible_temperature(temperature="temperature_avg", bound: int = 80) -> Column:
    """The temperature when within +-bound degrees (bounds kept), else NULL."""
    t = _c(temperature)
    return F.when(t.between(-bound, bound), t)
