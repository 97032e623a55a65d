"""Air-quality index bands."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Upper bound (inclusive), colour and label of each AQI band, lowest first; above the last bound
# the index is red, "Très mauvais".
AQI_BANDS = [(50, "green", "Bon"), (100, "yellow", "Modéré"), (150, "orange", "Mauvais")]
AQI_TOP_BAND = ("red", "Très mauvais")


def _band(aqi: Column, field: int, bands, top) -> Column:
    expr = None
    for bound, *names in bands:
        cond, value = aqi <= F.lit(bound), F.lit(names[field])
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return F.when(aqi.isNull(), F.lit(None).cast("string")).otherwise(expr.otherwise(F.lit(top[field])))


def aqi_band_color(aqi: Column | str, bands=AQI_BANDS, top=AQI_TOP_BAND) -> Column:
    """Colour of the AQI band: green up to 50, yellow up to 100, orange up to 150, else red."""
    return _band(F.col(aqi) if isinstance(aqi, str) else aqi, 0, bands, top)


def aqi_band_label(aqi: Column | str, bands=AQI_BANDS, top=AQI_TOP_BAND) -> Column:
    """Label of the AQI band: Bon, Modéré, Mauvais or Très mauvais; NULL stays NULL."""
    return _band(F.col(aqi) if isinstance(aqi, str) else aqi, 1, bands, top)


def aqi_band(aqi: Column | str, bands=AQI_BANDS, top=AQI_TOP_BAND) -> Column:
    """``struct<color, label>`` of the AQI band; NULL AQI gives NULL fields."""
    return F.struct(aqi_band_color(aqi, bands, top).alias("color"), aqi_band_label(aqi, bands, top).alias("label"))
