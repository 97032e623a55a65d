"""Air-quality station payloads: header, pollutant, forecast and attribution tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteoflow.functions.json import is_object, is_text, jdouble, jget, jlong, jstr
from meteoflow.functions.time import epoch_to_utc, parse_iso_date, parse_iso_instant, utc_to_local
from meteoflow.operators.dedup import LANDING_ORDER, keep_first
from meteoflow.sources.raw import flatten_batches

ELEMENT_KEY = ("batch_id", "pos")


def station_elements(raw: DataFrame) -> DataFrame:
    """Elements of the raw air-quality table: ``batch_id, ingested_at, pos, element``.

    Copies of a batch give copies of its elements. The tables below read their fields first and
    then keep one row per ``(batch_id, pos)``, so the shuffle moves fields and never raw JSON.
    """
    return flatten_batches(raw)


def _once(rows: DataFrame) -> DataFrame:
    return rows.dropDuplicates(list(ELEMENT_KEY))


def _inline_once(payloads: DataFrame, entries: Column) -> DataFrame:
    return _once(payloads.select(*ELEMENT_KEY, _idx(), entries.alias("_entries"))).select(*ELEMENT_KEY, "idx", F.inline("_entries"))


def ok_payloads(elements: DataFrame) -> DataFrame:
    """Elements whose status is the text 'ok' and whose ``data`` is an object."""
    e = F.col("element")
    return elements.where((jstr(e, "$.status") == F.lit("ok")) & is_object(jget(e, "$.data", "variant")))


def _idx():
    return jlong("element", "$.data.idx").alias("idx")


def _measurement_time():
    return parse_iso_instant(jstr("element", "$.data.time.iso")).alias("measurement_time")


def _header_columns() -> list:
    e = F.col("element")
    return [
        _idx(),
        jstr(e, "$.data.city.name").alias("city_name"),
        jstr(e, "$.data.city.url").alias("city_url"),
        jdouble(e, "$.data.city.geo[0]").alias("latitude"),
        jdouble(e, "$.data.city.geo[1]").alias("longitude"),
        jlong(e, "$.data.aqi").alias("aqi"),
        jstr(e, "$.data.dominentpol").alias("dominent_pol"),
        _measurement_time(),
    ]


HEADER_COLUMNS = ["idx", "city_name", "city_url", "latitude", "longitude", "aqi", "dominent_pol", "measurement_time"]


def station_header(payloads: DataFrame) -> DataFrame:
    """One row per observation: station, link, float coordinates, AQI, dominant pollutant and
    the zoned measurement instant (``time.iso`` read with its offset)."""
    return _once(payloads.select(*ELEMENT_KEY, *_header_columns()))


def _pollutant_entries():
    """``array<struct<pollutant, value>>`` of the observation's ``data.iaqi`` readings."""
    readings = F.try_variant_get(F.col("element"), "$.data.iaqi", "map<string,variant>")
    return F.transform(
        F.map_entries(readings),
        lambda kv: F.struct(
            kv["key"].alias("pollutant"),
            jdouble(kv["value"], "$.v").alias("value"),
        ),
    )


def _forecast_entries():
    """``array<struct<pollutant, entry_pos, jour, avg_value, max_value, min_value>>`` of all
    ``data.forecast.daily`` lists; keys with empty lists contribute nothing."""
    daily = F.try_variant_get(F.col("element"), "$.data.forecast.daily", "map<string,variant>")

    def entries(kv):
        items = F.try_variant_get(kv["value"], "$", "array<variant>")
        return F.transform(
            F.coalesce(items, F.array().cast("array<variant>")),
            lambda x, i: F.struct(
                kv["key"].alias("pollutant"),
                i.alias("entry_pos"),
                parse_iso_date(jstr(x, "$.day")).alias("jour"),
                jlong(x, "$.avg").alias("avg_value"),
                jlong(x, "$.max").alias("max_value"),
                jlong(x, "$.min").alias("min_value"),
            ),
        )

    return F.flatten(F.transform(F.map_entries(daily), entries))


def _attribution_entries():
    """``array<struct<attr_pos, source_name, source_url, source_logo>>`` of ``data.attributions``."""
    items = F.try_variant_get(F.col("element"), "$.data.attributions", "array<variant>")
    return F.transform(
        items,
        lambda x, i: F.struct(
            i.alias("attr_pos"),
            jstr(x, "$.name").alias("source_name"),
            jstr(x, "$.url").alias("source_url"),
            jstr(x, "$.logo").alias("source_logo"),
        ),
    )


def explode_pollutants(payloads: DataFrame) -> DataFrame:
    """One row per observation and ``data.iaqi`` key: ``(batch_id, pos, idx, pollutant, value)``."""
    return _inline_once(payloads, _pollutant_entries())


def explode_forecast(payloads: DataFrame) -> DataFrame:
    """One row per observation, forecast pollutant and daily entry."""
    return _inline_once(payloads, _forecast_entries())


def explode_attributions(payloads: DataFrame) -> DataFrame:
    """One row per observation and data provider: name, link and logo."""
    return _inline_once(payloads, _attribution_entries())


def station_fanout(payloads: DataFrame) -> DataFrame:
    """Header × pollutant readings × forecast entries × attributions per observation (18 columns
    plus ``batch_id, pos``).

    Equal to three left joins of the child tables on ``(batch_id, pos)``: an observation with P
    readings, F forecast entries and A attributions gives max(1,P)·max(1,F)·max(1,A) rows and a
    missing child leaves NULLs. Built with chained ``explode_outer`` on each element, so the
    fan-out happens where the element is; only one row per element is shuffled before it.
    """
    base = _once(payloads.select(
        "batch_id", "pos", *_header_columns(),
        _pollutant_entries().alias("_p"),
        _forecast_entries().alias("_f"),
        _attribution_entries().alias("_a"),
    ))
    header_cols = ["batch_id", "pos", *HEADER_COLUMNS]
    p = base.select(*header_cols, "_f", "_a", F.explode_outer("_p").alias("p"))
    f = p.select(*header_cols, "p", "_a", F.explode_outer("_f").alias("f"))
    a = f.select(*header_cols, "p", "f", F.explode_outer("_a").alias("a"))
    return a.select(
        *header_cols,
        F.col("p.pollutant").alias("iaqi_pollutant"),
        F.col("p.value").alias("iaqi_value"),
        F.col("f.pollutant").alias("forecast_pollutant"),
        F.col("f.jour").alias("forecast_day"),
        F.col("f.avg_value").alias("avg_value"),
        F.col("f.max_value").alias("max_value"),
        F.col("f.min_value").alias("min_value"),
        F.col("a.source_name").alias("source_name"),
        F.col("a.source_url").alias("source_url"),
        F.col("a.source_logo").alias("source_logo"),
    )


def forecast_accuracy(elements: DataFrame, local_zone: str = "Europe/Paris") -> DataFrame:
    """Forecasts against later measurements: ``n_forecasts, mean_error, mean_abs_error`` per pollutant
    and number of days ahead.

    Of several copies of an observation the earliest landed one counts, as in the clean air-quality
    table. What a station measured on a day is the mean of its readings of that local day. Forecasts for
    the day they were made on, or for an earlier one, are left out, as are those never measured.

    Equal forecasts of a station are counted before the join, so hourly repeats cost one row.
    """
    e = F.col("element")
    ok = F.coalesce((jstr(e, "$.status") == "ok") & is_object(jget(e, "$.data", "variant")), F.lit(False))
    read = elements.select(
        *LANDING_ORDER, _idx(), jlong(e, "$.data.time.v").alias("dt"), ok.alias("ok"),
        F.when(ok, _pollutant_entries()).alias("readings"), F.when(ok, _forecast_entries()).alias("forecasts"),
    )
    seen = keep_first(read, ["idx", "dt"]).where("ok and idx is not null and dt is not null")
    seen = seen.withColumn("day", F.to_date(utc_to_local(epoch_to_utc("dt"), local_zone)))
    measured = seen.select("idx", "day", F.inline("readings")).groupBy("idx", "pollutant", F.col("day").alias("jour")).agg(F.avg("value").alias("measured"))
    made = seen.select("idx", "day", F.inline("forecasts")).withColumn("lead_days", F.datediff("jour", "day")).where("lead_days >= 1 and avg_value is not null")
    counted = made.groupBy("idx", "pollutant", "jour", "lead_days", "avg_value").agg(F.count("*").alias("n"))
    error = F.col("avg_value") - F.col("measured")
    compared = counted.join(measured.where("measured is not null"), ["idx", "pollutant", "jour"])
    return compared.groupBy("pollutant", "lead_days").agg(
        F.sum("n").alias("n_forecasts"), (F.sum(error * F.col("n")) / F.sum("n")).alias("mean_error"), (F.sum(F.abs(error) * F.col("n")) / F.sum("n")).alias("mean_abs_error")
    )


def air_quality_rejects(elements: DataFrame) -> DataFrame:
    """Elements that are error payloads or lack a ``data`` object, with status and message.

    ``message`` is the element's ``message`` when it is text, else ``data`` when that is text
    (the API sends ``"data": "Unknown station"``), else NULL.
    """
    e = F.col("element")
    status_v = jget(e, "$.status", "variant")
    data_v = jget(e, "$.data", "variant")
    message_v = jget(e, "$.message", "variant")
    ok = (jstr(e, "$.status") == F.lit("ok")) & is_text(status_v) & F.coalesce(is_object(data_v), F.lit(False))
    message = F.when(F.coalesce(is_text(message_v), F.lit(False)), jstr(e, "$.message")).when(
        F.coalesce(is_text(data_v), F.lit(False)), jstr(e, "$.data")
    )
    return _once(elements.where(~F.coalesce(ok, F.lit(False))).select(
        "batch_id", "pos", "ingested_at", jstr(e, "$.status").alias("status"), message.alias("message")
    ))
