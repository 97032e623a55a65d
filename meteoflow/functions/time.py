"""Time Column helpers. All results are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Epoch seconds outside years 1 to 9999 cannot be timestamps; they give NULL instead of failing.
_MAX_EPOCH_S = 253402300799
_MIN_EPOCH_S = -62135596800

# French month names as printed on the archive listing, January to December.
FRENCH_MONTHS = [
    "janvier", "février", "mars", "avril", "mai", "juin",
    "juillet", "août", "septembre", "octobre", "novembre", "décembre",
]


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def epoch_to_utc(seconds: Column | str) -> Column:
    """Epoch seconds to a zone-less UTC wall-clock timestamp (``timestamp_ntz``).

    ``timestamp_seconds`` followed by a cast would depend on the session zone; adding seconds to
    the zone-less epoch does not.
    """
    s = _c(seconds)
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.when(s.between(_MIN_EPOCH_S, _MAX_EPOCH_S), F.timestamp_add("SECOND", s, epoch))


def utc_to_local(ts: Column | str, zone: str = "Europe/Paris") -> Column:
    """Zone-less UTC time to the wall-clock time of ``zone``, following daylight saving."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), _c(ts))


def parse_iso_instant(text: Column | str) -> Column:
    """ISO-8601 text with an offset ('2024-01-11T22:00:00+01:00') to an instant; NULL if unreadable.

    Seconds may have a fraction, kept to the microsecond.
    """
    return F.try_to_timestamp(_c(text), F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]XXX"))


def parse_iso_date(text: Column | str) -> Column:
    """ISO day text ('2024-01-12') to a date; NULL if unreadable."""
    return F.try_to_timestamp(_c(text), F.lit("yyyy-MM-dd")).cast("date")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in seconds as a double, microseconds kept as the fraction."""
    return F.timestamp_diff("MICROSECOND", _c(start), _c(end)) / F.lit(1_000_000.0)


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in whole seconds, rounded down (towards minus infinity)."""
    micros = F.timestamp_diff("MICROSECOND", _c(start), _c(end))
    return F.floor(micros / F.lit(1_000_000)).cast("bigint")


def parse_french_date(line: Column | str) -> Column:
    """Read 'Mis à jour le 12 août 2025' as a date.

    The line is split on single spaces; tokens 4, 5 and 6 (from 0) must be a day number, a
    lower-case French month name and a year. Anything else ('1er', an unknown month, an
    impossible day) gives NULL.
    """
    tokens = F.split(_c(line), " ")
    day, month, year = F.get(tokens, 4), F.get(tokens, 5), F.get(tokens, 6)
    months = F.create_map(*[x for i, m in enumerate(FRENCH_MONTHS) for x in (F.lit(m), F.lit(i + 1))])
    month_no = F.try_element_at(months, month)
    ok = day.rlike("^[0-9]{1,2}$") & year.rlike("^[0-9]{4}$") & month_no.isNotNull()
    text = F.concat_ws("-", year, month_no.cast("string"), day)
    return F.when(ok, F.try_to_timestamp(text, F.lit("yyyy-M-d")).cast("date"))


def parse_iso_time(text: Column | str, kind: str = "instant") -> Column:
    """ISO text to an instant (``kind="instant"``, offset applied) or a date (``kind="date"``)."""
    if kind == "instant":
        return parse_iso_instant(text)
    if kind == "date":
        return parse_iso_date(text)
    raise ValueError(f"unknown kind {kind!r}")
