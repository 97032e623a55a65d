"""Raw poll tables: one row per landed poll, ``raw_json`` a JSON array of API responses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoflow.functions.json import json_one_value_list, large_array_elements, single_value, struct_type
from meteoflow.session import spread_small_input

# Longer texts (in bytes) are split into elements first: a VARIANT holds 128 MB at most, and short
# values take several times their text's size in it.
LARGE_TEXT = 16 * 1024**2


def _parsed(raw: DataFrame, text_col: str) -> DataFrame:
    """Raw rows with ``_values`` (see :func:`json_one_value_list`), or ``_elements`` for large texts."""
    rows, text = spread_small_input(raw.select("batch_id", "ingested_at", text_col)), F.col(text_col)
    large = F.octet_length(text) > LARGE_TEXT
    return rows.select(
        "batch_id", "ingested_at",
        F.when(~large, json_one_value_list(text)).alias("_values"), F.when(large, large_array_elements(text)).alias("_elements"),
    )


def _exploded(parsed: DataFrame, type_: str, name: str) -> DataFrame:
    """One row per element, read as ``type_``."""
    small = F.try_variant_get(single_value("_values"), "$", f"array<{type_}>")
    large = F.transform("_elements", lambda e: F.try_variant_get(e, "$", type_))
    return parsed.select("batch_id", "ingested_at", F.posexplode(F.coalesce(small, large)).alias("pos", name))


def count_elements(raw: DataFrame, text_col: str = "raw_json") -> DataFrame:
    """``batch_id, ingested_at, n_elements`` of each raw row; NULL, invalid or non-array text has none."""
    items = F.coalesce(F.try_variant_get(single_value("_values"), "$", "array<variant>"), F.col("_elements"))
    return _parsed(raw, text_col).select("batch_id", "ingested_at", F.coalesce(F.size(items), F.lit(0)).alias("n_elements"))


def flatten_batches(raw: DataFrame, text_col: str = "raw_json") -> DataFrame:
    """One row per array element: ``batch_id, ingested_at, pos, element`` (a VARIANT).

    NULL, invalid or non-array text and ``[]`` give no rows, without failing the job. ``pos``
    counts from 0 in array order. Each raw row is parsed once; all field reads downstream work
    on the parsed VARIANT.
    """
    return _exploded(_parsed(raw, text_col), "variant", "element")


def flatten_typed(raw: DataFrame, fields: dict, text_col: str = "raw_json") -> DataFrame:
    """One row per array element read into a typed struct: ``batch_id, ingested_at, pos, record``.

    Like :func:`flatten_batches`, but the whole array is cast once to
    ``array<struct<fields>>`` and the typed records are exploded, instead of materializing each
    element as its own VARIANT first. Field rules are those of :func:`jstruct`: a missing key or
    a value of another type makes only that field NULL, and an element that is not an object
    gives a NULL record (all fields NULL). NULL, invalid or non-array text and ``[]`` give no
    rows.
    """
    return _exploded(_parsed(raw, text_col), struct_type(fields), "record")
