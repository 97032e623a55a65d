"""Full scans of stored tables, by folder or by catalog name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def scan_table(spark: SparkSession, layer: str, name: str) -> DataFrame:
    """Scan table ``name`` of a layer.

    ``layer`` is either a folder holding one Parquet table per name (``<layer>/<name>.parquet``
    or ``<layer>/<name>``), or, when it has no slash, a catalog database read with
    ``spark.table``. Column pruning and filter pushdown reach the scan either way.
    """
    if "/" not in layer and ":" not in layer:
        return spark.table(f"{layer}.{name}")
    base = layer.rstrip("/")
    try:
        return spark.read.parquet(f"{base}/{name}.parquet")
    except Exception:
        return spark.read.parquet(f"{base}/{name}")
