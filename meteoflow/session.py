"""Session-level helpers: table paths, shared work folders and size-checked broadcasts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


# Stored layout of the tables the jobs read. Reading with a known schema skips the job Spark
# would otherwise run to read a file footer and infer it.
TABLE_SCHEMAS = {
    "weather_raw": "batch_id bigint, ingested_at timestamp_ntz, raw_json string",
    "aqicn_raw": "batch_id bigint, ingested_at timestamp_ntz, raw_json string",
    "api_responses": (
        "source string, batch_id bigint, seq int, city string, http_status int, body string, "
        "error string, started_at timestamp_ntz, finished_at timestamp_ntz"
    ),
    "water_samples": ", ".join(
        f"{c} string" for c in (
            "archive", "member", "cddept", "cdreseau", "inseecommuneprinc", "nomcommuneprinc", "nomreseau",
            "referenceprel", "dateprel", "heureprel", "conclusionprel", "ugelib", "distrlib", "moalib",
            "plvconformitebacterio", "plvconformitechimique", "plvconformitereferencebact", "plvconformitereferencechim",
        )
    ),
    "resource_pages": "page_id bigint, url string, html string",
    "load_log": "table_name string, loaded_at timestamp_ntz, n_rows bigint",
    "water_archives": "file_name string, content binary",
    "locations": "ord int, name string, lat double, lon double",
    "location_aliases": "alias string, name string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one Parquet table ``<data_dir>/<name>.parquet``, with its known schema if any.

    Spark prunes columns and pushes filters into this scan on its own, so callers select and
    filter afterwards instead of reading into pandas.
    """
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    schema = TABLE_SCHEMAS.get(name)
    return spark.read.schema(schema).parquet(path) if schema else spark.read.parquet(path)


def shared_root(spark: SparkSession) -> str:
    """Folder for tables that jobs write and read back.

    It is the cluster's ``spark.checkpoint.dir`` (shared storage that every executor reaches).
    Where that is unset, the session's warehouse folder is used, which on a cluster is shared
    storage as well. A machine-local temporary folder is never used.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job`` under :func:`shared_root`."""
    return f"{shared_root(spark)}/meteoflow/{job}-{uuid.uuid4().hex[:12]}"


def broadcast_if_small(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Mark ``df`` for broadcast only when its row count is within ``max_rows``.

    Lookup tables here (places, aliases, substring indexes) are small by nature, but their
    size is checked rather than assumed. Beyond the bound the DataFrame is returned unchanged
    and Spark plans a shuffle join, with adaptive execution splitting skewed keys.
    """
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df


def ship_with_tasks(module_name: str) -> None:
    """Serialize the functions of ``module_name`` by value when Spark sends them to Python workers.

    Executors then need no copy of this package for the few steps that run Python per batch
    (HTML listing, ZIP members, HTTP fetches).
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def spread_small_input(df: DataFrame, min_share: float = 0.5) -> DataFrame:
    """Spread rows over the cluster's cores when the scan yields too few partitions.

    A small table stored as one file (one row group) is scanned by one task, which would
    also do all the CPU-heavy work that follows (JSON parsing). When the scan has fewer than
    ``min_share`` of the default parallelism, rows are redistributed round-robin; large
    inputs already have many splits and pass through untouched, so no shuffle is added there.
    """
    spark = df.sparkSession
    try:
        cores = spark.sparkContext.defaultParallelism
        parts = df.rdd.getNumPartitions()
    except Exception:
        return df
    return df.repartition(cores) if parts < cores * min_share else df


def cluster_settings(input_bytes: int, target_partition_bytes: int = 128 * 1024**2, min_partitions: int = 8) -> dict[str, str]:
    """Session settings sized for a job that reads about ``input_bytes``.

    Shuffle partitions are sized so one holds about ``target_partition_bytes`` (adaptive
    execution then merges small ones and splits skewed ones); file splits stay at the same
    size so scan tasks fit in executor memory. Apply with ``SparkSession.builder.config``.
    """
    partitions = max(min_partitions, -(-input_bytes // target_partition_bytes))
    size = f"{target_partition_bytes // 1024**2}m"
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": size,
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": size,
        "spark.sql.adaptive.skewJoin.enabled": "true",
    }
