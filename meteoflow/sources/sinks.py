"""Table sinks: replace, append and export, each reporting the rows it wrote."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def _observed(df: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def materialize_table(df: DataFrame, path: str) -> int:
    """Replace the Parquet table at ``path`` with ``df``; returns the rows written."""
    observed, obs = _observed(df, "materialize")
    observed.write.mode("overwrite").parquet(path)
    return int(obs.get["rows"])


def append_table(df: DataFrame, path: str) -> int:
    """Append ``df`` to the Parquet table at ``path``; returns the rows written.

    The count is an observed metric of the write itself, so the input is computed once.
    """
    observed, obs = _observed(df, "append")
    observed.write.mode("append").parquet(path)
    return int(obs.get["rows"])


def write_with_fill_counts(df: DataFrame, path: str) -> tuple[int, dict[str, int]]:
    """Replace the table at ``path`` with ``df``; returns its rows and each column's non-NULL values.

    Values are counted while they are written. Column names may hold any characters and differ in
    upper and lower case alone.
    """
    spark, obs = df.sparkSession, Observation("fill")
    setting, before = "spark.sql.caseSensitive", df.sparkSession.conf.get("spark.sql.caseSensitive")
    spark.conf.set(setting, "true")
    try:
        filled = [F.count(F.col("`" + c.replace("`", "``") + "`")).alias(f"c{i}") for i, c in enumerate(df.columns)]
        df.observe(obs, F.count(F.lit(1)).alias("rows"), *filled).write.mode("overwrite").parquet(path)
        found = obs.get
    finally:
        spark.conf.set(setting, before)
    return found["rows"], {c: found[f"c{i}"] for i, c in enumerate(df.columns)}


def write_load(df: DataFrame, table_dir: str, load_id: str) -> int:
    """Write ``df`` as one load of the table at ``table_dir``; returns the rows written.

    Every load has a folder of its own, which a repeated load with the same id replaces. Batch jobs,
    scheduled jobs and streams can thus add to one table, and none doubles rows after a failure.
    """
    return materialize_table(df, f"{table_dir}/_load={load_id}")


def read_loads(spark: SparkSession, table_dir: str) -> DataFrame:
    """All rows of a table made of loads (:func:`write_load`)."""
    return spark.read.parquet(table_dir).drop("_load")


# Times with microseconds, as tables store them.
_CSV_TIMES = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def write_csv(df: DataFrame, path: str) -> int:
    """Write ``df`` as CSV with a header line: text with commas, quotes or line breaks quoted,
    inner quotes doubled, NULL as an empty field, empty text as ``""``, times with microseconds,
    no trimming. Returns the rows written."""
    observed, obs = _observed(df, "csv")
    (
        observed.write.mode("overwrite")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", '""')
        .options(**_CSV_TIMES)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return int(obs.get["rows"])


def read_csv_export(spark, path: str, schema) -> DataFrame:
    """Read back a folder written by :func:`write_csv` with the table's schema.

    The reader gives unquoted empty fields the null mark, here a control character that no text
    consists of, so that they stay apart from quoted empty text.
    """
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .option("nullValue", "\x00")
        .option("emptyValue", "")
        .options(**_CSV_TIMES)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def export_csv(tables: Mapping[str, DataFrame], out_dir: str) -> DataFrame:
    """Write each table as CSV in ``<out_dir>/<name>``; returns ``(table_name, n_rows)``."""
    counts = [(name, write_csv(df, f"{out_dir}/{name}")) for name, df in tables.items()]
    spark = next(iter(tables.values())).sparkSession
    return spark.createDataFrame(counts, "table_name string, n_rows bigint")


def export_parquet(tables: Mapping[str, DataFrame], out_dir: str) -> DataFrame:
    """Write each table as Snappy Parquet in ``<out_dir>/<name>``, replacing earlier exports;
    returns ``(table_name, n_rows)``."""
    counts = []
    for name, df in tables.items():
        observed, obs = _observed(df, "parquet")
        observed.write.mode("overwrite").option("compression", "snappy").parquet(f"{out_dir}/{name}")
        counts.append((name, int(obs.get["rows"])))
    spark = next(iter(tables.values())).sparkSession
    return spark.createDataFrame(counts, "table_name string, n_rows bigint")


def concat_by_name(dfs: list[DataFrame]) -> DataFrame:
    """Union by column name, keeping duplicates and filling missing columns with NULL."""
    if not dfs:
        raise ValueError("concat_by_name needs at least one DataFrame")
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out
