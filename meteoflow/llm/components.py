"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoflow.session import work_dir


def _to_least(edges: DataFrame) -> DataFrame:
    """One round: neighbours above a node move to its least neighbour, then so do those below."""
    both = edges.union(edges.select("b", "a")).distinct()
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    up = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").distinct()
    low = up.groupBy("a").agg(F.min("b").alias("m"))
    joined = up.join(low, "a")
    return joined.select("a", F.col("m").alias("b")).union(joined.where("b <> m").select("b", "m")).distinct()


def least_reachable(edges: DataFrame) -> DataFrame:
    """Rows ``(node, least)``: the least node that each node of ``edges (a, b)`` can reach.

    Nodes that are the least of their component themselves have no row. Rows with a null or with
    two equal ends are ignored. Each round is stored, which cuts the plan and survives the loss of
    executors; rounds grow with the logarithm of the longest path.
    """
    spark = edges.sparkSession
    now = edges.toDF("a", "b").where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    seen = None
    while True:
        path = work_dir(spark, "components")
        now.write.parquet(path)
        now = spark.read.schema("a long, b long").parquet(path)
        mark = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == seen or mark[0] == 0:
            return now.toDF("node", "least")
        seen, now = mark, _to_least(now)
