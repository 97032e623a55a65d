"""Mixing sources to target weights by drawing blocks of their text.

The words of each source, document after document, are packed into blocks of fixed length. Every
output shard draws how many of its slots each source fills; a source's slots, numbered over all
shards, are mapped through a pseudorandom permutation of its blocks, one permutation for each
pass over the source. Joining the blocks drawn with the documents that lie in them tells how
much of every document the mix takes, and how often.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meteoflow.session import read_table, work_dir

WEIGHTS = (1, 2, 3)
MOST_REPEATS = 3
_HALF = np.uint64(0xFFFFFFFF)


def permuted(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Place of each index below ``size`` in the permutation that ``key`` picks.

    A four-round Feistel network permutes the next power of four; values that leave the range
    go through it again until all are back inside.
    """
    out, todo = index.astype(np.uint64), np.arange(len(index))
    half = np.array([max(1, (max(2, int(n)) - 1).bit_length() + 1 >> 1) for n in size], np.uint64)
    mask = (np.uint64(1) << half) - np.uint64(1)
    key = key.astype(np.int64).view(np.uint64)
    while len(todo):
        h, m, k = half[todo], mask[todo], key[todo]
        left, right = out[todo] >> h, out[todo] & m
        for turn in range(4):
            mixed = (right + k + np.uint64(turn * 0x9E3779B9)) * np.uint64(0xBF58476D1CE4E5B9)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & m)
        out[todo] = (left << h) | right
        todo = todo[out[todo] >= size[todo].astype(np.uint64)]
    return out.astype(np.int64)


def _chance(*parts: Column) -> Column:
    """A reproducible number from 0 to below 1 for the given values."""
    return F.pmod(F.xxhash64(*parts), F.lit(1 << 40)) / F.lit(float(1 << 40))


def source_targets(sizes: DataFrame) -> DataFrame:
    """Target words of each source, from rows ``(key, source, source_size)``.

    Sources in code-point order, null last, weigh 1, 2, 3, 1, ... and share the words of all. No
    target exceeds three times its source; what is over goes to the others by weight. With the
    sources sorted by cap per weight, the full ones come first, so one pass of running sums finds
    the common level. The table has one row for each source.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    fullest = Window.orderBy("room", "key").rowsBetween(Window.unboundedPreceding, -1)
    weighed = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, WEIGHTS)), (F.row_number().over(by_name) - 1) % len(WEIGHTS) + 1))
    cap = MOST_REPEATS * F.col("source_size")
    levels = weighed.withColumn("room", cap / F.col("weight")).withColumn(
        "level",
        (F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(fullest), F.lit(0)))
        / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(fullest), F.lit(0))),
    )
    level = F.coalesce(F.max(F.when(F.col("level") <= F.col("room"), F.col("level"))).over(everything), F.lit(0.0))
    return levels.withColumn("target", F.least(cap.cast("double"), level * F.col("weight"))).select("key", "source", "source_size", "target")


def _drawn_blocks(targets: DataFrame, block_words: int, shard_blocks: int, seed: int) -> DataFrame:
    """How often each block ``(key, block)`` is drawn."""
    blocks = F.ceil(F.col("source_size") / block_words)
    wanted = targets.where("source_size > 0").withColumn("blocks", blocks).withColumn("quota", F.col("blocks") * F.col("target") / F.col("source_size"))
    total = wanted.agg(F.sum("quota"), F.count("*")).first()
    # Shards have more slots than there are sources, so there are fewer draws than slots.
    shards = max(1, math.ceil((total[0] or 0) / max(shard_blocks, total[1])))
    upto = Window.orderBy("key").rowsBetween(Window.unboundedPreceding, 0)
    shard = F.col("shard")

    def filled(share: Column) -> Column:
        """Slots of a shard below a share: whole ones, and the one it cuts by chance."""
        return F.floor(share) + (_chance(F.lit(seed), shard, F.floor(share)) < share - F.floor(share)).cast("long")

    counts = (
        wanted.withColumn("upper", F.sum("quota").over(upto) / shards)
        .withColumn("lower", F.coalesce(F.lag("upper").over(Window.orderBy("key")), F.lit(0.0)))
        .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
        .select("key", "blocks", "shard", (filled(F.col("upper")) - filled(F.col("lower"))).alias("slots"))
        .where("slots > 0")
    )
    before = Window.partitionBy("key").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    slots = (
        counts.withColumn("first", F.coalesce(F.sum("slots").over(before), F.lit(0)))
        .repartition(math.ceil(shards / 16), "key", "shard")  # many tasks make the slots, also those of a large source
        .withColumn("slot", F.explode(F.sequence(F.col("first"), F.col("first") + F.col("slots") - 1)))
        .where(F.col("slot") < MOST_REPEATS * F.col("blocks"))
    )

    @F.pandas_udf("long")
    def place(index: pd.Series, size: pd.Series, key: pd.Series) -> pd.Series:
        return pd.Series(permuted(index.to_numpy(), size.to_numpy(), key.to_numpy()))

    turn = F.floor(F.col("slot") / F.col("blocks"))
    return slots.select("key", place(F.col("slot") % F.col("blocks"), "blocks", F.xxhash64(F.lit(seed), "key", turn)).alias("block")).groupBy("key", "block").agg(F.count("*").alias("times"))


def mix_sources(docs: DataFrame, carry: list[str] | None = None, block_words: int = 64, shard_blocks: int = 1 << 14, seed: int = 11) -> DataFrame:
    """Rows ``(doc, size, source_size, target, taken)``: what the mix takes of every document.

    ``doc`` is a struct of the given row, or of the columns named in ``carry``. Sizes count words.
    ``docs`` needs ``doc_id``, ``source`` and ``text``; a null text has size 0 and takes 0, a null
    source is a source of its own, repeated rows count each, and an empty table gives no rows.
    """
    path = work_dir(docs.sparkSession, "mixing")
    key = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    row = F.struct(*[F.col(f"`{c}`") for c in carry or docs.columns])
    docs.select(
        row.alias("doc"), "doc_id", F.col("source").cast("string").alias("source"), key.alias("key"), F.monotonically_increasing_id().alias("row"),
        F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("size"),
    ).write.parquet(path, compression="zstd")
    sized = docs.sparkSession.read.parquet(path)
    targets = source_targets(sized.groupBy("key", "source").agg(F.sum("size").alias("source_size")))

    # A source's documents follow each other by bucket, then by id. Running sums inside buckets
    # and over their totals give each one's place, with no task that holds a whole source.
    buckets = max(1, math.isqrt(sized.count()))
    placed = sized.where("size > 0").select("key", "row", "doc_id", "size", F.pmod(F.xxhash64("doc_id"), F.lit(buckets)).alias("bucket"))
    earlier = Window.partitionBy("key").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    bases = placed.groupBy("key", "bucket").agg(F.sum("size").alias("total")).select("key", "bucket", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("base"))
    inside = Window.partitionBy("key", "bucket").orderBy("doc_id", "size", "row").rowsBetween(Window.unboundedPreceding, -1)
    start, end = F.col("start"), F.col("start") + F.col("size")
    pieces = (
        placed.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
        .join(bases, ["key", "bucket"])
        .withColumn("start", F.col("base") + F.col("inside"))
        .withColumn("block", F.explode(F.sequence(F.floor(start / block_words), F.floor((end - 1) / block_words))))
        .select("key", "block", "row", (F.least(end, (F.col("block") + 1) * block_words) - F.greatest(start, F.col("block") * block_words)).alias("words"))
    )
    # The drawn blocks grow with the corpus, but come from the few rows of the shards, by which Spark
    # judges their size; without the hint it would collect them on the driver and broadcast them.
    drawn = _drawn_blocks(targets, block_words, shard_blocks, seed).hint("merge")
    taken = pieces.join(drawn, ["key", "block"]).groupBy("row").agg(F.sum(F.col("words") * F.col("times")).alias("taken"))
    return (
        sized.join(taken, "row", "left")
        .join(targets.drop("source"), "key")
        .select("doc", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))
    )


def mixed_documents(docs: DataFrame, seed: int = 11) -> DataFrame:
    """The mix as whole documents: each appears as often as its share taken, up to three times.

    A broken share is rounded up or down by a reproducible chance. Columns stay as they came.
    """
    share = F.when(F.col("size") > 0, F.col("taken") / F.col("size")).otherwise(0.0)
    times = F.floor(share + _chance(F.lit(seed), "doc.doc_id")).cast("int")
    return mix_sources(docs, seed=seed).select("doc", times.alias("times")).where("times > 0").select("doc", F.explode(F.array_repeat(F.lit(0), F.col("times")))).select("doc.*")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a mix of all sources, weighed 1, 2, 3 in turn, takes of every document."""
    return mix_sources(read_table(spark, data_dir, "documents"), carry=["doc_id"]).select("doc.doc_id", "size", "source_size", "target", "taken")
