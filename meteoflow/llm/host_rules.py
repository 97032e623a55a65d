"""Quality rules for documents that take the reputation of their host into account.

Every text is measured once, with built-in functions only. Rule failures are then counted per
host, and each host's failure rate is drawn towards the rate of all hosts by a beta prior fitted
to them, so that a host with few documents is not judged by chance. The same prior tells which
hosts are clearly worse than the rest. Documents take the verdict
of their host together with their own measures.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflow.session import read_table, work_dir

BLANKS = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")


def _lines_with_words(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))


def _words_in_repeats(pairs: Column) -> Column:
    """Words covered by three-word windows that occur twice or more.

    ``pairs`` holds (hash, position) of every window in sorted order, so equal windows are
    neighbours. It must be a column of its own: it is looked up for every element.
    """
    repeated = F.filter(pairs, lambda p, k: (p["h"] == F.get(pairs, k - 1)["h"]) | (p["h"] == F.get(pairs, k + 1)["h"]))
    covered = F.flatten(F.transform(repeated, lambda p: F.array(p["i"], p["i"] + 1, p["i"] + 2)))
    return F.size(F.array_distinct(covered))


def measure_texts(docs: DataFrame) -> DataFrame:
    """Add the measures of ``text`` as a struct ``measures``; a null text has no words or lines."""
    n = F.col("_n")
    words = F.col("_words")
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    return (
        docs.withColumn("_text", F.coalesce("text", F.lit("")))
        .withColumn("_words", F.array_remove(F.split("_text", BLANKS), ""))
        .withColumn("_n", F.size("_words"))
        .withColumn("_windows", F.when(n < 4, F.array().cast("array<bigint>")).otherwise(F.transform(F.slice("_words", 1, n - 2), lambda w, i: F.xxhash64(w, words[i + 1], words[i + 2]))))
        .withColumn("_pairs", F.when(repeats, F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
        .withColumn("_lines", _lines_with_words(F.col("_text")))
        .withColumn(
            "measures",
            F.struct(
                n.cast("long").alias("n_words"),
                F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
                F.length(F.regexp_replace("_text", f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
                (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
                F.when(F.col("_pairs").isNull(), F.lit(0)).otherwise(_words_in_repeats(F.col("_pairs"))).cast("long").alias("n_repeat_words"),
                F.size("_lines").cast("long").alias("n_lines"),
            ),
        )
        .drop("_text", "_words", "_n", "_windows", "_pairs", "_lines")
    )


def bad_host_rate(mean: float, weight: float, most: float) -> float:
    """The failure rate above which a host is clearly worse than the rest, ``most`` at the highest.

    It is two standard deviations above the mean of the hosts' rates under their beta prior, and at
    least twice that mean, so that small differences between much the same hosts do not count.
    """
    return min(most, max(2 * mean, mean + 2 * math.sqrt(mean * (1 - mean) / (weight + 1))))


def judge_documents(docs: DataFrame, carry: list[str] | None = None, host: str = "source", bad_rate: float = 0.8, trusted_rate: float = 0.001) -> DataFrame:
    """Rows ``(doc, measures, base_failed, host_rate, kept)``.

    ``doc`` is a struct of the given row, or of the columns named in ``carry``.

    A document is rejected if it is short or repeats itself (``base_failed``), if its host's
    failure rate is clearly above that of other hosts or above ``bad_rate``, or if it is full of symbols or repeated lines itself and
    its host's rate is above ``trusted_rate``: a stray hit on a clean host is let pass.

    ``docs`` needs ``text`` and the host column; null and empty hosts count as one host. Other
    columns and repeated rows are kept as they are; an empty table gives an empty result. The
    measured rows are stored once, so that counting hosts does not measure the texts again.
    """
    spark = docs.sparkSession
    row = F.struct(*[F.col(f"`{c}`") for c in carry or docs.columns])
    m = F.col("measures")
    path = work_dir(spark, "host-rules")
    (
        measure_texts(docs.select(row.alias("doc"), "text", F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host")))
        .select("doc", "measures", "host")
        .write.parquet(path, compression="zstd")
    )
    # The rules read stored measures; in one plan with the measuring they would repeat it.
    judged = spark.read.parquet(path).withColumns({
        "base_failed": (m["n_words"] < 50) | (100 * m["n_repeat_words"] > 50 * m["n_words"]),
        "marked": (100 * m["n_symbols"] > 10 * m["n_words"]) | (100 * m["n_dup_lines"] > 30 * m["n_lines"]),
    })
    hosts = judged.groupBy("host").agg(F.count("*").alias("n"), F.count_if(F.col("base_failed") | F.col("marked")).alias("failed"))
    # Method of moments: the spread of the hosts' rates beyond chance sets the prior's weight.
    rate = F.col("failed") / F.col("n")
    spread = hosts.agg(F.avg(rate).alias("mean"), F.var_pop(rate).alias("var"), F.avg(1 / F.col("n")).alias("chance"))
    mean, noise = F.col("mean"), F.col("mean") * (1 - F.col("mean"))
    between = F.greatest(F.col("var") - noise * F.col("chance"), noise * 1e-4)
    prior = spread.select(F.coalesce(mean, F.lit(0.0)), F.coalesce(F.when(noise > 0, F.greatest(noise / between - 1, F.lit(1.0))), F.lit(1.0))).first()
    rates = hosts.select("host", ((F.col("failed") + prior[0] * prior[1]) / (F.col("n") + prior[1])).alias("host_rate"))
    rejected = F.col("base_failed") | (F.col("host_rate") > bad_host_rate(*prior, bad_rate)) | (F.col("marked") & (F.col("host_rate") > trusted_rate))
    return judged.join(rates, "host").select("doc", "measures", "base_failed", "host_rate", (~rejected).alias("kept"))


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass, with the columns they came with."""
    return judge_documents(docs).where("kept").select("doc.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of every document, with its source as host."""
    judged = judge_documents(read_table(spark, data_dir, "documents"), carry=["doc_id"])
    return judged.select("doc.doc_id", *[f"measures.{c}" for c in MEASURES[:5]], "base_failed", "kept", "host_rate")
