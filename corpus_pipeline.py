"""Preparing a document corpus for training, stage by stage.

Each stage takes the documents that the stage before it kept, as a stored table, and returns
documents again; the last one returns their token ids and the text these decode to.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from meteoflow.llm.host_rules import keep_good_documents
from meteoflow.llm.mixing import mixed_documents
from meteoflow.llm.piece_codec import encode_documents
from meteoflow.llm.shingle_join import drop_similar
from meteoflow.llm.toxicity import drop_toxic
from meteoflow.session import read_table, work_dir


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the rules for texts and hosts."""
    return keep_good_documents(docs)


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not toxic, as learnt from the table ``labels``."""
    return drop_toxic(docs, read_table(spark, sf_dir, "labels"))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    return drop_similar(docs, percent=80, width=5)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixed_documents(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of every document, and the text they decode to."""
    return encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("quality rules", apply_quality_rules),
    ("toxicity", remove_toxic),
    ("near duplicates", remove_near_duplicates),
    ("source mix", mix_to_weights),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs, last = read_table(spark, sf_dir, "documents"), len(STAGES) - 1
    for k, (name, stage) in enumerate(STAGES):
        docs = stage(spark, docs, sf_dir)
        if k < last:
            path = work_dir(spark, name.replace(" ", "-"))
            docs.write.parquet(path)
            docs = spark.read.parquet(path)
    return docs
