"""Token ids in a compact, directly addressable form.

A block holds the ids of consecutive documents as directly addressable codes: every id is cut
into 8-bit chunks; the first level stores the lowest chunk of every id, the next level the next
chunk of those ids that have one, and so on. A bitmap per level tells which ids continue, and a
directory of running counts over that bitmap gives an id's place in the next level. Any token is
therefore read from a few bytes, without decoding its block.

Blocks are rows of a Parquet folder, so that Spark's commit protocol covers them, any storage can
hold them, and a filter on ``shard`` and ``first_token`` finds the block of a position.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meteoflow.llm.chunks import PieceMemo, cut_at_spaces, id_encoder, runs_of_texts
from meteoflow.session import read_table, work_dir

CHUNK_BITS = 8
RANK_STEP = 64  # bitmap bytes between two entries of the rank directory
_LEVEL = "array<struct<codes:binary,continues:binary,ranks:binary>>"
BLOCK_SCHEMA = f"shard int, first_token long, n_tokens long, doc_ids array<long>, doc_ends array<long>, levels {_LEVEL}"


def pack_ids(ids: np.ndarray) -> list[dict[str, bytes]]:
    """Chunk levels of the ids, lowest chunk first."""
    levels, rest = [], ids.astype(np.uint32)
    while True:
        more = rest >> CHUNK_BITS
        going_on = more > 0
        bitmap = np.packbits(going_on)
        per_step = np.add.reduceat(np.bitwise_count(bitmap).astype(np.uint32), np.arange(0, len(bitmap), RANK_STEP)) if len(bitmap) else np.zeros(0, np.uint32)
        ranks = np.concatenate([[0], np.cumsum(per_step)[:-1]]).astype("<u4") if len(per_step) else per_step
        levels.append({"codes": rest.astype(np.uint8).tobytes(), "continues": bitmap.tobytes(), "ranks": ranks.tobytes()})
        if not going_on.any():
            return levels
        rest = more[going_on]


def unpack_ids(levels: list[dict[str, bytes]]) -> np.ndarray:
    """All ids of a block."""
    ids = np.zeros(0, np.uint32)
    for level in reversed(levels):
        codes = np.frombuffer(level["codes"], np.uint8).astype(np.uint32)
        going_on = np.unpackbits(np.frombuffer(level["continues"], np.uint8), count=len(codes)).astype(bool)
        codes[going_on] |= ids << CHUNK_BITS
        ids = codes
    return ids


def token_at(levels: list[dict[str, bytes]], position: int) -> int:
    """The id at a position of a block, read from one chunk per level."""
    token = shift = 0
    for level in levels:
        token |= level["codes"][position] << shift
        byte, bit = divmod(position, 8)
        bitmap = level["continues"]
        if not bitmap[byte] >> (7 - bit) & 1:
            break
        step = byte // RANK_STEP
        before = int.from_bytes(level["ranks"][4 * step : 4 * step + 4], "little")
        before += int.from_bytes(bitmap[step * RANK_STEP : byte], "big").bit_count() + (bitmap[byte] >> (8 - bit)).bit_count()
        position, shift = before, shift + CHUNK_BITS
    return token


@lru_cache(1)
def _id_memo(tokenizer_json: str) -> PieceMemo:
    """Ids of pieces, kept from one task to the next in the same Python process."""
    return PieceMemo(id_encoder(tokenizer_json), max_chars=3_000_000)


def _blocks(batches: Iterator[pa.RecordBatch], tokenizer_json: str, special: list[str], end_id: int, block_tokens: int, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Blocks of one task's documents, which arrive in order."""
    from pyspark import TaskContext

    shard, first = TaskContext.get().partitionId(), 0
    memo, end = _id_memo(tokenizer_json), np.array([end_id], "<u4").tobytes()
    doc_ids, parts, sizes, held = [], [], [], 0

    def block() -> pa.RecordBatch:
        ends = np.cumsum(sizes)
        row = {"shard": shard, "first_token": first, "n_tokens": int(ends[-1]), "doc_ids": doc_ids, "doc_ends": ends.tolist(), "levels": pack_ids(np.frombuffer(b"".join(parts), "<u4"))}
        return pa.RecordBatch.from_pylist([row], schema)

    for batch in batches:
        ids, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
        for a, b in runs_of_texts(texts):
            # Text around a special string is split differently, so such a text is one piece.
            pieces = [[t] if any(s in t for s in special) else cut_at_spaces(t) for t in texts[a:b]]
            memo.learn(pieces)
            for doc_id, text in zip(ids[a:b], pieces, strict=True):
                encoded = b"".join(map(memo.__getitem__, text)) + end
                doc_ids.append(doc_id)
                parts.append(encoded)
                sizes.append(len(encoded) // 4)
                held += sizes[-1]
                if held >= block_tokens:
                    yield block()
                    first += held
                    doc_ids, parts, sizes, held = [], [], [], 0
    if sizes:
        yield block()


def write_token_store(docs: DataFrame, path: str, tokenizer_file: str, end_id: int, block_tokens: int = 1 << 20) -> None:
    """Encode every document and write the ids to ``path`` in ascending ``doc_id`` order.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A null text counts as
    empty and yields the end id alone. Documents are dealt to tasks by ranges of ``doc_id``, so
    shard after shard gives the whole order; repeated ids follow each other in text order. An
    empty table gives an empty folder that still reads back.
    """
    import json

    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string

    with open(tokenizer_file, encoding="utf-8") as f:
        model = f.read()
    special = [t["content"] for t in json.loads(model).get("added_tokens", [])]
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a fixed vocabulary file
    schema = to_arrow_schema(_parse_datatype_string(BLOCK_SCHEMA))
    (
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(lambda batches: _blocks(batches, shared.value, special, end_id, block_tokens, schema), BLOCK_SCHEMA)
        .write.parquet(path)
    )


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ids = unpack_ids(row["levels"]).astype("<u4")
            ends = np.array(row["doc_ends"], np.int64)
            starts = np.concatenate([[0], ends[:-1]])
            crcs = [zlib.crc32(ids[a:b]) for a, b in zip(starts, ends, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(row["doc_ids"], pa.int64()), pa.array([row["shard"]] * len(ends), pa.int32()), pa.array(starts + row["first_token"]), pa.array(ends - starts), pa.array(crcs, pa.int64())],
                names=["doc_id", "shard", "offset", "n_tokens", "ids_crc32"],
            )


def read_document_digests(spark: SparkSession, path: str) -> DataFrame:
    """Each document's place in the stored token stream, its length and a checksum of its ids."""
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    # One row for each task that wrote the store, far below any broadcast limit.
    shards = blocks.groupBy("shard").agg(F.sum("n_tokens").alias("total"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    bases = shards.select("shard", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base"))
    found = blocks.mapInArrow(_digests, "doc_id long, shard int, offset long, n_tokens long, ids_crc32 long")
    return found.join(F.broadcast(bases), "shard").select("doc_id", (F.col("base") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32")


def stored_token_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Store the token ids of every document, then report place, length and checksum from the store."""
    path = work_dir(spark, "token-store")
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_token_store(read_table(spark, data_dir, "documents"), path, tokenizer, end_id=2)
    return read_document_digests(spark, path)
