"""Alignment of two tokenizers: which tokens of one cover the same text as which of the other.

All steps inside a task are Arrow operations over whole batches. Token lists are flattened with the
index of their parent, and running sums over token lengths give every token's end. Both lists spell
the same bytes, so a hash join on the ends finds the places where both have a border; these cut the
tokens into groups, and a second join pairs the tokens inside each group. Spark merges the counts of
pairs that the tasks have grouped.

Texts are taken apart into pieces that neither tokenizer merges across. Each distinct piece of a batch
is aligned once, and a third join brings the result to the documents that hold it.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meteoflow.llm.chunks import PieceMemo, byte_characters, cut_at_spaces, id_encoder, runs_of_texts
from meteoflow.session import broadcast_if_small, read_table, work_dir

_LINKS = "array<struct<a:int,b:int,uses:long>>"
ALIGNED = f"row long, doc_id long, n_a long, n_b long, n_groups long, alignment string, links {_LINKS}"
_GROUPED = 1_000_000  # pairs that a task counts before it merges its counts


def _lists(ends: np.ndarray, values: pa.Array) -> pa.Array:
    """Lists of consecutive values; list k ends before ``ends[k]``."""
    return pa.LargeListArray.from_arrays(pa.array(np.r_[0, ends], pa.int64()), values)


def _joined(ends: np.ndarray, values: pa.Array, mark: str | bytes) -> pa.Array:
    return pc.binary_join(_lists(ends, values), pa.scalar(mark, values.type))


class TokenAligner:
    """Alignment of a byte-level vocabulary (A) with a SentencePiece one (B)."""

    def __init__(self, tokenizer_json: str, model: bytes):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        a, b = Tokenizer.from_str(tokenizer_json), SentencePieceProcessor(model_proto=model)
        byte_of = {c: i for i, c in enumerate(byte_characters())}
        tokens = [a.id_to_token(i) or "" for i in range(a.get_vocab_size())]
        pieces = [b.id_to_piece(i) for i in range(b.get_piece_size())]
        self.bytes = [
            pa.array([bytes(byte_of[c] for c in t) if all(c in byte_of for c in t) else t.encode() for t in tokens], pa.large_binary()),
            pa.array([bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)], pa.large_binary()),
        ]
        self.lengths = [pc.cast(pc.binary_length(b), pa.int64()) for b in self.bytes]
        self.names = pa.array(map(str, range(max(len(tokens), len(pieces)))), pa.large_string())
        encode, blank = id_encoder(tokenizer_json, plain_specials=True), b.piece_to_id("▁")

        def both(new: list[str]) -> Iterator[bytes]:
            """The number of a piece's ids on side A, these ids, and those on side B, as 32-bit numbers."""
            # Every piece starts with a space, which the second library adds by itself, but not to nothing.
            for ids, others in zip(encode(new), b.encode([p[1:] for p in new], num_threads=1), strict=True):
                yield array("I", [len(ids) // 4]).tobytes() + ids + array("I", others or [blank]).tobytes()

        self.memo = PieceMemo(both, max_chars=3_000_000)

    def align(self, pieces: list[str]) -> tuple[pa.Table, pa.Table]:
        """One row ``(exact, n_a, n_b, n_groups, text)`` for each piece, and its links ``(piece, pair, uses)``.

        A pair is the two ids in one number. Pieces that a tokenizer doesn't spell exactly have no tokens.
        """
        self.memo.learn([pieces])
        packed, texts = [self.memo[p] for p in pieces], pa.array([p.encode() for p in pieces], pa.large_binary())
        numbers, lengths = np.frombuffer(b"".join(packed), np.uint32), np.array([len(p) // 4 for p in packed], np.int64)
        starts = np.cumsum(lengths) - lengths
        n_a = numbers[starts].astype(np.int64)
        within = np.arange(len(numbers)) - np.repeat(starts, lengths)
        on_a = within <= np.repeat(n_a, lengths)
        ids, sizes = [numbers[on_a & (within > 0)], numbers[~on_a]], [n_a, lengths - 1 - n_a]
        exact = np.ones(len(pieces), bool)
        for side in (0, 1):
            exact &= pc.equal(_joined(np.cumsum(sizes[side]), self.bytes[side].take(pa.array(ids[side])), b""), texts).to_numpy(zero_copy_only=False)
        sides = []
        for side in (0, 1):
            if not exact.all():
                ids[side], sizes[side] = ids[side][np.repeat(exact, sizes[side])], sizes[side] * exact
            stops = pc.cumulative_sum(self.lengths[side].take(pa.array(ids[side])))
            sides.append(pa.table({"stop": stops, f"at{side}": np.arange(len(ids[side])), f"id{side}": ids[side].astype(np.int64)}))
        cuts = sides[0].select(["stop", "at0"]).join(sides[1].select(["stop", "at1"]), "stop", join_type="inner", use_threads=False).sort_by("stop")
        borders = [cuts[f"at{side}"].to_numpy() + 1 for side in (0, 1)]
        names = [_joined(borders[side], self.names.take(sides[side][f"id{side}"].combine_chunks()), ",") for side in (0, 1)]
        # The group that ends where a piece's last token ends is the piece's last group.
        last = np.searchsorted(borders[0], np.cumsum(sizes[0]), side="right")
        found = pa.table({"exact": exact, "n_a": sizes[0], "n_b": sizes[1], "n_groups": np.diff(last, prepend=0), "text": _joined(last, pc.binary_join_element_wise(*names, pa.scalar("|", pa.large_string())), ";")})
        # Equal tokens of a group are counted before they are paired.
        counted = []
        for side in (0, 1):
            group = np.repeat(np.arange(len(borders[side])), np.diff(borders[side], prepend=0))
            tokens = pa.table({"group": group, f"id{side}": sides[side][f"id{side}"]})
            counted.append(tokens.group_by(["group", f"id{side}"], use_threads=False).aggregate([([], "count_all")]).rename_columns({"count_all": f"n{side}"}))
        pairs = counted[0].join(counted[1], "group", join_type="inner", use_threads=False)
        links = pa.table({
            "piece": np.searchsorted(last, pairs["group"].to_numpy(), side="right"),
            "pair": pc.add(pc.shift_left(pairs["id0"], 32), pairs["id1"]), "uses": pc.multiply(pairs["n0"], pairs["n1"]),
        })
        return found, links

    def align_texts(self, texts: list[str]) -> dict[str, pa.Array]:
        """Columns of :data:`ALIGNED`, from ``n_a`` on, for texts with a space before each."""
        cut = [[p for p in cut_at_spaces(" " + t) if p] if t else [] for t in texts]
        doc = np.repeat(np.arange(len(texts)), [len(c) for c in cut])
        coded = pa.array([p for c in cut for p in c], pa.string()).dictionary_encode()
        pieces, links = self.align(coded.dictionary.to_pylist())
        code = coded.indices.to_numpy(zero_copy_only=False)
        broken = np.bincount(doc, ~pieces["exact"].to_numpy()[code], len(texts)) > 0
        doc, code = doc[~broken[doc]], code[~broken[doc]]
        sums = {name: pa.array(np.bincount(doc, pieces[name].to_numpy()[code], len(texts)).astype(np.int64)) for name in ("n_a", "n_b", "n_groups")}
        ends = np.cumsum(np.bincount(doc, minlength=len(texts)))
        text = _joined(ends, pieces["text"].combine_chunks().take(pa.array(code)), ";")
        held = pa.table({"doc": doc, "piece": code.astype(np.int64)}).group_by(["doc", "piece"], use_threads=False).aggregate([([], "count_all")])
        spread = held.join(links, "piece", join_type="inner", use_threads=False)
        spread = spread.set_column(spread.schema.get_field_index("uses"), "uses", pc.multiply(spread["uses"], spread["count_all"]))
        total = spread.group_by(["doc", "pair"], use_threads=False).aggregate([("uses", "sum")]).sort_by("doc").combine_chunks()
        pair = total["pair"].to_numpy()
        entries = pa.StructArray.from_arrays([pa.array(pair >> 32, pa.int32()), pa.array(pair & 0xFFFFFFFF, pa.int32()), total["uses_sum"].combine_chunks()], ["a", "b", "uses"])
        ends = np.cumsum(np.bincount(total["doc"].to_numpy(), minlength=len(texts)))
        return sums | {"alignment": text.cast(pa.string()), "links": pa.ListArray.from_arrays(pa.array(np.r_[0, ends], pa.int32()), entries)}


@lru_cache(1)
def _aligner(tokenizer_json: str, model: bytes) -> TokenAligner:
    """One aligner for all tasks of a Python process, with the pieces that it has met."""
    return TokenAligner(tokenizer_json, model)


def _aligned(batches: Iterator[pa.RecordBatch], tokenizer_json: str, model: bytes) -> Iterator[pa.RecordBatch]:
    aligner = _aligner(tokenizer_json, model)
    for batch in batches:
        texts = batch.column(2).to_pylist()
        for a, b in runs_of_texts(texts):
            yield pa.RecordBatch.from_pydict({"row": batch.column(0)[a:b], "doc_id": batch.column(1)[a:b]} | aligner.align_texts(texts[a:b]))


def _pair_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents of a task that hold each pair; every document lists a pair once."""
    held: list[pa.Table] = []

    def merged() -> pa.Table:
        return pa.concat_tables(held).group_by(["a", "b"], use_threads=False).aggregate([("n", "sum")]).rename_columns({"n_sum": "n"})

    for batch in batches:
        links = batch.column(0).flatten()
        held.append(pa.table({"a": links.field("a"), "b": links.field("b"), "n": pa.repeat(pa.scalar(1, pa.int64()), len(links))}))
        if sum(map(len, held)) > _GROUPED + 2 * len(held[0]):
            held[:] = [merged()]
    if held:
        yield from merged().combine_chunks().to_batches(max_chunksize=100_000)


def align_documents(docs: DataFrame, path: str, tokenizer_file: str, model_file: str) -> tuple[DataFrame, DataFrame]:
    """Alignment of every text, and the pairs of ids over all texts; both are stored under ``path``.

    The first table has a ``row`` number, ``doc_id``, counts of tokens and groups, the groups as text
    (``a1,a2|b1;a3|b2``) and the linked id pairs with their uses. The second one has, for each pair
    ``(a, b)``, the number of documents that hold it and whether no pair of ``a`` has more.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored and repeated rows count each. A space
    goes before each text. Texts that are null or empty, or that a vocabulary can't spell exactly, have no
    tokens. An empty table gives two empty ones.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as f, open(model_file, "rb") as g:
        shared = spark.sparkContext.broadcast((f.read(), g.read()))  # fixed vocabulary files
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    rows.mapInArrow(lambda batches: _aligned(batches, *shared.value), ALIGNED).write.parquet(f"{path}/documents", compression="zstd")
    aligned = spark.read.schema(ALIGNED).parquet(f"{path}/documents")
    counts = aligned.select("links").mapInArrow(_pair_counts, "a int, b int, n long").groupBy("a", "b").agg(F.sum("n").alias("documents"))
    # An id has at most as many partners as the other vocabulary has entries.
    best = F.col("documents") == F.max("documents").over(Window.partitionBy("a"))
    counts.withColumn("best", best).write.parquet(f"{path}/pairs")
    return aligned, spark.read.schema("a int, b int, documents long, best boolean").parquet(f"{path}/pairs")


def document_alignments(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two vocabularies line up in every document, and how usual its links are."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    files = [os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    aligned, pairs = align_documents(read_table(spark, data_dir, "documents"), work_dir(spark, "alignment"), *files)
    # Links of a document lie in one task, which sums them up before anything is moved.
    links = aligned.select("row", F.inline("links")).join(broadcast_if_small(pairs, max_rows=4_000_000), ["a", "b"])
    sums = links.groupBy("row").agg(
        F.sum("uses").alias("n_links"), F.sum(F.when(F.col("best"), F.col("uses")).otherwise(0)).alias("n_best"), F.sum(F.col("uses") * F.col("documents")).alias("count_sum")
    )
    digest = F.when(F.col("alignment") == "", "").otherwise(F.sha2("alignment", 256)).alias("groups_sha256")
    documents = aligned.select("row", "doc_id", "n_a", "n_b", "n_groups", digest)
    return documents.join(sums, "row", "left").select("doc_id", "n_a", "n_b", "n_groups", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_links", "n_best", "count_sum")], "groups_sha256")
