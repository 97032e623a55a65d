"""Similarity join of documents on their sets of word shingles, with signature trees.

A signature is a bitmap of a document's shingles. Documents form the leaves of a tree whose nodes
hold the combined bitmap and the range of set sizes of what lies below. Two trees are walked
together, and a pair of nodes is left as soon as no documents below it could overlap enough.
Pairs of documents that remain are compared exactly, unless they are linked already.

Trees are built within families: groups that share the least hashes of some shingles. Two
documents at the similarity asked for miss each other there with a chance below one in ten
million. Equal sets are joined beforehand, so copies cost nothing.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflow.llm.chunks import runs_of_texts
from meteoflow.llm.components import least_reachable
from meteoflow.session import broadcast_if_small, read_table, work_dir

ROWS = 5  # least hashes in one family key
FAN_OUT = 16  # children of a tree node
HASH_BYTES = 6  # stored of each shingle's hash
BLOCK = 2048  # documents of a family that one tree holds
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


def family_keys(similarity: float, most_missed: float = 1e-7) -> int:
    """Keys that keep the chance of missing a pair at this similarity below ``most_missed``."""
    return math.ceil(math.log(most_missed) / math.log(1 - similarity**ROWS))


class _WordHashes(dict):
    """Hash of each word met; forgotten beyond about ``most`` bytes of memory."""

    def __init__(self, most: int = 30_000_000):
        super().__init__()
        self.most = self.left = most

    def __missing__(self, word: bytes) -> int:
        import xxhash

        if self.left < 0:
            self.clear()
            self.left = self.most
        self.left -= len(word) + 150
        self[word] = found = xxhash.xxh3_64_intdigest(word)
        return found


def shingle_hashes(text: str | None, width: int, hashes: dict[bytes, int]) -> np.ndarray:
    """Sorted distinct hashes of a text's shingles of ``width`` lower-case words.

    A text with fewer words is one shingle; without any word there is none.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    h = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    width = min(width, len(h))
    if not width:
        return h
    out = np.zeros(len(h) - width + 1, np.uint64)
    for k in range(width):
        out = (out ^ (out >> np.uint64(31))) * _MIX[0] + h[k : len(h) - width + 1 + k] * _MIX[1]
    return np.unique((out ^ (out >> np.uint64(29))) * _MIX[2] >> np.uint64(64 - 8 * HASH_BYTES))


def _pack(hashes: np.ndarray) -> bytes:
    return np.ascontiguousarray(hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES]).tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    out = np.zeros((len(packed) // HASH_BYTES, 8), np.uint8)
    out[:, :HASH_BYTES] = np.frombuffer(packed, np.uint8).reshape(-1, HASH_BYTES)
    return out.view("<u8").ravel()


def _described(batches: Iterator[pa.RecordBatch], width: int, keys: int) -> Iterator[pa.RecordBatch]:
    import xxhash

    rng = np.random.default_rng(5)
    factors = rng.integers(0, 1 << 31, ROWS * keys, np.uint32)[:, None] * np.uint32(2) + np.uint32(1)
    offsets = rng.integers(0, 1 << 32, ROWS * keys, np.uint32)[:, None]
    hashes = _WordHashes()
    for batch in batches:
        texts = batch.column(1).fill_null("").to_pylist()
        for start, end in runs_of_texts(texts):
            columns: list[list] = [[], [], [], []]
            for text in texts[start:end]:
                found = shingle_hashes(text, width, hashes)
                packed = _pack(found)
                small = (found & np.uint64(0xFFFFFFFF)).astype(np.uint32)
                least = np.full(ROWS * keys, 0xFFFFFFFF, np.uint32)
                for a in range(0, len(small), 1024):
                    least = np.minimum(least, (small[a : a + 1024] * factors + offsets).min(axis=1))
                bands = least.reshape(keys, ROWS)
                columns[0].append(len(found))
                columns[1].append(xxhash.xxh3_128_digest(packed) if packed else None)
                columns[2].append([xxhash.xxh3_64_intdigest(b.tobytes(), k) - (1 << 63) for k, b in enumerate(bands)] if packed else [])
                columns[3].append(packed)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0)[start:end], pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.binary()), pa.array(columns[2], pa.list_(pa.int64())), pa.array(columns[3], pa.binary())],
                names=["doc_id", "n_shingles", "digest", "keys", "shingles"],
            )


class SignatureTree:
    """Bitmaps, size ranges and bit collisions of documents and of the nodes above them."""

    def __init__(self, sets: list[np.ndarray], bits: int):
        maps, self.levels = np.zeros((len(sets), bits // 8), np.uint8), []
        for row, s in zip(maps, sets, strict=True):
            flags = np.zeros(bits, bool)
            flags[(s & np.uint64(bits - 1)).astype(np.int64)] = True
            row[:] = np.packbits(flags)
        maps, size = maps.view(np.uint64), np.array([len(s) for s in sets])
        clash = size - np.bitwise_count(maps).sum(axis=1, dtype=np.int64)
        low = size
        while True:
            self.levels.append((maps, low, size, clash))
            if len(maps) <= FAN_OUT:
                return
            cuts = np.arange(0, len(maps), FAN_OUT)
            maps, clash = np.bitwise_or.reduceat(maps, cuts), np.maximum.reduceat(clash, cuts)
            low, size = np.minimum.reduceat(low, cuts), np.maximum.reduceat(size, cuts)


def possible_pairs(tree: SignatureTree, similarity: float) -> Iterator[np.ndarray]:
    """Pairs of documents whose bitmaps and sizes allow the similarity.

    Shingles that two sets share lie on common bits, but for those that fall on one bit within a
    set; so the common bits and that number together bound the overlap from above.
    """
    top = len(tree.levels) - 1
    first = np.arange(len(tree.levels[top][0]))
    stack = [(top, np.stack([g.ravel() for g in np.meshgrid(first, first, indexing="ij")], axis=1))]
    while stack:
        depth, pairs = stack.pop()
        maps, low, high, clash = tree.levels[depth]
        a, b = pairs[(pairs[:, 0] <= pairs[:, 1]) if depth else (pairs[:, 0] < pairs[:, 1])].T
        near = (high[a] >= similarity * low[b]) & (high[b] >= similarity * low[a])
        a, b = a[near], b[near]
        step = max(1, (1 << 21) // maps.shape[1])
        if len(a) > step:
            both = np.stack([a, b], axis=1)
            stack += [(depth, both[i : i + step]) for i in range(0, len(a), step)]
            continue
        common = np.bitwise_count(maps[a] & maps[b]).sum(axis=1, dtype=np.int64) + np.minimum(clash[a], clash[b])
        open_ = common * (1 + similarity) >= similarity * (low[a] + low[b]) - 1e-6
        a, b = a[open_], b[open_]
        if not depth:
            yield np.stack([a, b], axis=1)
        elif len(a):
            below, child = len(tree.levels[depth - 1][0]), np.arange(FAN_OUT)
            left = (a[:, None, None] * FAN_OUT + child[:, None]).repeat(FAN_OUT, axis=2).ravel()
            right = (b[:, None, None] * FAN_OUT + child[None, :]).repeat(FAN_OUT, axis=1).ravel()
            inside = (left < below) & (right < below)
            stack.append((depth - 1, np.stack([left[inside], right[inside]], axis=1)))


def joined_labels(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each document the least id that it reaches by links among those given."""
    order = np.lexsort([[int(s[0]) for s in sets], [len(s) for s in sets]])
    ids, sets = ids[order], [sets[i] for i in order]
    parent = list(range(len(ids)))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    bits = 1 << max(9, (16 * int(np.median([len(s) for s in sets]))).bit_length())
    for pairs in possible_pairs(SignatureTree(sets, min(bits, 1 << 17)), percent / 100):
        for i, j in pairs.tolist():
            a, b = root(i), root(j)
            if a != b:
                shared = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                if 100 * shared >= percent * (len(sets[i]) + len(sets[j]) - shared):
                    parent[max(a, b)] = min(a, b)
    roots = np.array([root(i) for i in range(len(ids))])
    least = np.full(len(ids), np.iinfo(np.int64).max)
    np.minimum.at(least, roots, ids)
    out = np.empty(len(ids), np.int64)
    out[order] = least[roots]
    return out


def similar_documents(docs: DataFrame, percent: int = 90, width: int = 3) -> DataFrame:
    """Rows ``(doc_id, n_shingles, component_id)`` for documents linked at ``percent`` similarity.

    Two documents link when their shingle sets share at least ``percent`` of their union; the
    component is named by the least ``doc_id`` reachable. ``docs`` needs ``doc_id`` and ``text``;
    other columns are ignored. Null, empty and blank texts have no shingles and stay alone.
    Repeated rows give repeated rows; a null id never names a component that has another id.

    A family of more distinct sets than one tree should hold is cut into blocks, and every two of
    its blocks are joined in a task of their own.
    """
    spark = docs.sparkSession
    path, keys = work_dir(spark, "shingles"), family_keys(percent / 100)
    docs.select("doc_id", "text").mapInArrow(
        lambda batches: _described(batches, width, keys), "doc_id long, n_shingles long, digest binary, keys array<long>, shingles binary"
    ).write.parquet(path)
    described = spark.read.parquet(path)
    sets = described.where("digest is not null and doc_id is not null")

    distinct_path = work_dir(spark, "distinct-sets")
    sets.groupBy("digest").agg(F.min("doc_id").alias("first")).write.parquet(distinct_path)
    firsts = spark.read.parquet(distinct_path)

    # Each set's family keys, the least document under each key, and the families these form.
    single = sets.select("doc_id", "digest", "keys").join(firsts.select(F.col("first").alias("doc_id"), "digest"), ["doc_id", "digest"], "left_semi").dropDuplicates(["doc_id", "digest"])
    keyed_path = work_dir(spark, "family-keys")
    single.select("doc_id", F.explode("keys").alias("key")).write.parquet(keyed_path)
    keyed = spark.read.parquet(keyed_path)
    shared = keyed.groupBy("key").agg(F.min("doc_id").alias("least"), F.count("*").alias("n")).where("n > 1")
    families = least_reachable(keyed.join(shared, "key").select("doc_id", "least"))
    members = families.union(families.select("least", "least").distinct()).toDF("doc_id", "family")

    sizes = members.groupBy("family").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("doc_id"), "blocks").cast("int")
    placed = members.join(sizes, "family").withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    placed = placed.select("doc_id", "family", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))

    def join_block(rows: pd.DataFrame) -> pd.DataFrame:
        ids = rows["doc_id"].to_numpy()
        return pd.DataFrame({"a": ids, "b": joined_labels(ids, [_unpack(s) for s in rows["shingles"]], percent)})

    # Most documents have no family. While the members' ids fit into memory, they go to the sets,
    # and the other sets are not moved at all.
    wanted = broadcast_if_small(members.select("doc_id"), max_rows=2_000_000)
    member_sets = sets.select("doc_id", "digest", "shingles").join(wanted, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    links = placed.join(member_sets, "doc_id").groupBy("family", "low", "high").applyInPandas(join_block, "a long, b long")
    components = least_reachable(links)

    named = firsts.join(components.withColumnRenamed("node", "first"), "first", "left").select("digest", F.coalesce("least", "first").alias("component"))
    return described.select("doc_id", "n_shingles", "digest").join(named, "digest", "left").select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def drop_similar(docs: DataFrame, percent: int = 90, width: int = 3) -> DataFrame:
    """One document of each group of similar ones, with the columns it came with."""
    found = similar_documents(docs, percent, width)
    return docs.join(found.where("doc_id <> component_id").select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents grouped by links of at least 90 percent common three-word shingles."""
    return similar_documents(read_table(spark, data_dir, "documents"), percent=90, width=3)
