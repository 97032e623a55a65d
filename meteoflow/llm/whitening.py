"""Whitening of embeddings by Golub-Kahan-Lanczos bidiagonalisation.

The vectors, centred, are the rows of a tall matrix X. Each step multiplies X by a direction and the
result by X transposed, in one pass over all rows; Spark adds up the parts. Both sides are made
orthogonal to all earlier ones. Left vectors are as long as the table, so none is kept: each is X
times a short vector, and that one stays on the driver. The singular values and vectors of the small
bidiagonal matrix give the components and their deviations.

Entries become integers first, so that sums over any number of rows are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflow.session import read_table, work_dir

SCALE, OFFSET = 64, 1_000_000  # an entry c becomes floor(SCALE * c) + OFFSET
LARGEST = 2.0**31  # of a scaled entry, which leaves room for exact sums over billions of rows
ROWS = 4096  # vectors in one stored block
_BLOCKS = "width int, ids binary, vectors binary"


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Usable vectors as integers, in blocks of equally long ones."""
    for batch in batches:
        lists, ids = batch.column(1), batch.column(0).to_numpy(zero_copy_only=False)
        widths = lists.value_lengths().to_numpy(zero_copy_only=False)
        entries = lists.flatten().to_numpy(zero_copy_only=False).astype(float)  # a null entry becomes NaN
        starts = np.cumsum(widths) - widths
        for width in np.unique(widths[widths > 0]):
            rows = np.flatnonzero(widths == width)
            for some in (rows[i : i + ROWS] for i in range(0, len(rows), ROWS)):
                scaled = np.floor(SCALE * entries[starts[some][:, None] + np.arange(width)])
                usable = (np.abs(scaled) < LARGEST).all(axis=1)
                whole = scaled[usable].astype("<i8") + OFFSET
                if len(whole):
                    yield pa.RecordBatch.from_pydict({"width": pa.array([width], pa.int32()), "ids": [ids[some][usable].astype("<i8").tobytes()], "vectors": [whole.tobytes()]})


def _total(blocks: DataFrame, width: int, measure: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Elementwise sum of the arrays that ``measure`` gives for all blocks."""

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [measure(np.frombuffer(b, "<i8").reshape(-1, width)) for batch in batches for b in batch.column(0).to_pylist()]
        if found:
            part = sum(found[1:], found[0])
            yield pa.RecordBatch.from_pydict({"place": pa.array(range(len(part)), pa.int32()), "value": pa.array(part)})

    rows = blocks.select("vectors").mapInArrow(parts, f"place int, value {kind}").groupBy("place").agg(F.sum("value").alias("value"))
    return np.array([r["value"] for r in sorted(rows.collect())])


@dataclass
class Whitening:
    """Rows ``n``, their sums, and the components: unit columns, variances, and the sum of all variances."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    all_variance: float

    def whitened(self, vectors: np.ndarray) -> np.ndarray:
        return (self.n * vectors - self.sums) / self.n @ self.components / np.sqrt(self.variances)

    def deviations(self, vectors: np.ndarray) -> pa.Array:
        """Squared length of ``n * x - sums``, exactly; null where it exceeds a long."""
        apart = self.n * vectors - self.sums
        return pa.array((apart**2).sum(axis=1), pa.int64(), mask=(apart.astype(float) ** 2).sum(axis=1) > 9.2e18)


def _fresh_direction(known: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """A random unit vector at right angles to the known columns."""
    v = rng.standard_normal(len(known))
    for _ in range(3):
        v -= known @ (known.T @ v)
    return v / np.linalg.norm(v)


def bidiagonalise(products: Callable[[np.ndarray, np.ndarray], np.ndarray], width: int, steps: int, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """Orthonormal directions V and the upper bidiagonal B with ``X V = U B`` for orthonormal U.

    ``products(t, w)`` returns, for ``r = X t``, the values ``r.r``, ``(X w).r`` and ``X'r`` in one array.
    A direction that the earlier ones exhaust is replaced by a random new one, so repeated and zero
    singular values are found as well.
    """
    rng = np.random.default_rng(seed)
    right, left = np.zeros((width, 0)), np.zeros((width, 0))  # U is X times ``left``
    pulled = np.zeros((width, 0))  # X'U
    b, v, beta, scale = np.zeros((steps, steps)), _fresh_direction(right, rng), 0.0, 0.0
    for k in range(steps):
        right = np.c_[right, v]
        t = v - beta * left[:, -1] if k else v
        found = products(t, left)
        over, back = found[1 : 1 + k], found[1 + k :]
        alpha = np.sqrt(max(0.0, found[0] - over @ over))
        scale = max(scale, alpha, beta)
        if k:
            b[k - 1, k] = beta
        if alpha > 1e-12 * scale:
            b[k, k] = alpha
            left, pulled = np.c_[left, (t - left @ over) / alpha], np.c_[pulled, (back - pulled @ over) / alpha]
        else:
            left, pulled = np.c_[left, np.zeros(width)], np.c_[pulled, np.zeros(width)]
        if k + 1 < steps:
            rest = pulled[:, -1] - b[k, k] * v
            for _ in range(2):
                rest -= right @ (right.T @ rest)
            beta = float(np.linalg.norm(rest))
            v, beta = (rest / beta, beta) if beta > 1e-10 * scale else (_fresh_direction(right, rng), 0.0)
    return right, b


def store_vectors(vectors: DataFrame, path: str) -> None:
    """Write the usable vectors as blocks of integers: those neither null nor with null or infinite entries."""
    usable = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).where("embedding is not null and vec_id is not null")
    usable.mapInArrow(_blocks, _BLOCKS).write.parquet(path)


def fit_whitening(blocks: DataFrame, width: int, components: int = 32, steps: int | None = None) -> Whitening:
    """Components of stored vectors of one width, by falling variance.

    As many steps as the vectors have entries (the default) give all components to double precision.
    Fewer steps save passes over long vectors and give the leading ones approximately. Directions
    without variance are no components.
    """
    n = int(blocks.agg(F.sum(F.length("ids") / 8)).first()[0])
    sums = _total(blocks, width, lambda x: x.sum(axis=0), "long").astype(np.int64)

    def products(t: np.ndarray, left: np.ndarray) -> np.ndarray:
        def measure(x: np.ndarray) -> np.ndarray:
            centred = (n * x - sums) / n
            r = centred @ t
            return np.r_[r @ r, (centred @ left).T @ r, centred.T @ r]

        return _total(blocks, width, measure, "double")

    directions, b = bidiagonalise(products, width, min(steps or width, width))
    _, deviations, turned = np.linalg.svd(b)
    kept = deviations[:components] > 1e-9 * max(deviations[0], 1e-300)
    spread = _total(blocks, width, lambda x: np.array([(((n * x - sums) / n) ** 2).sum()]), "double")[0] / n
    return Whitening(n, sums, (directions @ turned.T)[:, :components][:, kept], deviations[:components][kept] ** 2 / n, spread)


def identity_error(blocks: DataFrame, width: int, model: Whitening) -> float:
    """Largest difference between the covariance of the whitened vectors and the identity."""

    def measure(x: np.ndarray) -> np.ndarray:
        white = model.whitened(x)
        return (white.T @ white).ravel()

    size = len(model.variances)
    return float(np.abs(_total(blocks, width, measure, "double").reshape(size, size) / model.n - np.eye(size)).max()) if size else 0.0


def whiten_vectors(vectors: DataFrame, components: int = 32, steps: int | None = None) -> tuple[DataFrame, Whitening, float]:
    """Rows ``(vec_id, deviation, whitened)``, the fitted model, and the error of the whitened covariance.

    ``vectors`` needs ``vec_id`` and ``embedding``; other columns are ignored and repeated rows count each.
    Rows with a null id, a null or empty vector, or a null, infinite or huge entry take no part. Of several
    lengths of vectors the most frequent one is used, the longer of two. Without any vector the result
    is empty; where all vectors are equal, ``whitened`` is.
    """
    spark, path = vectors.sparkSession, work_dir(vectors.sparkSession, "whitening")
    store_vectors(vectors, path)
    blocks = spark.read.schema(_BLOCKS).parquet(path)
    common = blocks.groupBy("width").agg(F.sum(F.length("ids")).alias("n")).orderBy(F.desc("n"), F.desc("width")).first()
    schema = "vec_id long, deviation long, whitened array<double>"
    if common is None:
        return spark.createDataFrame([], schema), Whitening(0, *[np.zeros(0)] * 3, 0.0), 0.0
    width = common["width"]
    blocks = blocks.where(F.col("width") == width)
    model = fit_whitening(blocks, width, components, steps)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, packed in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                x = np.frombuffer(packed, "<i8").reshape(-1, width)
                white = model.whitened(x)
                ends = pa.array(np.arange(len(x) + 1) * white.shape[1], pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.frombuffer(ids, "<i8")), model.deviations(x), pa.ListArray.from_arrays(ends, pa.array(white.ravel()))], names=["vec_id", "deviation", "whitened"]
                )

    return blocks.select("ids", "vectors").mapInArrow(rows, schema), model, identity_error(blocks, width, model)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding along up to 32 whitened components, with what each component explains."""
    rows, model, error = whiten_vectors(read_table(spark, data_dir, "embeddings"))
    explained = F.array(*[F.lit(float(v / model.all_variance)) for v in model.variances]).cast("array<double>")
    return rows.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("place")).alias("explained"), F.lit(error).alias("identity_error"),
    )
