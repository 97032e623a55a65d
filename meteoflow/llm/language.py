"""Language identification with a small convolutional network over bytes.

Text is reduced to its letters in lower case and cut into windows of fixed length. Filters of several
widths slide over the bytes of a window; the highest response of each filter goes into a softmax over
the languages. A byte is one of 256 symbols, so a filter is a table of weights by byte and place, and
a convolution adds up table rows. A document's probabilities are the mean over all its windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflow.llm.chunks import runs_of_texts
from meteoflow.session import read_table

WINDOW = 160  # bytes that the network sees at once
WIDTHS = (2, 3, 5)
FILTERS = 16  # of each width
BATCH = 512  # windows whose responses are in memory together
UNKNOWN = "und"
# Letters of ASCII stay, its other characters part words.
_LETTERS = bytes(b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))


def letter_bytes(text: str) -> bytes:
    """A text's letters in lower case, with one space between words and around them."""
    return b" " + b" ".join(text.lower().encode("utf-8", "replace").translate(_LETTERS).split()) + b" "


def windows_of(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All windows of these texts as rows of bytes, the text of each, and how many bytes it adds.

    Neighbouring windows overlap, so that every filter sees every place; spaces fill up the last.
    """
    step = WINDOW - max(WIDTHS) + 1
    counts = np.array([max(1, -(-(len(t) - WINDOW) // step) + 1) for t in texts], np.int64)
    padded = b"".join([t.ljust((n - 1) * step + WINDOW) for t, n in zip(texts, counts.tolist(), strict=True)])
    firsts = np.cumsum(counts) - counts
    owner = np.repeat(np.arange(len(texts)), counts)
    within = np.arange(len(owner)) - firsts[owner]
    starts = np.r_[0, np.cumsum((counts - 1) * step + WINDOW)][owner] + within * step
    rows = np.lib.stride_tricks.sliding_window_view(np.frombuffer(padded, np.uint8), WINDOW)[starts]
    sizes = np.array([len(t) for t in texts])
    return rows, owner, np.clip(sizes[owner] - within * step, 1, step)


class ByteNetwork:
    """Filters as tables ``(place, byte, filter)`` for each width, and a softmax over the languages."""

    def __init__(self, languages: list[str], seed: int = 1):
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.tables = [rng.normal(0, 0.3 / w**0.5, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
        self.out = rng.normal(0, 0.1, (FILTERS * len(WIDTHS) + 1, len(languages))).astype(np.float32)

    def _responses(self, rows: np.ndarray) -> Iterator[np.ndarray]:
        for width, table in zip(WIDTHS, self.tables, strict=True):
            places = rows.shape[1] - width + 1
            total = table[0].take(rows[:, :places], axis=0)
            for k in range(1, width):
                total += table[k].take(rows[:, k : k + places], axis=0)
            yield total

    def _softmax(self, pooled: np.ndarray) -> np.ndarray:
        odds = np.maximum(pooled, 0) @ self.out[:-1] + self.out[-1]
        odds = np.exp(odds - odds.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True)

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """Probability of each language for each window."""
        found = [self._softmax(np.concatenate([r.max(axis=1) for r in self._responses(rows[i : i + BATCH])], axis=1)) for i in range(0, len(rows), BATCH)]
        return np.concatenate(found) if found else np.zeros((0, len(self.languages)), np.float32)

    def train(self, rows: np.ndarray, labels: np.ndarray, passes: int = 6, rate: float = 0.01, batch: int = 128, seed: int = 2) -> None:
        """Fit all weights by Adam steps on the cross-entropy of labelled windows."""
        rng, weights = np.random.default_rng(seed), [*self.tables, self.out]
        moments, step = [(np.zeros_like(w), np.zeros_like(w)) for w in weights], 0
        for _ in range(passes):
            for some in np.array_split(rng.permutation(len(rows)), max(1, len(rows) // batch)):
                x, n = rows[some], len(some)
                best = [(r.argmax(axis=1), r.max(axis=1)) for r in self._responses(x)]
                pooled = np.concatenate([b[1] for b in best], axis=1)
                miss = self._softmax(pooled)
                miss[np.arange(n), labels[some]] -= 1
                miss /= n
                back = (miss @ self.out[:-1].T) * (pooled > 0)
                slopes = []
                for i, (width, (at, _)) in enumerate(zip(WIDTHS, best, strict=True)):
                    own = back[:, i * FILTERS : (i + 1) * FILTERS]
                    # Only the place of a filter's highest response learns.
                    cells = [x[np.arange(n)[:, None], at + k].astype(np.int64) * FILTERS + np.arange(FILTERS) for k in range(width)]
                    slopes.append(np.stack([np.bincount(c.ravel(), own.ravel(), 256 * FILTERS).reshape(256, FILTERS) for c in cells]))
                slopes.append(np.concatenate([np.maximum(pooled, 0).T @ miss, miss.sum(axis=0, keepdims=True)]))
                step += 1
                for w, (m, v), g in zip(weights, moments, slopes, strict=True):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)


def fit_languages(docs: DataFrame, max_per_language: int = 1000, windows_each: int = 3) -> ByteNetwork | None:
    """A network for the values of ``lang``, or None if no row has both a language and a letter.

    It learns from about ``max_per_language`` documents of each language, drawn by a hash of their
    text, and from ``windows_each`` windows spread over each of them, which bounds what reaches the
    driver. Frequent languages thus count no more than rare ones.
    """
    known = docs.select("text", F.col("lang").cast("string").alias("lang")).where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    sizes = known.groupBy("lang").agg(F.least(F.lit(1.0), max_per_language / F.count("*")).alias("part"))
    drawn = known.join(F.broadcast(sizes), "lang").where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < F.col("part") * (1 << 30))

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                rows, _, _ = windows_of([letter_bytes(text)])
                rows = rows[np.unique(np.linspace(0, len(rows) - 1, windows_each).astype(int))]
                yield pa.RecordBatch.from_pydict({"lang": [lang] * len(rows), "bytes": [r.tobytes() for r in rows]})

    found = drawn.select("lang", "text").mapInArrow(pick, "lang string, bytes binary").toPandas().sort_values(["lang", "bytes"], ignore_index=True)
    if found.empty:
        return None
    languages, labels = np.unique(found["lang"].to_numpy(str), return_inverse=True)
    network = ByteNetwork(languages.tolist())
    network.train(np.frombuffer(b"".join(found["bytes"]), np.uint8).reshape(-1, WINDOW), labels)
    return network


def language_of(text: Column, network: ByteNetwork | None) -> Column:
    """Struct ``(lang, score)``: the likeliest language of a text and its probability.

    Null texts and texts without any letter are ``und`` with score 0, as are all without a network.
    """

    @F.arrow_udf("struct<lang:string,score:double>")
    def predict(texts: pa.Array) -> pa.Array:
        letters, langs, scores = [letter_bytes(t or "") for t in texts.to_pylist()], [], []
        for a, b in runs_of_texts(letters, 1_000_000):
            rows, owner, sizes = windows_of(letters[a:b])
            summed = np.stack([np.bincount(owner, p * sizes, b - a) for p in network.probabilities(rows).T], axis=1)
            means = summed / np.bincount(owner, sizes, b - a)[:, None]
            langs += [network.languages[i] for i in means.argmax(axis=1)]
            scores += means.max(axis=1).clip(0, 1).tolist()
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), predict(text)).otherwise(unknown) if network else unknown


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a fifth of the labels, by a checksum of the id, is held out."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    network = fit_languages(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language_of(F.col("text"), network).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
