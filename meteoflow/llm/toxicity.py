"""Toxic passages by maximum-scoring segments.

Words, their beginnings and their exclamation marks score the log-odds of standing in toxic
rather than clean text, smoothed by a Dirichlet prior from both; a word takes its highest score,
and words without a clear leaning cost a little. One pass
over a text finds all maximal scoring segments: stretches that no longer or shorter one around
or inside them outscores. How high such scores come by chance in clean text follows an extreme-value law, which turns a score and
the text's length into evidence; a logistic curve over the evidence gives the probability.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflow.session import read_table

# ASCII letters in lower case; other ASCII characters part words, but for digits and "!".
_PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 or 48 <= b <= 57 or b == 33 else 32 for b in range(256))
STEMS = range(4, 8)  # bytes of the beginnings looked at
_USES = ["trait", "clean", "toxic", "clean_docs", "toxic_docs"]
_TRAITS_HELD = 200_000  # traits that a task counts before it passes its counts on
DRIFT = 0.02  # cost of a word without a leaning
NOTABLE = 0.01  # largest chance, in clean text, of a passage that counts as toxic


def text_words(text: str | None) -> list[bytes]:
    """Words of a text in lower case, without punctuation."""
    return (text or "").encode("utf-8", "replace").translate(_PLAIN).split()


def word_traits(word: bytes) -> list[bytes]:
    """What of a word may lean towards toxic text: itself, its beginnings, its marks at the end."""
    bare = word.rstrip(b"!")
    return [bare, *[bare[:k] + b"*" for k in STEMS if k <= len(bare)], word[len(bare) :]]


class _WordScores(dict):
    """Score of each word met, or None; forgotten beyond about ``most`` bytes of memory."""

    def __init__(self, scores: dict[bytes, float], most: int = 40_000_000):
        super().__init__()
        self.scores, self.most, self.left = scores, most, most

    def __missing__(self, word: bytes) -> float | None:
        if self.left < 0:
            self.clear()
            self.left = self.most
        self.left -= len(word) + 150
        self[word] = score = max((self.scores[t] for t in word_traits(word) if t in self.scores), default=None)
        return score


@dataclass
class ToxicityModel:
    """Scores of traits, the decay rate of chance scores, and the curve over the evidence."""

    scores: dict[bytes, float]
    decay: float = 1.0
    curve: tuple[float, ...] = (-3.0, 1.0, 0.0)

    def __post_init__(self) -> None:
        self.words = _WordScores(self.scores)

    def passages(self, words: list[bytes]) -> list[tuple[int, int, float]]:
        """All maximal scoring segments ``(first, end, score)`` of a text, in order.

        ``low`` and ``high`` are the running scores before and after a segment. A new one joins the
        nearest segment that starts lower, with all between, if that one also ends lower. The
        nearest is stored with each segment, so later searches skip what an earlier one passed over
        and the time stays linear.
        """
        found: list[tuple[int, int, float, float, int]] = []  # first, end, low, high, nearest that starts lower
        score, last = 0.0, -1
        for i, s in [(i, s) for i, s in enumerate(map(self.words.__getitem__, words)) if s is not None]:
            score -= DRIFT * (i - last - 1)
            first, low, last = i, score, i
            score += s
            if s <= 0:
                continue
            k = len(found) - 1
            while True:
                while k >= 0 and found[k][2] >= low:
                    k = found[k][4]
                if k < 0 or found[k][3] >= score:
                    break
                first, _, low, _, nearest = found[k]
                del found[k:]
                k = nearest
            found.append((first, i + 1, low, score, k))
        return [(first, end, high - low) for first, end, low, high, _ in found]

    def evidence(self, words: list[bytes]) -> tuple[float, float, list[tuple[int, int, float]]]:
        """Surprise of the best passage, of all notable ones together, and the notable ones."""
        length = math.log(max(len(words), 1))
        passages = self.passages(words)
        surprises = [self.decay * s - length for _, _, s in passages]
        notable = [k for k, s in enumerate(surprises) if s > -math.log(NOTABLE) or math.expm1(-math.exp(-s)) > -NOTABLE]
        return max(surprises, default=-length), math.log1p(sum([surprises[k] for k in notable])), [passages[k] for k in notable]

    def probability(self, best: float, total: float) -> float:
        a, b, c = self.curve
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, a + b * best + c * total))))


def _trait_uses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Uses of a trait in each class, and documents of each class that have it, over some documents."""

    def counted() -> pa.RecordBatch:
        uses.pop(b"", None)
        return pa.RecordBatch.from_arrays([pa.array(uses, pa.binary()), *[pa.array([u[k] for u in uses.values()], pa.int64()) for k in range(4)]], names=_USES)

    uses: dict[bytes, list[int]] = {}
    for batch in batches:
        for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            own: dict[bytes, int] = {}
            for word, n in Counter(text_words(text)).items():
                for trait in word_traits(word):
                    own[trait] = own.get(trait, 0) + n
            for trait, n in own.items():
                found = uses.setdefault(trait, [0, 0, 0, 0])
                found[toxic] += n
                found[2 + toxic] += 1
            if len(uses) > _TRAITS_HELD:
                yield counted()
                uses.clear()
    yield counted()


def trait_scores(counts: DataFrame, totals: dict[int, tuple[int, int]], prior: float = 1000.0, min_z: float = 3.5, max_traits: int = 20_000) -> list:
    """Log-odds of the ``max_traits`` traits that lean clearest towards toxic documents.

    ``totals`` has the documents and words of each class. ``prior`` is how many words the Dirichlet
    prior counts for; it spreads them over traits as all documents do. How clear a leaning is
    follows from the documents that have the trait, since uses in one document go together.
    """
    share = (F.col("clean") + F.col("toxic")) / (totals[0][1] + totals[1][1])
    odds = F.log((F.col("toxic") + prior * share) / (totals[1][1] + prior)) - F.log((F.col("clean") + prior * share) / (totals[0][1] + prior))
    t, c = (F.col("toxic_docs") + 0.5) / (totals[1][0] + 1), (F.col("clean_docs") + 0.5) / (totals[0][0] + 1)
    z = F.log(t / c) / F.sqrt(1 / (F.col("toxic_docs") + 0.5) + 1 / (F.col("clean_docs") + 0.5))
    scored = counts.withColumn("score", odds).withColumn("z", z).where((F.col("z") > min_z) & (F.col("score") > 1) & (F.col("toxic_docs") > 2))
    return scored.orderBy(F.desc("z"), "trait").limit(max_traits).select("trait", "score", "clean").collect()


def _decay_rate(scores: np.ndarray, chances: np.ndarray) -> float:
    """The positive root of ``E[exp(rate * score)] = 1`` for words of clean text."""
    low, high = 1e-3, 20.0
    rest = 1 - chances.sum()
    for _ in range(60):
        mid = (low + high) / 2
        grows = (chances * np.exp(np.minimum(mid * scores, 500))).sum() + rest * math.exp(-mid * DRIFT) > 1
        low, high = (low, mid) if grows else (mid, high)
    return low


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, ...]:
    """Coefficients of a lightly penalised logistic regression, by Newton steps."""
    x = np.c_[np.ones(len(x)), x]
    beta = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        penalty = np.diag([1e-6] + [1e-2] * (x.shape[1] - 1))
        beta += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (y - p) - penalty @ beta)
    return tuple(beta.tolist())


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_documents: int = 20_000) -> ToxicityModel:
    """Fit on the documents labelled 0 or 1 in ``labels.toxic``, or about ``max_documents`` of them.

    The sample is drawn by a hash of ``doc_id``, so it is the same in every run, and it is small
    enough to be sent to the tasks that read the texts. Rows with a null id or label are left
    out; of several labels for one id the largest holds. Without both classes no word scores.
    """
    known = labels.where(F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic")).where("doc_id is not null")
    part = max_documents / max(1, known.count())
    sample = known if part >= 1 else known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(part * (1 << 20)))
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "toxic")
    sizes = texts.groupBy("toxic").agg(F.count("*").alias("docs"), F.sum(F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0))).alias("words"))
    totals = {r["toxic"]: (r["docs"], max(1, r["words"])) for r in sizes.collect()}
    if len(totals) < 2:
        return ToxicityModel({})
    uses = texts.mapInArrow(_trait_uses, "trait binary, " + ", ".join(f"{c} long" for c in _USES[1:]))
    rows = trait_scores(uses.groupBy("trait").agg(*[F.sum(c).alias(c) for c in _USES[1:]]), totals)
    model = ToxicityModel({bytes(r["trait"]): r["score"] for r in rows})

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.evidence(text_words(t)) for t in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array([f[0] for f in found]), pa.array([f[1] for f in found]), batch.column(1)], names=["best", "total", "toxic"])

    schema = "best double, total double, toxic int"
    if rows:
        clean_uses = np.array([r["clean"] + 0.5 for r in rows])
        model.decay = _decay_rate(np.array([r["score"] for r in rows]), clean_uses / max(totals[0][1], 2 * clean_uses.sum()))
    # At most the sample's size in rows of three numbers.
    seen = np.array(texts.mapInArrow(measured, schema).collect(), float).reshape(-1, 3)
    if len(np.unique(seen[:, 2])) == 2:
        model.curve = _logistic(seen[:, :2], seen[:, 2])
    return model


def toxicity_of(text: Column, model: ToxicityModel) -> Column:
    """Struct ``(score, passages)``: the probability that a text is toxic, and its toxic passages.

    A passage is ``(first_word, end_word, score)``: the places of its first word and of the word after
    its last one, counted from 0, and its summed log-odds. Null and empty texts have no passages and the
    lowest score.
    """

    @F.arrow_udf("struct<score:double,passages:array<struct<first_word:int,end_word:int,score:double>>>")
    def score(texts: pa.Array) -> pa.Array:
        found = [model.evidence(text_words(t)) for t in texts.to_pylist()]
        spans = [p for _, _, passages in found for p in passages]
        columns = [pa.array([p[k] for p in spans], kind) for k, kind in enumerate((pa.int32(), pa.int32(), pa.float64()))]
        ends = np.cumsum([0, *[len(passages) for _, _, passages in found]])
        passages = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(columns, ["first_word", "end_word", "score"]))
        return pa.StructArray.from_arrays([pa.array([model.probability(b, t) for b, t, _ in found], pa.float64()), passages], ["score", "passages"])

    return score(text)


def _held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents whose score stays below one half, with the columns they came with."""
    model = fit_toxicity(docs, labels)
    return docs.where(toxicity_of(F.col("text"), model)["score"] < 0.5)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels, by a checksum of the id, is held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels").where(~_held_out()))
    found = docs.select("doc_id", _held_out().alias("held_out"), toxicity_of(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", "found.score", (F.col("found.score") >= 0.5).cast("int").alias("predicted"), "found.passages")
