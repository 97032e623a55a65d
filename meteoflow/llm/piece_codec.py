"""Encoding to and decoding from a SentencePiece BPE vocabulary by vectorised merge rounds.

All new words of a batch lie in one flat array of symbols. Each round looks up every adjacent
pair, finds the best-ranked pair of each word, merges its occurrences from the left in all words
at once, and compacts the array; words without a pair leave it. Results are those of the
``sentencepiece`` library, which is used here only to read the vocabulary file.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflow.llm.chunks import PieceMemo, cut_at_spaces, runs_of_texts
from meteoflow.session import read_table

_SPACE = "▁"  # stands for a space inside pieces
_SYMBOLS = 1 << 22  # piece ids, then code points without a piece of their own
LONG_WORD = 64  # characters from which a word is worth cutting further
_NONE = np.iinfo(np.int64).max


class PieceVocabulary:
    """Lookup tables for merging and decoding, built from a BPE model file's bytes."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        reader = SentencePieceProcessor(model_proto=model)
        self.size = reader.get_piece_size()
        self.pieces = [reader.id_to_piece(i) for i in range(self.size)]
        self.bytes = {int(p[3:5], 16): i for i, p in enumerate(self.pieces) if reader.is_byte(i)}
        self.byte_of = {i: b for b, i in self.bytes.items()}
        self.hidden = {i for i in range(self.size) if reader.is_control(i)}
        self.unknown = reader.unk_id()
        special = self.hidden | set(self.byte_of) | {self.unknown}
        self.ids = {p: i for i, p in enumerate(self.pieces) if i not in special}
        order = {s: k for k, s in enumerate(sorted({-reader.get_score(i) for i in self.ids.values()}))}
        rank = np.full(self.size, _NONE)
        for i in self.ids.values():
            rank[i] = order[-reader.get_score(i)]
        pairs = [
            (self.symbol(p[:k]) * _SYMBOLS + self.symbol(p[k:]), i)
            for p, i in self.ids.items()
            for k in range(1, len(p))
            if (k == 1 or p[:k] in self.ids) and (k == len(p) - 1 or p[k:] in self.ids)
        ]
        table = np.array(sorted(pairs), np.int64).reshape(-1, 2)
        self.keys, self.merged, self.rank = table[:, 0], table[:, 1], rank
        self.beside = {p[k : k + 2] for p in self.ids for k in range(len(p) - 1)}
        self.longest = max(map(len, self.ids))
        # Pieces whose own extension ranks as high or higher: after such a merge the next one
        # may be the extension, so only one occurrence is merged in a round.
        self.eager = np.zeros(_SYMBOLS, bool)
        for part in (self.keys // _SYMBOLS, self.keys % _SYMBOLS):
            known = part < self.size
            early = rank[self.merged[known]] <= rank[part[known]]
            self.eager[part[known][early]] = True

    def symbol(self, text: str) -> int:
        """A piece's id, or a number beyond all ids for a character that is no piece."""
        return self.ids.get(text, self.size + ord(text) if len(text) == 1 else -1)

    def pair_pieces(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece that each pair of symbols forms, or -1."""
        key = left * _SYMBOLS + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.merged[at], -1)

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """Ids of each word; the words must already have their space marks."""
        points = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
        distinct, at = np.unique(points, return_inverse=True)
        symbols = np.array([self.symbol(chr(p)) for p in distinct], np.int64)[at] if len(points) else points
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        done_symbols, done_words = [], []
        while len(symbols):
            piece = np.full(len(symbols), -1)
            piece[:-1] = np.where(word[:-1] == word[1:], self.pair_pieces(symbols[:-1], symbols[1:]), -1)
            rank = np.where(piece >= 0, self.rank[piece], _NONE)
            first = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            best = np.repeat(np.minimum.reduceat(rank, first), np.diff(np.r_[first, len(word)]))
            over = best == _NONE
            if over.any():
                done_symbols.append(symbols[over])
                done_words.append(word[over])
            hits = np.flatnonzero((rank == best) & ~over)
            if len(hits):
                # Of hits that overlap, every second one stays, counted from the left.
                opens = np.r_[True, (np.diff(hits) > 1) | (np.diff(word[hits]) > 0)]
                within = np.arange(len(hits)) - np.maximum.accumulate(np.where(opens, np.arange(len(hits)), 0))
                leads = np.r_[True, np.diff(word[hits]) > 0]
                hits = hits[leads | (within % 2 == 0) & ~self._has_eager(word[hits], piece[hits])]
                symbols[hits] = piece[hits]
            keep = ~over
            keep[hits + 1] = False
            symbols, word = symbols[keep], word[keep]
        if not done_symbols:
            return [[] for _ in words]
        symbols, word = np.concatenate(done_symbols), np.concatenate(done_words)
        order = np.argsort(word, kind="stable")
        symbols, ends = symbols[order].tolist(), np.cumsum(np.bincount(word, minlength=len(words))).tolist()
        out, a = [], 0
        for b in ends:
            ids = symbols[a:b]
            if ids and max(ids) >= self.size:
                ids = [i for s in ids for i in (self._spell(s) if s >= self.size else (s,))]
            out.append(ids)
            a = b
        return out

    def _has_eager(self, word: np.ndarray, piece: np.ndarray) -> np.ndarray:
        """For each hit, whether any hit of its word forms a piece that may grow at once."""
        groups = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
        return np.repeat(np.logical_or.reduceat(self.eager[piece], groups), np.diff(np.r_[groups, len(word)]))

    def _spell(self, symbol: int) -> list[int]:
        """A character without a piece as its UTF-8 bytes' ids, or as unknown without such ids."""
        text = chr(symbol - self.size).encode("utf-8", "replace")
        return [self.bytes[b] for b in text] if self.bytes else [self.unknown]

    def surface(self, ids: list[int]) -> str:
        """Text of some ids with every space kept; broken byte sequences give U+FFFD."""
        out, pending = [], bytearray()
        for i in ids:
            if i in self.byte_of:
                pending.append(self.byte_of[i])
                continue
            if pending:
                out.append(pending.decode("utf-8", "replace"))
                pending.clear()
            if i == self.unknown:
                out.append(" ⁇ ")
            elif i not in self.hidden:
                out.append(self.pieces[i].replace(_SPACE, " "))
        return "".join(out) + pending.decode("utf-8", "replace")

    def words(self, text: str) -> list[str]:
        """Parts of a text between which no piece can form; a space goes before the first."""
        if not text:
            return []
        parts = [" " + text] if _SPACE in text else cut_at_spaces(" " + text)
        if max(map(len, parts)) > LONG_WORD:
            parts = [p for part in parts for p in (self._cut_long(part) if len(part) > LONG_WORD else [part])]
        return parts if parts[0] else parts[1:]

    def _cut_long(self, word: str) -> list[str]:
        """Cut where no piece that occurs in the word reaches across, as often in text without spaces."""
        shown, cuts, reach = word.replace(" ", _SPACE), [0], 0
        for k in range(len(shown) - 1):
            if shown[k : k + 2] in self.beside:
                for end in range(min(len(shown), k + self.longest), max(reach, k + 1), -1):
                    if shown[k:end] in self.ids:
                        reach = end
                        break
            if reach <= k + 1:
                cuts.append(k + 1)
        return [word[a:b] for a, b in zip(cuts, [*cuts[1:], len(word)], strict=True)]

    def encode(self, text: str) -> list[int]:
        return [i for ids in self.encode_words([w.replace(" ", _SPACE) for w in self.words(text)]) for i in ids]

    def decode(self, ids: list[int]) -> str:
        return self.surface(ids).removeprefix(" ")


def _round_trips(batches: Iterator[pa.RecordBatch], model: bytes) -> Iterator[pa.RecordBatch]:
    vocabulary = PieceVocabulary(model)

    def values(words: list[str]) -> Iterator[tuple[bytes, str]]:
        for ids in vocabulary.encode_words([w.replace(" ", _SPACE) for w in words]):
            yield array("i", ids).tobytes(), vocabulary.surface(ids)

    memo = PieceMemo(values, max_chars=2_500_000)
    for batch in batches:
        doc_ids, texts = batch.column(0), batch.column(1).to_pylist()
        for a, b in runs_of_texts(texts):
            words = [vocabulary.words(t) for t in texts[a:b]]
            memo.learn(words)
            packed, decoded = [], []
            for text in words:
                found = [memo[w] for w in text]
                packed.append(b"".join([f[0] for f in found]))
                decoded.append("".join([f[1] for f in found]).removeprefix(" "))
            ends = np.cumsum([0, *map(len, packed)]) // array("i").itemsize
            ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(packed), np.intc), pa.int32()))
            yield pa.RecordBatch.from_arrays([doc_ids[a:b], ids, pa.array(decoded, pa.string())], names=["doc_id", "ids", "text"])


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """Rows ``(doc_id, ids, text)``: the piece ids of every text, and the text they decode to.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored, repeated rows are kept, and
    a null text counts as empty: no ids, and an empty decoded text.
    """
    with open(model_file, "rb") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())  # a fixed vocabulary file
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        lambda batches: _round_trips(batches, model.value), "doc_id long, ids array<int>, text string"
    )


def document_piece_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Piece ids and decoded text of every document, as counts and checksums."""
    model = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_documents(read_table(spark, data_dir, "documents"), model).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
