"""Exact token counts at every prefix of a text, for length limits and token budgets.

For each prefix of a word, dynamic programming finds its last token from the shorter prefixes:
of all vocabulary entries that end there, exactly one can stand beside the last token of what
precedes it without an earlier merge across their border. The count is then one more than at
that shorter prefix. Truncation points for any budget follow without encoding again.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflow.llm.chunks import PieceMemo, cut_at_spaces, runs_of_texts
from meteoflow.session import read_table

# How the byte-level vocabulary splits text before merging.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_NEVER = 1 << 31  # count of a cut inside a special string, which is never made


def _byte_alphabet() -> dict[str, int]:
    """The printable characters that stand for bytes in a byte-level vocabulary file."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


@lru_cache(1 << 12)
def _starts(likely: int, end: int) -> tuple[int, ...]:
    """All starts before ``end``, from the likely one up and then from it down."""
    return (*range(likely, end), *range(likely - 1, -1, -1))


def _blanks(text: str, start: int) -> str:
    """The white space that begins at ``start``, to its end."""
    end = start
    while end < len(text) and _is_blank(text[end]):
        end += 1
    return text[start:end]


def _is_blank(character: str) -> bool:
    """White space as the word pattern has it, without the four separator controls."""
    return character.isspace() and not "\x1c" <= character <= "\x1f"


class PrefixCounter:
    """Token counts of prefixes under the byte-level BPE vocabulary of a ``tokenizers`` file."""

    def __init__(self, tokenizer_json: str):
        import regex

        file = json.loads(tokenizer_json)
        alphabet, model = _byte_alphabet(), file["model"]
        self.special = [t["content"] for t in file.get("added_tokens", [])]
        self.ids = {bytes(map(alphabet.__getitem__, t)): i for t, i in model["vocab"].items() if t not in self.special}
        self.longest = max(map(len, self.ids))
        self.halves: dict[int, tuple[int, int]] = {}
        self.order = dict.fromkeys(self.ids.values(), -1)  # single bytes come before all merges
        self.joins: dict[tuple[int, int], int] = {}
        for rank, merge in enumerate(model["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair, whole = (model["vocab"][left], model["vocab"][right]), model["vocab"][left + right]
            self.joins[pair] = rank
            if whole not in self.halves:
                self.halves[whole], self.order[whole] = pair, rank
        self.split = regex.compile(WORDS).findall
        self.cut_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")").split if self.special else None
        self.side_by_side = lru_cache(1 << 20)(self._side_by_side)
        self.complete = lru_cache(None)(self._complete)
        self.word_counts = lru_cache(1 << 18)(self._word_counts)

    def _side_by_side(self, left: int, right: int, before: int = _NEVER) -> bool:
        """Whether no merge across the border of two tokens comes before those that made them.

        The latest merge of either token is undone step by step. On the left, a merge across the
        border must have a strictly lower rank to come first; on the right, an equal one will do,
        as equal merges run from the left.
        """
        while True:
            if self.joins.get((left, right), _NEVER) < before:
                return False
            a, b = self.order[left], self.order[right]
            if a > b:
                before, left = a, self.halves[left][1]
            elif b >= 0:
                before, right = b + 1, self.halves[right][0]
            else:
                return True

    def _complete(self, token: int) -> bool:
        """Whether the token's own text is encoded as this one token."""
        if self.order[token] < 0:
            return True
        left, right = self.halves[token]
        return self.complete(left) and self.complete(right) and self._side_by_side(left, right, self.order[token])

    def _word_counts(self, word: str) -> list[int]:
        """Tokens of ``word[:j]`` for every j from 1, each taken as a word of its own."""
        text = word.encode()
        last, counts, get, fits = [-1], [0], self.ids.get, self.side_by_side
        begin = 0
        for end in range(1, len(text) + 1):
            # Only one start is right; it is mostly that of the last prefix or close behind it.
            low = max(0, end - self.longest)
            for begin in _starts(begin, end) if end < 64 else chain(range(max(begin, low), end), range(begin - 1, low - 1, -1)):
                token = get(text[begin:end])
                if token is not None and (fits(last[begin], token) if begin else self.complete(token)):
                    break
            last.append(token)
            counts.append(counts[begin] + 1)
        if len(text) == len(word):
            return counts[1:]
        return [counts[i] for i in range(1, len(text) + 1) if i == len(text) or text[i] & 0xC0 != 0x80]

    def counts(self, text: str) -> list[int]:
        """Tokens of ``text[:j]`` for every j from 1, without special strings in the text."""
        out: list[int] = []
        blank_from, before, blanks = 0, 0, []  # the white space that a prefix ends with is one word
        for word in self.split(text):
            own = self.word_counts(word)
            if len(word) == 3 and word in ("'re", "'ve", "'ll"):
                own = [own[0], 2, own[2]]  # without its last letter, the quote stands alone
            if not _is_blank(word[0]) or not out and len(word) > 1 and not _is_blank(word[1]):
                out += [before + n for n in own] if before else own
                before += own[-1]
                continue
            for k, c in enumerate(word):
                if _is_blank(c):
                    if not out or not _is_blank(text[len(out) - 1]):
                        blank_from = len(out)
                        blanks = self.word_counts(_blanks(text, blank_from))
                    out.append((out[blank_from - 1] if blank_from else 0) + blanks[len(out) - blank_from])
                else:
                    out.append(before + own[k])
            before += own[-1]
        return out

    def pieces(self, text: str) -> list[str]:
        """Parts of a text whose counts add up; special strings are parts of their own."""
        if self.cut_special and any(s in text for s in self.special):
            return [p for i, part in enumerate(self.cut_special(text)) for p in ([part] if i % 2 else cut_at_spaces(part)) if p]
        return cut_at_spaces(text)

    def tables(self, pieces: list[str]) -> Iterator[Sequence[int]]:
        """The counts at every prefix of each piece, after a leading 0."""
        for piece in pieces:
            if piece in self.special:
                yield array("L", [0] + [_NEVER] * (len(piece) - 1) + [1])
            else:
                counts = [0, *self.counts(piece)]
                yield bytes(counts) if max(counts) < 256 else array("L", counts)


def longest_prefix(tables: list[Sequence[int]], budget: int) -> int:
    """Characters of the longest prefix with at most ``budget`` tokens."""
    tokens = chars = 0
    for table in tables:
        if tokens + table[-1] > budget:
            return chars + max(j for j, n in enumerate(table) if tokens + n <= budget)
        tokens, chars = tokens + table[-1], chars + len(table) - 1
    return chars


@lru_cache(1)
def _counter_and_memo(tokenizer_json: str) -> tuple[PrefixCounter, PieceMemo]:
    """A counter and the counts of pieces, kept from one task to the next in the same Python process."""
    counter = PrefixCounter(tokenizer_json)
    return counter, PieceMemo(counter.tables, max_chars=4_000_000)


def _counted(batches: Iterator[pa.RecordBatch], tokenizer_json: str, limit: int) -> Iterator[pa.RecordBatch]:
    counter, memo = _counter_and_memo(tokenizer_json)
    for batch in batches:
        ids, texts = batch.column(0), batch.column(1).to_pylist()
        for a, b in runs_of_texts(texts):
            pieces = [counter.pieces(t) for t in texts[a:b]]
            memo.learn(pieces)
            tables = [[memo[p] for p in text] for text in pieces]
            tokens = [sum([t[-1] for t in text]) for text in tables]
            fits = [len(t) if n <= limit else longest_prefix(own, limit) for t, n, own in zip(texts[a:b], tokens, tables, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [ids[a:b], pa.array([len(t.encode()) for t in texts[a:b]], pa.int64()), pa.array(tokens, pa.int64()), pa.array([n > limit for n in tokens]), pa.array(fits, pa.int64())],
                names=["doc_id", "n_bytes", "n_tokens", "over_limit", "fitting_chars"],
            )


def token_counts(docs: DataFrame, tokenizer_file: str, limit: int) -> DataFrame:
    """Token count of every text, and how many of its characters fit into ``limit`` tokens.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored and repeated rows are kept.
    A null text counts as empty: 0 bytes, 0 tokens, within any limit. Special strings in a text
    count as one token and are never cut.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())  # a fixed vocabulary file
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        lambda batches: _counted(batches, model.value, limit), "doc_id long, n_bytes long, n_tokens long, over_limit boolean, fitting_chars long"
    )


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of every document against a context of 512 tokens."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_counts(read_table(spark, data_dir, "documents"), tokenizer, limit=512)
