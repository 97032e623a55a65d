"""Splitting texts where a tokenizer can never merge, and a bounded memo for the pieces."""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

_INNER_SPACE = re.compile(r"(?<=\S) (?=\S)")
_LOOSE_SPACE = re.compile(r" (?:(?<=\s )|(?=\s))")


def cut_at_spaces(text: str) -> list[str]:
    """Cut before every single space that stands between two other characters.

    Byte-level and piece tokenizers attach such a space to the word after it, so the pieces can
    be encoded one by one and their ids joined. Longer white space stays inside a piece. The
    pieces joined give the text again; a text with a zero character stays whole.
    """
    if "\0" in text:
        return [text]
    marked = _INNER_SPACE.sub("\0 ", text) if _LOOSE_SPACE.search(text) else text.replace(" ", "\0 ")
    return marked.split("\0")


class PieceMemo(dict):
    """Value of each distinct piece of text, computed in bulk and forgotten beyond a size.

    ``compute`` takes a list of new pieces and returns their values in order. Beyond the size the
    memo starts anew and takes over what it meets again, so frequent pieces stay. It only saves
    work: the values are the same whether or not a piece was forgotten before.
    """

    def __init__(self, compute: Callable[[list[str]], Iterable], max_chars: int = 8_000_000):
        super().__init__()
        self.compute, self.max_chars, self.chars = compute, max_chars, 0
        self.earlier: dict[str, object] = {}

    def learn(self, texts: Iterable[list[str]]) -> None:
        """Make sure that every piece of these texts has its value."""
        if self.chars > self.max_chars:
            self.earlier = dict(self)
            self.clear()
            self.chars = 0
        new = {piece for piece in set(chain.from_iterable(texts)) if piece not in self}
        if new:
            self.chars += sum(map(len, new))
            known = self.earlier.keys() & new
            self.update({piece: self.earlier[piece] for piece in known})
            unknown = list(new - known)
            self.update(zip(unknown, self.compute(unknown), strict=True))


def runs_of_texts(texts: list[str], max_chars: int = 2_000_000) -> Iterator[tuple[int, int]]:
    """Bounds of consecutive runs of texts, each of at most ``max_chars`` or a single text."""
    start = size = 0
    for i, text in enumerate(texts):
        if i > start and size + len(text) > max_chars:
            yield start, i
            start, size = i, 0
        size += len(text)
    if texts:
        yield start, len(texts)


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary file."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = {b: chr(256 + k) for k, b in enumerate(b for b in range(256) if b not in shown)}
    return [hidden.get(b, chr(b)) for b in range(256)]


def id_encoder(tokenizer_json: str, plain_specials: bool = False) -> Callable[[list[str]], Iterator[bytes]]:
    """A function from pieces of text to their ids, as little-endian 32-bit numbers.

    Ids are those of the ``tokenizers`` library without added tokens; with ``plain_specials``, special
    strings in a text are ordinary text. A word of letters, with one space before it and a mark after it
    at most, is never split by a byte-level vocabulary's pattern; it goes straight to the library's merge
    model, which takes half the time.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks share out the cores
    from tokenizers import Tokenizer

    tokenizer, file = Tokenizer.from_str(tokenizer_json), json.loads(tokenizer_json)
    tokenizer.encode_special_tokens = plain_specials
    before = file.get("pre_tokenizer") or {}
    direct = file.get("normalizer") is None and before.get("type") == "ByteLevel" and not before.get("add_prefix_space") and before.get("use_regex", True)
    direct = direct and not any(t["content"].strip().isalpha() for t in file.get("added_tokens", []))
    merge, shown = tokenizer.model.tokenize, dict(enumerate(byte_characters()))
    marks = {m: [t.id for t in merge(m)] for m in ".,;:!?"} if direct else {}

    def one(piece: str) -> list[int] | None:
        word, mark = (piece[:-1], marks[piece[-1]]) if piece[-1:] in marks else (piece, [])
        if word.removeprefix(" ").isalpha():
            return [t.id for t in merge(word.encode().decode("latin-1").translate(shown))] + mark
        return None

    def encode(pieces: list[str]) -> Iterator[bytes]:
        for i in range(0, len(pieces), 4096):
            some = pieces[i : i + 4096]
            found = [one(p) if direct else None for p in some]
            rest = iter(tokenizer.encode_batch_fast([p for p, ids in zip(some, found, strict=True) if ids is None], add_special_tokens=False))
            for ids in found:
                yield array("I", next(rest).ids if ids is None else ids).tobytes()

    return encode
