"""Very long texts of one kind take time in proportion to their length; they are made up for the tests."""

from __future__ import annotations

import os
import random
import time

import pytest

from meteoflow.llm import main_text, piece_codec, prefix_counts
from tests.llm.test_text_operators import TOKENIZERS

RNG = random.Random(5)
UNSPACED = {
    "chinese": "".join(chr(RNG.randint(0x4E00, 0x9FA5)) for _ in range(200_000)),
    "letters": "".join(RNG.choices("abcdefghijklmnopqrstuvwxyz", k=200_000)),
    "one letter": "a" * 200_000,
    "words": "".join(RNG.choices("the and with number people because water letter found still".split(), k=40_000)),
    "digits": "0123456789abcdef" * 12_000,
}


@pytest.fixture(autouse=True)
def timed():
    start = time.process_time()
    yield
    assert time.process_time() - start < 20


@pytest.mark.parametrize("kind", UNSPACED)
def test_pieces_of_text_without_spaces(kind):
    from sentencepiece import SentencePieceProcessor

    with open(os.path.join(TOKENIZERS, "piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    text = UNSPACED[kind]
    ours, library = piece_codec.PieceVocabulary(model), SentencePieceProcessor(model_proto=model)
    ids = ours.encode(text)
    assert ids == library.encode(text) and ours.decode(ids) == text


@pytest.mark.parametrize("text", [" " * 100_000, "a" + "\n" * 100_000 + "b", "x" + " \t" * 50_000, *UNSPACED.values()], ids=["blanks", "lines", "mixed", *UNSPACED])
def test_counts_of_long_runs(text):
    from tokenizers import Tokenizer

    with open(os.path.join(TOKENIZERS, "byte_bpe_50k.json"), encoding="utf-8") as f:
        model = f.read()
    counts, tokenizer = prefix_counts.PrefixCounter(model).counts(text), Tokenizer.from_str(model)
    for n in (1, 2, 77, 5000, len(text) - 1, len(text)):
        assert counts[n - 1] == len(tokenizer.encode(text[:n], add_special_tokens=False).ids)


def test_pages_of_unclosed_tags():
    page = main_text.parse_page("<p>one</p>" + "<a " * 100_000 + "two <!-- <b never seen")
    assert [t for _, t in page.blocks] == ["one", "<a " * 100_000 + "two"]
    assert [t for _, t in main_text.parse_page("<p>a < b").blocks] == ["a < b"]
