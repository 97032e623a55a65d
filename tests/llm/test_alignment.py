"""Alignment of two tokenizers against a plain count over the libraries' own tokens."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import pytest

from meteoflow.llm import alignment, chunks
from tests.llm.test_text_operators import TOKENIZERS, texts


def plain_groups(text: str, tokenizer, pieces, byte_of) -> list[tuple[list[int], list[int]]]:
    """Groups of ids between common token ends, or none where a side does not spell the text."""
    whole = (" " + text).encode()
    a, b = tokenizer.encode(" " + text, add_special_tokens=False).ids if text else [], pieces.encode(text)
    spelt = [bytes(byte_of[c] for c in tokenizer.id_to_token(i)) for i in a], [bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode() for i in b]
    if not text or any(b"".join(s) != whole for s in spelt):
        return []
    out, i, j, left, right = [([], [])], 0, 0, 0, 0
    while i < len(a) or j < len(b):
        if left <= right:
            out[-1][0].append(a[i])
            left, i = left + len(spelt[0][i]), i + 1
        else:
            out[-1][1].append(b[j])
            right, j = right + len(spelt[1][j]), j + 1
        if left == right:
            out.append(([], []))
    return out[:-1]


def test_alignments_equal_a_plain_count(spark, tmp_path, monkeypatch):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    monkeypatch.setattr(alignment, "_GROUPED", 500)
    tokenizer = Tokenizer.from_file(os.path.join(TOKENIZERS, "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    pieces = SentencePieceProcessor(model_file=os.path.join(TOKENIZERS, "piece_bpe_32k.model"))
    byte_of = {c: i for i, c in enumerate(chunks.byte_characters())}
    rows = [None, "", " ", "Ünïcödé wörds, unhappily tokenised.", "Ünïcödé wörds, unhappily tokenised.", "a▁b", "x " * 40_000, "zzzzzz" * 3000, *texts(150)]
    docs = spark.createDataFrame([(i % 150, t, 1, "x") for i, t in enumerate(rows)], "doc_id long, text string, n_a int, row string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))

    groups = [plain_groups(t or "", tokenizer, pieces, byte_of) for t in rows]
    links = [Counter((a, b) for x, y in g for a in x for b in y) for g in groups]
    held = Counter(pair for own in links for pair in own)
    best: dict[int, int] = {}
    for (a, _), n in held.items():
        best[a] = max(n, best.get(a, 0))
    wanted = []
    for i, (g, own) in enumerate(zip(groups, links, strict=True)):
        text = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in g)
        wanted.append((
            i % 150, sum(len(x) for x, _ in g), sum(len(y) for _, y in g), len(g), sum(own.values()), sum(n for p, n in own.items() if held[p] == best[p[0]]),
            sum(n * held[p] for p, n in own.items()), hashlib.sha256(text.encode()).hexdigest() if text else "",
        ))
    found = alignment.document_alignments(spark, str(tmp_path), TOKENIZERS)
    assert sorted(map(tuple, found.collect())) == sorted(wanted)


def test_empty_table(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    files = [os.path.join(TOKENIZERS, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    assert [t.count() for t in alignment.align_documents(docs, str(tmp_path / "a"), *files)] == [0, 0]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@pytest.mark.parametrize("plain", [False, True])
def test_pieces_are_encoded_as_by_the_library(name, plain):
    import numpy as np
    from tokenizers import Tokenizer

    with open(os.path.join(TOKENIZERS, name), encoding="utf-8") as f:
        model = f.read()
    tokenizer = Tokenizer.from_str(model)
    tokenizer.encode_special_tokens = plain
    some = [*texts(200), " word", "word.", " Wörter,", ".", " .", " ²", " x²", " नमस्ते", " ابجد!", "don't", " I'm"]
    assert [np.frombuffer(b, "<u4").tolist() for b in chunks.id_encoder(model, plain)(some)] == [tokenizer.encode(t, add_special_tokens=False).ids for t in some]
