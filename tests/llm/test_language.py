"""Language identification: held-out accuracy, odd texts, and the gradient of the network."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

from meteoflow.llm import language


def test_held_out_documents_are_recognised(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    found = language.document_languages(spark, folder).join(docs.select("doc_id", "lang"), "doc_id").where("held_out and lang is not null").collect()
    assert len(found) > 150 and sum(r.lang == r.lang_pred for r in found) >= 0.98 * len(found)
    assert all(0 <= r.score <= 1 for r in found)


def test_odd_texts_and_clashing_columns(spark):
    # Made-up words of two invented languages.
    rows = [(i, ("ka lo mi " if i % 2 else "strz grz prch ") * (1 + i % 9), "ab"[i % 2], 1, "x") for i in range(200)]
    rows += [(900, None, "a", 1, "x"), (901, "", "b", 1, "x"), (902, "12 ... !", "a", 1, "x"), (903, "ka lo mi " * 60_000, None, 1, "x"), (903, "ka lo mi", None, 1, "x"), (904, "KA LO MI", "b", 1, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score int, found string")
    network = language.fit_languages(docs)
    again = language.fit_languages(docs)
    assert network.languages == ["a", "b"] and all((x == y).all() for x, y in zip(network.tables, again.tables, strict=True))
    found = docs.select("doc_id", language.language_of(F.col("text"), network).alias("f")).select("doc_id", "f.*").collect()
    assert len(found) == len(rows)
    for r in found:
        assert (r.lang, r.score) == ("und", 0.0) if r.doc_id in (900, 901, 902) else r.lang == ("b" if r.doc_id > 900 or r.doc_id % 2 else "a") and r.score > 0.5
    empty = language.fit_languages(docs.where("lang is null"))
    assert empty is None and docs.select(language.language_of(F.col("text"), empty)["lang"].alias("l")).distinct().collect() == [("und",)]


def test_windows_show_every_place_to_every_filter():
    texts = [language.letter_bytes("x" * n) for n in (0, 1, 150, 158, 159, 400, 5000)]
    rows, owner, sizes = language.windows_of(texts)
    assert rows.shape == (len(owner), language.WINDOW) and set(owner) == set(range(len(texts))) and (sizes > 0).all()
    widest = max(language.WIDTHS)
    text = bytes(np.random.default_rng(0).integers(97, 123, 1000, np.uint8))
    seen = {bytes(r[i : i + widest]) for r in language.windows_of([text])[0] for i in range(language.WINDOW - widest + 1)}
    assert {text[i : i + widest] for i in range(len(text) - widest + 1)} <= seen
