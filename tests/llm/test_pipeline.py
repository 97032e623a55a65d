"""The corpus pipeline from stored documents to piece ids."""

from __future__ import annotations

import os

import corpus_pipeline
from tests.llm.test_text_operators import TOKENIZERS


def test_pipeline_keeps_clean_documents_once_and_encodes_them(spark, data_root, tmp_path, monkeypatch):
    monkeypatch.setenv("TOKENIZER_DIR", TOKENIZERS)
    folder = os.path.join(data_root, "sf0.01")
    docs = {r.doc_id: r.text for r in spark.read.parquet(os.path.join(folder, "documents.parquet")).collect()}
    toxic = {r.doc_id for r in spark.read.parquet(os.path.join(folder, "labels.parquet")).where("toxic = 1").collect()}
    rows = corpus_pipeline.run(spark, folder).collect()
    kept = {r.doc_id for r in rows}
    assert all(r.ids and r.text == docs[r.doc_id] for r in rows)
    # Fifty toxic examples teach most of the toxic words, but not all.
    assert len(kept & toxic) <= 0.25 * len(toxic) and len(kept) > 0.4 * len(docs)
    # Exact copies have gone; a document that the mix repeats keeps its id.
    assert len({docs[i] for i in kept}) == len(kept)
    assert max(sum(r.doc_id == i for r in rows) for i in list(kept)[:50]) <= 3


def test_pipeline_of_no_documents_is_empty(spark, data_root, tmp_path, monkeypatch):
    monkeypatch.setenv("TOKENIZER_DIR", TOKENIZERS)
    for name in ("documents", "labels"):
        spark.read.parquet(os.path.join(data_root, "sf0.01", f"{name}.parquet")).limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
