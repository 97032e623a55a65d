"""Operators for training text against brute force, round trips and made-up rows with odd values."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from meteoflow.llm import host_rules, main_text, mixing, neighbours, piece_codec, prefix_counts, quotations, shingle_join, token_store, toxicity
from meteoflow.llm.components import least_reachable

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
SCHEMA = "doc_id long, text string, source string, n_words int, doc string"
PARTS = ["a", "the", " ", "  ", "▁", "\n", "é", "中", "𝒳", "\t", "\0", "ing", " ab", "'re", "..", "12", "\x1c", "\xa0", "<|endoftext|>", "aaaa"]


def texts(n: int, seed: int = 4) -> list[str]:
    rng = random.Random(seed)
    return ["", " ", "\n"] + ["".join(rng.choices(PARTS, k=rng.randint(1, 25))) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents: repeats, near copies, empty, null and long texts, and columns that clash."""
    rng = random.Random(9)
    prose = [" ".join("w%d" % rng.randint(0, 400) for _ in range(120)) for _ in range(12)]
    near = [prose[0] + " end", "start " + prose[0], prose[1].upper()]
    rows = [*prose, *near, prose[2], prose[2], None, "", "one", "one", "x y", "long " * 30_000, *texts(20)]
    return spark.createDataFrame([(i, t, [None, "a", "b", ""][i % 4], 7, "z") for i, t in enumerate(rows)], SCHEMA).cache()


def test_ids_match_the_library_and_read_back(spark, docs, tmp_path):
    from tokenizers import Tokenizer

    file = os.path.join(TOKENIZERS, "byte_bpe_50k.json")
    token_store.write_token_store(docs, str(tmp_path / "s"), file, end_id=2, block_tokens=500)
    found = token_store.read_document_digests(spark, str(tmp_path / "s")).orderBy("doc_id").collect()
    tokenizer, start = Tokenizer.from_file(file), 0
    for row, doc in zip(found, docs.orderBy("doc_id").collect(), strict=True):
        ids = np.array(tokenizer.encode(doc.text or "", add_special_tokens=False).ids + [2], "<u4")
        assert tuple(row) == (doc.doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


@pytest.mark.parametrize("most", [1, 200, 70_000, 1 << 30])
def test_any_token_is_addressable(most):
    ids = np.random.default_rng(most).integers(0, most, 3000)
    levels = token_store.pack_ids(ids)
    assert (token_store.unpack_ids(levels) == ids).all()
    assert [token_store.token_at(levels, i) for i in range(3000)] == ids.tolist()
    assert len(token_store.unpack_ids(token_store.pack_ids(ids[:0]))) == 0


def test_pieces_match_the_library():
    from sentencepiece import SentencePieceProcessor

    with open(os.path.join(TOKENIZERS, "piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    ours, library = piece_codec.PieceVocabulary(model), SentencePieceProcessor(model_proto=model)
    for text in texts(1500):
        ids = ours.encode(text)
        assert ids == library.encode(text)
        assert ours.decode(ids) == library.decode(ids)


def test_encoded_documents_hold_ids_and_text(spark, docs, monkeypatch):
    from sentencepiece import SentencePieceProcessor

    import corpus_pipeline

    monkeypatch.setenv("TOKENIZER_DIR", TOKENIZERS)
    reader = SentencePieceProcessor(model_file=os.path.join(TOKENIZERS, "piece_bpe_32k.model"))
    last_stage = corpus_pipeline.STAGES[-1][1]
    found = {r.doc_id: r for r in last_stage(spark, docs, "").collect()}
    assert len(found) == docs.count()
    for doc in docs.collect():
        ids = reader.encode(doc.text or "")
        assert (found[doc.doc_id].ids, found[doc.doc_id].text) == (ids, reader.decode(ids))


def test_counts_hold_at_every_prefix():
    from tokenizers import Tokenizer

    with open(os.path.join(TOKENIZERS, "byte_bpe_50k.json"), encoding="utf-8") as f:
        model = f.read()
    counter, tokenizer = prefix_counts.PrefixCounter(model), Tokenizer.from_str(model)
    for text in texts(400):
        tables = list(counter.tables(counter.pieces(text)))
        wanted = [len(tokenizer.encode(text[:j], add_special_tokens=False).ids) for j in range(len(text) + 1)]
        assert sum(t[-1] for t in tables) == wanted[-1]
        if "<|endoftext|>" not in text:
            for budget in (0, 1, 3, 8):
                assert prefix_counts.longest_prefix(tables, budget) == max(j for j, n in enumerate(wanted) if n <= budget)


def test_similar_documents_match_brute_force(docs):
    def shingles(text):
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        return frozenset(zip(words, words[1:], words[2:])) if len(words) > 2 else frozenset([tuple(words)] if words else [])

    sets = {r.doc_id: shingles(r.text) for r in docs.collect()}
    least = {i: i for i in sets}
    for _ in sets:
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and 100 * len(x & y) >= 90 * len(x | y):
                    least[a] = least[b] = min(least[a], least[b])
    found = shingle_join.similar_documents(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(s), least[i]) for i, s in sets.items()}
    assert {r.doc_id for r in shingle_join.drop_similar(docs, 90, 3).collect()} == set(least.values())


def test_blocks_of_a_large_family_are_joined(docs, monkeypatch):
    wanted = sorted(map(tuple, shingle_join.similar_documents(docs).collect()))
    monkeypatch.setattr(shingle_join, "BLOCK", 1)
    assert sorted(map(tuple, shingle_join.similar_documents(docs).collect())) == wanted


def test_components_of_long_paths(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 102), (102, 101), (7, 7)]
    found = dict(map(tuple, least_reachable(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert found == {i: 0 for i in range(1, 41)} | {101: 100, 102: 100}


def test_quality_measures_match_brute_force(docs):
    for row in host_rules.judge_documents(docs).collect():
        text = row.doc.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        windows = list(zip(words, words[1:], words[2:]))
        often = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        m = row.measures
        assert (m.n_words, m.word_chars, m.n_symbols) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)))
        assert (m.n_dup_lines, m.n_repeat_words) == (len(lines) - len(set(lines)), len(repeated))
        assert row.base_failed == (len(words) < 50 or 2 * len(repeated) > len(words))
    assert host_rules.keep_good_documents(docs).columns == docs.columns


def test_hosts_clearly_worse_than_others_are_rejected(spark):
    good = " ".join(f"w{k}" for k in range(60))
    rows = [(host, "too short" if k < (18 if host == 0 else 2 + host % 2) else good) for host in range(20) for k in range(20)]
    judged = host_rules.judge_documents(spark.createDataFrame(rows, "source int, text string")).collect()
    assert {r.doc.source for r in judged if r.kept} == set(range(1, 20))
    assert all(r.kept != r.base_failed for r in judged if r.doc.source)


def test_mix_stays_within_its_bounds(docs):
    rows = mixing.mix_sources(docs).collect()
    assert len(rows) == docs.count()
    assert sum({r.doc.source: r.target for r in rows}.values()) == pytest.approx(sum(r["size"] for r in rows))
    assert all(r.taken <= 3 * r["size"] and r.target <= 3 * r.source_size + 1e-6 for r in rows)
    assert sorted(map(str, mixing.mix_sources(docs).collect())) == sorted(map(str, rows))


@pytest.mark.parametrize("mix", [mixing.mix_sources, mixing.mixed_documents])
def test_drawn_blocks_are_not_broadcast(docs, mix):
    mixed = mix(docs)
    mixed.collect()
    plan = mixed._jdf.queryExecution().executedPlan().toString()  # the joins as they ran
    joins = set(re.findall(r"(\w+Join) \[key#\d+, block#\d+L?\]", plan))
    assert joins == {"SortMergeJoin"}


@pytest.mark.parametrize("size", [1, 2, 5, 64, 1000])
def test_block_order_is_a_permutation(size):
    every = np.arange(size)
    assert sorted(mixing.permuted(every, np.full(size, size), np.full(size, -77))) == every.tolist()


def test_toxic_words_are_learnt(spark):
    # Made-up texts: "zorb" stands for an insult.
    rng = random.Random(3)
    rows = [(i, " ".join(rng.choices([f"w{k}" for k in range(50)], k=60)) + " zorb you zorb" * (i % 3 == 0), int(i % 3 == 0)) for i in range(300)]
    docs, labels = spark.createDataFrame([r[:2] for r in rows] + [(900, None), (901, "")], "doc_id long, text string"), spark.createDataFrame([(r[0], r[2]) for r in rows[:200]], "doc_id long, toxic int")
    kept = {r.doc_id for r in toxicity.drop_toxic(docs, labels).collect()}
    assert kept == {r[0] for r in rows if not r[2]} | {900, 901}
    assert toxicity.drop_toxic(docs, labels.limit(0)).count() == 302


def test_all_toxic_passages_are_found(spark):
    # Made-up words: "zorb" and "blix" stand for insults.
    model = toxicity.ToxicityModel({b"zorb": 12.0, b"blix": 4.0})
    text = " ".join(["zorb", *["word"] * 300, "blix", *["word"] * 700, "zorb"])
    assert [(a, b, round(s, 6)) for a, b, s in model.passages(toxicity.text_words(text))] == [(0, 1, 12), (301, 302, 4), (1002, 1003, 12)]
    row = spark.createDataFrame([(text,), (None,)], "text string").select(toxicity.toxicity_of(F.col("text"), model)["passages"]).collect()
    assert [(p.first_word, p.end_word) for p in row[0][0]] == [(0, 1), (1002, 1003)] and row[1][0] == []


def test_passages_are_maximal_segments():
    def split(scores: list[float], start: int, end: int) -> list[tuple[int, int]]:
        """The best segment, then those left and right of it."""
        sums = [(round(-sum(scores[a:b]), 6), b - a, a, b) for a in range(start, end) for b in range(a + 1, end + 1)]
        if not sums or min(sums)[0] >= 0:
            return []
        _, _, a, b = min(sums)
        return [*split(scores, start, a), (a, b), *split(scores, b, end)]

    rng = random.Random(5)
    model = toxicity.ToxicityModel({b"w%d" % k: rng.uniform(0.01, 0.2) for k in range(9)})
    for _ in range(100):
        words = [b"w%d" % rng.randint(0, 8) if rng.random() < 0.2 else b"x" for _ in range(40)]
        assert [p[:2] for p in model.passages(words)] == split([model.scores.get(w, -toxicity.DRIFT) for w in words], 0, 40)


def test_neighbours_against_all_pairs(spark):
    data = np.random.default_rng(1).standard_normal((1500, 16))
    rows = [(i, v.tolist()) for i, v in enumerate(data)] + [(5000, None), (5020, [0.0] * 16), (5040, [float("nan")] * 16), (3, data[3].tolist())]
    found = neighbours.nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), "vec_id % 20 = 0").toPandas()
    scores = data @ data.T
    np.fill_diagonal(scores, -np.inf)
    hits = [len(set(np.argsort(-scores[q])[:20]) & set(g.vec_id)) for q, g in found.groupby("query_id")]
    assert len(hits) == 75 and np.mean(hits) / 20 >= 0.9
    assert np.allclose(found.score, scores[found.query_id, found.vec_id])


def test_main_text_of_odd_pages(spark):
    # Made-up pages.
    page = '<nav><ul><li><a href="/">Home</a></ul></nav><article><h1>Head &amp; tail</h1><p>One\n two<br><p>Three</article><div class="comments"><p>Nice!</div><script>x("</p>")'
    rows = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "u", "")], "page_id long, url string, html string")
    assert [r.text for r in main_text.extract_main_text(rows, main_text.fit_main_text()).orderBy("page_id").collect()] == ["Head & tail\nOne two\nThree", "", ""]


def test_blocks_named_by_class_alone_are_told_apart():
    rng = random.Random(99)  # other pages than those learnt from
    pages = [main_text.parse_page(main_text.made_up_page(rng, by_class=True)) for _ in range(600)]
    found = [text.split("\n") for text in main_text.fit_main_text().texts(pages)]
    right = [[t for _, t in page.blocks if t[0] == "m"] == [t for t in text if t] for page, text in zip(pages, found, strict=True)]
    assert np.mean(right) > 0.9


@pytest.mark.parametrize("before", [
    "<html><head><title>Name</title><meta charset=utf-8><body>", "<head><title>Name</title><style>p {}</style>", "<head><title>Name</title></head>",
    '<svg viewBox="0 > 1"/>', "<svg><path d='M0'/><text>Name</text></svg>", "<svg><path d='M0'/>", "<svg-icon></svg-icon>",
])
def test_text_after_open_heads_and_drawings_is_read(before):
    page = main_text.parse_page(before + "<p>One</p><svg/><p>Two <svg class=x /> three</p>")
    assert [text for _, text in page.blocks] == ["One", "Two three"]


def test_replies_follow_what_they_quote(spark):
    # Made-up messages.
    rows = [(1, 0, "Shall we\nmeet at noon?"), (1, 1, "Other matter."), (1, 2, "On Monday Ann wrote:\n> Shall we meet\n> at noon?\nYes."), (1, 3, ">> meet at noon?\n> Yes.\nGood."), (1, 4, None), (None, 0, "> Yes."), (1, None, "x")]
    messages = spark.createDataFrame([(c, t, "user", x) for c, t, x in rows], "conv_id long, turn long, role string, text string")
    found = {(r.conv_id, r.turn): (r.reply_to, r.thread, r.text) for r in quotations.reply_threads(messages).collect()}
    assert found[1, 2] == (0, 0, "Yes.") and found[1, 3] == (2, 0, "Good.") and found[1, 1] == (None, 1, "Other matter.")
    assert found[1, 4] == (None, 4, "") and found[None, 0] == (None, 0, "> Yes.") and len(found) == 7


def test_quotations_from_elsewhere_stay(spark):
    # Made-up messages.
    forwarded = "Look:\n> Prices rise\n>\n> again in May.\nWhat now?"
    code = "On Tue Bob wrote:\n> What now?\n>\nTry\n>>> print(1)\nor wait."
    nested = "On Wed Cy wrote:\n> On Tue Bob wrote:\n>> What now?\n> Try\n>>>> print(1)\n> or wait.\nThanks"
    unknown = "On Thu Di wrote:\n> Never said here.\nRight."
    rows = [(0, forwarded), (1, code), (2, ">> Prices rise\n>>\n>> again in May.\n> What now?\nSell."), (3, nested), (4, unknown), (5, "> Prices rise\nAs I read, too."), (6, "> Sell.\nNo.\n>\n>\nNever.")]
    messages = spark.createDataFrame([(1, t, "user", x) for t, x in rows], "conv_id long, turn long, role string, text string")
    found = {r.turn: (r.reply_to, r.text) for r in quotations.reply_threads(messages).collect()}
    assert found == {0: (None, forwarded), 1: (0, "Try\n>>> print(1)\nor wait."), 2: (0, "Sell."), 3: (1, "Thanks"), 4: (None, unknown), 5: (None, rows[5][1]), 6: (2, "No.\n>\n>\nNever.")}


def test_empty_tables(docs):
    none = docs.limit(0)
    assert shingle_join.similar_documents(none).count() == mixing.mix_sources(none).count() == host_rules.judge_documents(none).count() == 0


def test_token_counts_are_kept_between_tasks(monkeypatch):
    import pyarrow as pa

    with open(os.path.join(TOKENIZERS, "byte_bpe_50k.json"), encoding="utf-8") as f:
        model = f.read()
    counted, tables = [], prefix_counts.PrefixCounter.tables
    monkeypatch.setattr(prefix_counts.PrefixCounter, "tables", lambda self, pieces: counted.extend(pieces) or tables(self, pieces))
    prefix_counts._counter_and_memo.cache_clear()
    batch = pa.RecordBatch.from_pydict({"doc_id": [1, 2], "text": ["one two three", "two three four"]})
    first, second = (next(prefix_counts._counted(iter([batch]), model, 2)) for _ in range(2))
    prefix_counts._counter_and_memo.cache_clear()
    assert first == second and len(counted) == len(set(counted)) > 0
