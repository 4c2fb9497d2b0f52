"""Tokens, packing, the language model and language identification."""

import itertools
import math
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lakeshore.llm import harmonic_packing, hidden_markov, language_id, token_counts
from lakeshore.llm import text_blocks as tb
from lakeshore.llm.byte_bpe import load
from tests.llm.conftest import SCHEMA, prose


@pytest.fixture(scope="module")
def tokenizer():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json")


def test_token_counts_match_the_library(docs, texts, tokenizer):
    library = load(tokenizer).library
    got = {r.doc_id: r.tokens for r in token_counts.count_tokens(docs, tokenizer).collect()}
    for i, text in enumerate(texts):
        assert (got[i].n_bytes, got[i].n_tokens) == (len((text or "").encode()), len(library.encode(text or "", add_special_tokens=False).ids))


def test_packed_pieces_give_back_every_document(docs, texts, tokenizer, odd_docs, empty_docs):
    library = load(tokenizer).library
    rows = sorted(harmonic_packing.pack_documents(docs, tokenizer).collect(), key=lambda r: (r.doc_id, r.start))
    for i, text in enumerate(texts):
        ids = np.concatenate([np.frombuffer(r.ids, "<u4") for r in rows if r.doc_id == i])
        assert ids.tolist() == library.encode(text or "", add_special_tokens=False).ids + [1]
    sequences = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= 2048
    padded = sum(n if n & (n - 1) == 0 else 2048 for n in sequences.values())
    assert sum(sequences.values()) >= 0.97 * padded
    assert sum(r.start == 0 for r in harmonic_packing.pack_documents(odd_docs, tokenizer).collect()) == 5
    assert harmonic_packing.pack_documents(empty_docs, tokenizer).count() == 0


def test_cuts_cover_a_document_and_fill_their_class():
    for n in range(1, 5000):
        cuts = harmonic_packing.cut_lengths(n)
        assert sum(length for _, length in cuts) == n
        assert all(k * length <= 2048 and 100 * k * length >= 95 * 2048 for k, length in cuts)


def test_forward_pass_is_the_sum_over_all_paths():
    rng = np.random.default_rng(0)
    start, move, emit = (x / x.sum(-1, keepdims=True) for x in (rng.random(3), rng.random((3, 3)), rng.random((3, hidden_markov.CLASSES + 1))))
    seen = [5, 9, 5, hidden_markov.END]
    total = sum(start[p[0]] * np.prod([move[a, b] for a, b in zip(p, p[1:])]) * np.prod([emit[s, o] for s, o in zip(p, seen)])
                for p in itertools.product(range(3), repeat=4))
    model = hidden_markov.Model(start, move, emit)
    got = hidden_markov.forward_log10(model, np.array(seen + [hidden_markov.END]), np.array([0, 4, 5]))
    assert got == pytest.approx([math.log10(total), math.log10(start @ emit[:, hidden_markov.END])])


def test_only_texts_with_special_strings_go_to_the_library(monkeypatch, tokenizer):
    bpe = load(tokenizer)
    texts = ["Made-up words.", f"one {bpe.special[0].decode()} two", "", "It's 12 more"]
    library, asked = bpe.library, []

    class Watched:
        pre_tokenizer = library.pre_tokenizer

        def encode_batch_fast(self, batch, **options):
            asked.extend(batch)
            return library.encode_batch_fast(batch, **options)

    monkeypatch.setattr(bpe, "library", Watched())
    block = next(tb.blocks(pa.array([x.encode() for x in texts], pa.binary())))
    got = token_counts.count_block(tokenizer, block)
    assert got.tolist() == [len(library.encode(x, add_special_tokens=False).ids) for x in texts]
    assert asked == [texts[1]]


def test_training_counts_whole_texts():
    rng = np.random.default_rng(4)
    start, move, emit = (x / x.sum(-1, keepdims=True) for x in (rng.random(3), rng.random((3, 3)), rng.random((3, hidden_markov.CLASSES + 1))))
    model = hidden_markov.Model(start, move, emit)
    seen = [5, 9, 5, hidden_markov.END]
    want = [np.zeros(3), np.zeros((3, 3)), np.zeros((3, hidden_markov.CLASSES + 1))]
    paths = {p: start[p[0]] * math.prod(move[a, b] for a, b in zip(p, p[1:])) * math.prod(emit[a, x] for a, x in zip(p, seen))
             for p in itertools.product(range(3), repeat=4)}
    for path, weight in paths.items():
        share = weight / sum(paths.values())
        want[0][path[0]] += share
        for a, b in zip(path, path[1:]):
            want[1][a, b] += share
        for a, x in zip(path, seen):
            want[2][a, x] += share
    got = hidden_markov.expected_counts(model, np.array(seen), np.array([0, 4]))
    assert all(np.allclose(a, b) for a, b in zip(got, want))

    texts = [("some words " * 700).encode(), b"", b"one", ("other " * 300).encode()]

    def counts(groups):
        batches = [pa.RecordBatch.from_arrays([pa.array(g, pa.binary())], names=["text"]) for g in groups]
        return sum(np.stack([np.frombuffer(v.as_py()) for v in out.column("vector")]) for b in batches for out in hidden_markov._expect(model)([b]))
    together = counts([texts])
    assert together[:, 0].sum() == pytest.approx(4)
    assert together[:, 1:4].sum() == pytest.approx(1400 + 1 + 300)
    assert np.allclose(together, counts([[x] for x in texts]))


def test_language_model_counts_and_improves_on_word_frequencies(spark, empty_docs):
    rng = random.Random(3)
    kinds = (("ba", "ko", "ri", "tu"), ("me", "lo", "sa", "ni"))
    rows = [(i, prose(rng, 60, kinds[i % 2]), None, None, 0) for i in range(160)] + [(200, None, None, None, 0), (201, "", None, None, 0)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = {r.doc_id: r for r in hidden_markov.score_texts(docs, F.col("doc_id") % 5 != 0).collect()}
    counts = Counter(w for i, t, *_ in rows if i % 5 for w in [*(t or "").split(), None])
    n, v = sum(counts.values()), len(counts)
    for i, t, *_ in rows:
        words = [*(t or "").split(), None]
        assert got[i].base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in words))
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(words), sum(w in counts for w in words), n)
    held = [r for r in got.values() if r.held_out and r.n_tokens > 1]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)
    assert hidden_markov.score_texts(empty_docs, F.lit(True)).count() == 0


def test_languages_are_told_apart_on_held_out_texts(spark, empty_docs):
    rng = random.Random(5)
    kinds = {"aa": ("ba", "ko", "ri", "tu"), "bb": ("me", "lo", "sa", "ni"), "cc": ("é", "zu", "wo", "xi")}
    rows = [(i, prose(rng, 25, kinds[k]), k) for i, k in enumerate(list(kinds) * 40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.fit(docs.filter("doc_id < 60"))
    odd = spark.createDataFrame([(1000, None, "aa"), (1001, "12 34 !", None), (None, "", "bb")], docs.schema)
    got = language_id.identify(docs.filter("doc_id >= 60").unionByName(odd), model).select("doc_id", "lang", "language.*").collect()
    assert all(0 <= r.score <= 1 for r in got)
    assert all(r.lang_pred == (r.lang if r.doc_id is not None and r.doc_id < 1000 else "und") for r in got)
    assert language_id.fit(empty_docs) is None and language_id.identify(odd, None).filter("language.lang_pred <> 'und'").count() == 0
