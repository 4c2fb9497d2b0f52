"""Toxicity scores on held-out texts. The texts and their insults are made up for these tests."""

import random

import numpy as np
import pyarrow as pa
import pytest

from lakeshore.llm import text_blocks as tb
from lakeshore.llm import toxicity as tox
from tests.llm.conftest import prose

INSULTS = ["grobnik", "vlexhead", "snurfer", "dwazzle"]


def altered(word, rng):
    """The word with a character put in, doubled, or with marks or blanks between its letters."""
    i = rng.randrange(1, len(word))
    return rng.choice([word[:i] + "x" + word[i:], word[:i] + word[i - 1] + word[i:], ".".join(word), " ".join(word), word[:i] + "*" + word[i:], word + "s"])


@pytest.fixture(scope="module")
def model_and_docs(spark):
    rng = random.Random(4)
    rows, labels = [], []
    for i in range(700):
        sentences = [prose(rng, rng.randint(3, 12)) + "." for _ in range(rng.randint(1, 6))]
        toxic = int(i % 5 == 0)
        if toxic:
            k = rng.randrange(len(sentences))
            word = rng.choice(INSULTS)
            sentences[k] = prose(rng, 3) + " " + (word if i < 400 else altered(word, rng)) + " " + sentences[k]
        rows.append((i, " ".join(sentences), "x"))
        labels.append((i, toxic, None))
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string").repartition(4)
    marks = spark.createDataFrame(labels + labels[:9] + [(999, 1, None), (1, None, None)], "doc_id long, toxic int, text string")
    return tox.fit(docs.filter("doc_id < 400"), marks), docs


def test_altered_insults_are_found_and_clean_texts_left_alone(model_and_docs):
    model, docs = model_and_docs
    unseen = docs.filter("doc_id >= 400").select("doc_id", tox.toxicity(model).alias("p")).collect()
    toxic = [r.p for r in unseen if r.doc_id % 5 == 0]
    clean = [r.p for r in unseen if r.doc_id % 5]
    assert np.mean([p >= 0.5 for p in toxic]) > 0.8
    assert np.mean([p >= 0.5 for p in clean]) < 0.02
    assert np.mean([[a > b for b in clean] for a in toxic]) > 0.97


def test_scores_do_not_depend_on_neighbours_and_odd_texts_get_one(spark, model_and_docs):
    model, _ = model_and_docs
    texts = [None, "", " \n ", "123 !!!", "snurfer", "a b c", "word " * 200_000 + "grobnik", "漢字 😀", "\x00", "x" * 100_000]
    together = spark.createDataFrame(list(enumerate(texts)), "i int, text string").select("i", tox.toxicity(model).alias("p")).collect()
    for r in together:
        alone = model.probability(model.margins(next(tb.blocks(pa.array([(texts[r.i] or "").encode()], type=pa.binary())))))
        assert 0 <= r.p <= 1 and r.p == pytest.approx(alone[0])
    scores = {r.i: r.p for r in together}
    assert scores[4] > 0.5 and scores[6] > 0.5 and scores[0] == scores[1] == scores[3] < 0.5


def test_folded_words_join_letters_that_stand_alone():
    text = "He is a b.l.o.b! B l o b\nno x"
    words = tox.fold_words(next(tb.blocks(pa.array([text.encode()], type=pa.binary()))))
    spelled = ["".join(chr(96 + c) for c in words.codes[a + 2:b]) for a, b in zip(words.pieces.starts, words.pieces.ends)]
    assert spelled == ["he", "is", "a", "blob", "blob", "no", "x"]
    assert words.sentence.tolist() == [0, 0, 0, 0, 1, 2, 2]


def test_likeness_counts_gapped_subsequences():
    def plain(word, mark):
        def weights(w):
            w, out = "^^" + w, {}
            for a in range(len(w)):
                for c in range(a + 2, min(a + 5, len(w))):
                    for b in range(a + 1, c):
                        key = w[a] + w[b] + w[c]
                        out[key] = out.get(key, 0) + 0.6 ** (c - a - 2)
            return out
        x, y = weights(word), weights(mark)
        return tox.sharpen(min(1, sum(v * x.get(k, 0) for k, v in y.items()) / sum(v * v for v in y.values())))

    pairs = ["idler", "riddle", "ladder", "saddler", "add", "banana"]
    folded = [bytes([63, 63, *(ord(c) - 96 for c in w)]) for w in pairs]
    alike, which = tox.likeness(tox._as_words(folded), tox.make_landmarks(folded))
    for i, a in enumerate(pairs):
        for j, b in enumerate(pairs):
            assert alike[which[i], j] == pytest.approx(plain(a, b))


def test_without_both_labels_there_is_no_model(spark, empty_docs):
    labels = spark.createDataFrame([(1, 0)], "doc_id long, toxic int")
    assert tox.fit(empty_docs, labels) is None
    docs = spark.createDataFrame([(1, "calm words")], "doc_id long, text string")
    assert tox.fit(docs, labels) is None
    assert [r.p for r in docs.select(tox.toxicity(None).alias("p")).collect()] == [0.0]
