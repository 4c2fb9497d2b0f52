"""Leaks against every alignment of every pair of texts. All texts are made up for these tests."""

import random
import re

import numpy as np

from lakeshore.llm import decontamination as dc

WORD = re.compile(r"[　-鿿]|[^\W_　-鿿]+")


def agreeing(doc, item):
    """Most agreeing words in any stretch of any alignment in which three quarters agree."""
    best = 0
    for shift in range(-len(item) + 1, len(doc)):
        same = [doc[i + shift] == w for i, w in enumerate(item) if 0 <= i + shift < len(doc)]
        for a in range(len(same)):
            for b in range(a + 1, len(same) + 1):
                n = sum(same[a:b])
                if 100 * n >= 75 * (b - a):
                    best = max(best, n)
    return best


def test_the_best_stretch_is_found():
    rng = random.Random(8)
    for _ in range(300):
        same = np.array([rng.random() < 0.7 for _ in range(rng.randint(1, 25))])
        a, b = dc.best_stretch(same, 75)
        most = max((sum(same[i:j]) for i in range(len(same)) for j in range(i, len(same) + 1) if 100 * sum(same[i:j]) >= 75 * (j - i)), default=0)
        assert same[a:b].sum() == most and 100 * same[a:b].sum() >= 75 * (b - a)


def test_leaks_match_every_alignment(spark):
    rng = random.Random(9)
    words = [f"w{i}" for i in range(400)]
    tests = [" ".join(rng.choices(words, k=rng.randint(13, 24))) for _ in range(25)]
    docs = []
    for i in range(120):
        test = rng.choice(tests).split()
        # A run of eight words stays, so that every leak has a seed; others change at random.
        keep = rng.randrange(len(test) - 7)
        part = [w if keep <= j < keep + 8 or rng.random() < 0.6 else rng.choice(words) for j, w in enumerate(test)]
        docs.append(" ".join(rng.choices(words, k=rng.randint(0, 20)) + part + rng.choices(words, k=rng.randint(0, 20))))
    frame = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string").repartition(4)
    benchmark = spark.createDataFrame(list(enumerate(tests)), "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.n_agree for r in dc.find_leaks(frame, benchmark).collect()}
    want = {}
    for d, doc in enumerate(docs):
        for i, test in enumerate(tests):
            n = agreeing(doc.split(), test.split())
            if n >= min(13, -(-80 * len(test.split()) // 100)):
                want[d, i] = n
    assert 20 < len(want) < 110 and got == want


def test_thirteen_of_seventeen_words_and_texts_without_blanks(spark):
    test = [f"q{i}" for i in range(17)]
    doc = [w if i < 8 or i % 2 == 0 or i == 15 else "other" for i, w in enumerate(test)]
    chinese = "春眠不觉晓处处闻啼鸟夜来风雨声花落知多少床前明月光疑是地上霜举头望明月"
    docs = spark.createDataFrame([(1, " ".join(doc)), (2, "这是一篇文章。" + chinese + "，结束"), (3, "春天 is near"), (4, None)], "doc_id long, text string")
    benchmark = spark.createDataFrame([("a", " ".join(test)), ("b", chinese), ("c", "")], "item_id string, text string")
    got = {(r.doc_id, r.item_id): r.n_agree for r in dc.find_leaks(docs, benchmark).collect()}
    assert got == {(1, "a"): sum(a == b for a, b in zip(doc, test)), (2, "b"): len(chinese)}
    assert got[1, "a"] >= 13


def test_words_of_mixed_scripts():
    import pyarrow as pa

    from lakeshore.llm import text_blocks as tb
    texts = ["ab漢字cd 漢 x,漢y", "漢", "plain words", "", "é漢é"]
    block = next(tb.blocks(pa.array([t.encode() for t in texts], type=pa.binary())))
    assert np.diff(dc._words(block)[1]).tolist() == [len(WORD.findall(t)) for t in texts]
