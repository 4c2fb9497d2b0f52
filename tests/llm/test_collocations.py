"""Phrase mining against plain counting of every phrase. The texts are made up for these tests."""

import random
import re
from collections import Counter, defaultdict

import pytest

from lakeshore.llm.collocations import Search, mine

SCHEMA = "doc_id long, text string, lang string, n long, score string"


def best_phrases(rows, search):
    counts, words_of = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        lang = lang or "und"
        text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            words_of[lang] += len(words)
            for k in (1, 2, 3):
                counts[lang].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        found = []
        for phrase, a in f.items():
            if len(phrase) == 1 or a < search.least:
                continue
            if any(len(p) == 3 and phrase in (p[:2], p[1:]) and b >= search.least and 100 * b >= search.covered_percent * a
                   for p, b in (f.items() if len(phrase) == 2 else ())):
                continue
            score, k = min((10**6 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k) for k in range(1, len(phrase)))
            found.append((-score, -a, " ".join(phrase).encode(), f[phrase[:k]], f[phrase[k:]]))
        for i, (s, a, phrase, left, right) in enumerate(sorted(found)[:search.wanted]):
            out.append((lang, i + 1, phrase.decode(), -a, left, right, words_of[lang], -s))
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    words = ["New", "york", "city", "the", "of", "ice", "cream", "Ünï", "漢字", "a-b", "x", "y", "z"]
    out = []
    for i in range(120):
        text = " ".join(rng.choice(words) + rng.choice(["", "", "", ".", "\n", "\t", ", "]) for _ in range(rng.randint(1, 60)))
        text += rng.choice(["", " New York city", " ice cream.", "; one of a kind\r\none of a kind"])
        out.append((i, text, rng.choice(["en", "en", "en", "de", None]), 1, "other"))
    return out + out[:15] + [(900, None, "en", 1, None), (901, "", "fr", 1, None), (902, "once only", "es", 1, None),
                             (903, "word " * 30_000, "en", 1, None)]


@pytest.mark.parametrize("search", [Search(least=4, wanted=25), Search(least=3, wanted=6, frontier=40, held=50)])
def test_phrases_match_plain_counting(spark, rows, search):
    got = mine(spark.createDataFrame(rows, SCHEMA).repartition(6), search).collect()
    assert sorted(map(tuple, got)) == best_phrases(rows, search)


def test_no_texts_no_phrases(spark):
    assert mine(spark.createDataFrame([], SCHEMA)).collect() == []
    assert mine(spark.createDataFrame([(1, None, None, 1, None)], SCHEMA)).collect() == []
