"""Small corpora made up for these tests: invented words, copies, near copies and odd rows."""

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(rng, words, syllables=("ba", "ko", "ri", "tu", "me", "lo", "sa", "ni", "é", "pu")):
    return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words))


def brute_words(text):
    return (text or "").encode().lower().split()


@pytest.fixture(scope="session")
def texts():
    rng = random.Random(11)
    out = []
    for i in range(60):
        out.append("\n".join(prose(rng, rng.randint(3, 30)) for _ in range(rng.randint(1, 8))))
    out += out[:8]  # exact copies
    for t in out[10:25]:  # near copies with one changed word
        words = t.split(" ")
        words[rng.randrange(len(words))] = "changed"
        out.append(" ".join(words))
    passage = "\n".join(prose(rng, 12) for _ in range(4))
    out += [prose(rng, 20) + "\n" + passage + "\n" + prose(rng, 20) for _ in range(6)]
    out += [None, "", " \t\n ", "one", "two words", "one", "a\x00b c d e f", "x" * 5000, "ab " * 3000, "Ünïcode 漢字 😀 it's 12 ³"]
    return out


@pytest.fixture(scope="session")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "xx", "s", len(t or "")) for i, t in enumerate(texts)], SCHEMA).repartition(5)


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Null ids, a repeated row, and one id with two texts."""
    long = " ".join(f"word{chr(97 + i // 9)}{chr(97 + i % 9)}" for i in range(80))
    rows = [(None, long, None, None, None), (1, long, "xx", None, 1), (1, long, "xx", None, 1), (1, "another text", None, "s", 2), (None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def empty_docs(spark):
    return spark.createDataFrame([], SCHEMA)
