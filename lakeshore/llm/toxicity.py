"""Toxic texts told by a string kernel that forgives inserted and left-out characters.

Two words are alike as far as they share subsequences of three letters that lie
within five, each gap lowering its weight. That likeness, sharpened and summed over
the words of a sentence, is the kernel between a sentence and a landmark word. A few
hundred landmarks, the beginnings and words that mark toxic texts best, stand for
the whole kernel (the Nystrom method), and a support vector machine is trained on
sentences. A text is as toxic as its most toxic sentence.

Labels belong to texts, not sentences. All sentences of a clean text are clean; of
a toxic text, the sentence that looks most toxic is taken to be so, and chosen
anew after each round of training.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm import text_blocks as tb
from lakeshore.llm.exchange import stored
from lakeshore.session import table_path

# Six bits for each byte of a word: a-z, bytes of other letters, and a mark that leads every word twice.
MARK = 63
CODES = np.zeros(256, dtype=np.uint8)
CODES[97:123] = CODES[65:91] = np.arange(1, 27)
CODES[128:] = 27 + np.arange(128) % 36
SENTENCE_ENDS = np.isin(np.arange(256), list(b".!?"))

# Where the second and third letter of a subsequence may lie after the first.
REACHES = [(i, j) for j in range(2, 5) for i in range(1, j)]
GAP_WEIGHT = 0.6
WIDTH = 0.2
# Less likeness than this counts as none, so most words need no closer look.
FAINT = 0.25
# Word beginnings less telling than this are left out; chance alone hardly reaches it.
TELLING = 7
# Costs of an error that training tries; the one that ranks unseen texts best is kept.
COSTS = (100.0, 1000.0, 10_000.0)
BLOCK = 1 << 20


@dataclass(frozen=True)
class Sample:
    """How many different texts of each label train the model, how many landmarks it has, and sentences of a text it sees."""

    toxic: int = 1500
    clean: int = 3000
    landmarks: int = 160
    sentences: int = 6


@dataclass(frozen=True)
class Words:
    """The words of a block as letter codes end to end, each led by two marks, with the sentence and text of each word."""

    codes: np.ndarray
    pieces: tb.Pieces
    sentence: np.ndarray
    text_of_sentence: np.ndarray


def fold_words(block: tb.Block) -> Words:
    """Letters of every word, without what stands between them; letters that stand alone in a row make one word."""
    tokens = tb.split_words(block)
    codes = CODES[block.data]
    letters = np.flatnonzero(codes)
    size = np.searchsorted(letters, tokens.ends) - np.searchsorted(letters, tokens.starts)
    full = np.flatnonzero(size)
    size, owner, starts, ends = size[full], tokens.owners()[full], tokens.starts[full], tokens.ends[full]
    if not len(full):
        none = np.zeros(0, dtype=np.int64)
        return Words(np.zeros(0, dtype=np.uint8), tb.Pieces(none, none, np.zeros(1, dtype=np.int64)), none, none)
    alone = (size[1:] == 1) & (size[:-1] == 1) & (owner[1:] == owner[:-1])
    heads = np.flatnonzero(np.r_[True, ~alone])
    lines = np.cumsum(block.data == 10)
    over = SENTENCE_ENDS[block.data[ends[:-1] - 1]] & (size[:-1] > 1) | (lines[starts[1:]] > lines[starts[:-1]])
    sentence = np.cumsum(np.r_[0, over | (owner[1:] != owner[:-1])])[heads]
    _, sentence = np.unique(sentence, return_inverse=True)
    length = np.add.reduceat(size, heads)
    begins = np.r_[0, np.cumsum(length + 2)[:-1]]
    out = np.full(int(length.sum()) + 2 * len(heads), MARK, dtype=np.uint8)
    out[np.arange(len(letters)) + 2 * (np.repeat(np.arange(len(heads)), length) + 1)] = codes[letters]
    first = np.flatnonzero(np.r_[True, sentence[1:] != sentence[:-1]])
    return Words(out, tb.Pieces(begins, begins + length + 2, np.array([0, len(heads)])), sentence, owner[heads][first])


def subsequences(codes: np.ndarray, word: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """For each reach: the places where a subsequence begins, its 18-bit code, and its weight."""
    wide = codes.astype(np.int32)
    for i, j in REACHES:
        if len(codes) > j:
            at = np.flatnonzero(word[:-j] == word[j:])
            yield at, wide[at] << 12 | wide[at + i] << 6 | wide[at + j], GAP_WEIGHT ** (j - 2)


def sharpen(alike: np.ndarray) -> np.ndarray:
    """A Gaussian of the distance from full likeness, so that many slight likenesses don't add up to an insult."""
    floor = np.exp(-0.5 * ((1 - FAINT) / WIDTH) ** 2)
    return np.maximum(np.exp(-0.5 * ((1 - np.minimum(alike, 1)) / WIDTH) ** 2) - floor, 0) / (1 - floor)


@dataclass(frozen=True)
class Landmarks:
    """Words to compare with, as lists of (landmark, weight) for each subsequence that one of them has."""

    number: int
    slots: np.ndarray  # subsequence code to its place in ``begins``, or -1
    begins: np.ndarray
    landmark: np.ndarray
    weight: np.ndarray
    most: np.ndarray  # largest weight of each subsequence


def make_landmarks(words: list[bytes]) -> Landmarks:
    """Landmarks from folded words (with their marks); likeness to itself is 1 for each."""
    lists: dict[int, dict[int, float]] = defaultdict(dict)
    for k, word in enumerate(words):
        codes = np.frombuffer(word, dtype=np.uint8)
        own: dict[int, float] = defaultdict(float)
        for _, found, weight in subsequences(codes, np.zeros(len(codes), dtype=np.int64)):
            for c in found.tolist():
                own[c] += weight
        norm = sum(w * w for w in own.values())
        for c, w in own.items():
            lists[c][k] = w / norm
    slots = np.full(1 << 18, -1, dtype=np.int32)
    slots[list(lists)] = np.arange(len(lists))
    return Landmarks(len(words), slots, np.r_[0, np.cumsum([len(v) for v in lists.values()])].astype(np.int64),
                     np.array([k for v in lists.values() for k in v], dtype=np.int64),
                     np.array([w for v in lists.values() for w in v.values()]),
                     np.array([max(v.values()) for v in lists.values()]))


def likeness(words: Words, marks: Landmarks) -> tuple[np.ndarray, np.ndarray]:
    """Sharpened likeness to each landmark of the words that have any, and the row of each word; the last row is all 0."""
    if not len(words.sentence):
        return np.zeros((1, marks.number)), words.sentence
    _, first, which = np.unique(tb.hash_pieces(words.codes, words.pieces), return_index=True, return_inverse=True)
    size = words.pieces.ends - words.pieces.starts
    row = np.full(len(size), -1, dtype=np.int64)
    row[first] = np.arange(len(first))
    # Only the first copy of a word is compared.
    row = np.repeat(row, size)
    chosen = np.flatnonzero(row >= 0)
    codes, row = words.codes[chosen], row[chosen]
    shared = []
    bound = np.zeros(len(first))
    for at, found, weight in subsequences(codes, row):
        slot = marks.slots[found]
        hit = np.flatnonzero(slot >= 0)
        shared.append((slot[hit], row[at[hit]], weight))
        bound += np.bincount(shared[-1][1], weights=weight * marks.most[shared[-1][0]], minlength=len(first))
    near = np.flatnonzero(bound > FAINT)
    place = np.full(len(first), len(near), dtype=np.int64)
    place[near] = np.arange(len(near))
    cells, shares = [np.zeros(0, dtype=np.int64)], [np.zeros(0)]
    for slot, owner, weight in shared:
        owner = place[owner]
        slot, owner = slot[owner < len(near)], owner[owner < len(near)]
        n = marks.begins[slot + 1] - marks.begins[slot]
        entry = np.repeat(marks.begins[slot] - np.r_[0, np.cumsum(n)[:-1]], n) + np.arange(int(n.sum()))
        cells.append(np.repeat(owner * marks.number, n) + marks.landmark[entry])
        shares.append(weight * marks.weight[entry])
    out = np.bincount(np.concatenate(cells), weights=np.concatenate(shares), minlength=(len(near) + 1) * marks.number)
    some = np.flatnonzero(out > FAINT)
    sharp = np.zeros(len(out))
    sharp[some] = sharpen(out[some])
    return sharp.reshape(-1, marks.number), place[which]


@dataclass(frozen=True)
class Model:
    """Weights of the landmarks and a constant; slope and offset turn a margin into a probability."""

    marks: Landmarks
    weights: np.ndarray
    constant: float
    slope: float
    offset: float

    def margins(self, block: tb.Block) -> np.ndarray:
        """The margin of each text: that of its most toxic sentence."""
        out = np.full(len(block), self.constant)
        words = fold_words(block)
        if len(words.sentence):
            alike, which = likeness(words, self.marks)
            some = np.flatnonzero(alike)
            by_word = np.bincount(some // len(self.weights), weights=alike.ravel()[some] * self.weights[some % len(self.weights)],
                                  minlength=len(alike))
            by_sentence = np.bincount(words.sentence, weights=by_word[which])
            np.maximum.at(out, words.text_of_sentence, by_sentence + self.constant)
        return out

    def probability(self, margins: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * margins + self.offset, -50, 50)))


def _sampled(docs: DataFrame, labels: DataFrame, sample: Sample) -> DataFrame:
    """``text`` and ``toxic`` of at most so many different texts of each label, those with the smallest hash.

    Only ids and hashes take part in the join with the labels, and the sample's
    hashes, a bounded number, go to every task to find the texts.
    """
    hashed = docs.filter("text is not null").select("doc_id", F.xxhash64("text").alias("_text_hash"))
    known = hashed.join(labels.filter("toxic is not null").select("doc_id", "toxic"), "doc_id").select("_text_hash", "toxic").distinct()
    chosen = (known.filter("toxic = 1").orderBy("_text_hash").limit(sample.toxic)
              .unionByName(known.filter("toxic = 0").orderBy("_text_hash").limit(sample.clean)))
    texts = docs.filter("text is not null").select("text", F.xxhash64("text").alias("_text_hash"))
    return (texts.join(F.broadcast(chosen), "_text_hash").groupBy("_text_hash", "toxic").agg(F.first("text").alias("text"))
            .select(tb.as_bytes("text").alias("text"), F.col("toxic").cast("int").alias("toxic")))


def _beginnings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words and their first five and seven letters, with the number of toxic and clean texts that have them."""
    seen: dict[bytes, list[int]] = defaultdict(lambda: [0, 0])
    for batch in batches:
        toxic = batch.column("toxic").to_pylist()
        for block in tb.blocks(batch.column("text")):
            words = fold_words(block)
            owner = words.text_of_sentence[words.sentence]
            data = words.codes.tobytes()
            found: dict[int, set[bytes]] = defaultdict(set)
            for t, a, b in zip(owner.tolist(), words.pieces.starts.tolist(), words.pieces.ends.tolist()):
                if b - a > 5:
                    found[t].update((data[a:min(b, a + 7)], data[a:min(b, a + 9)], data[a:min(b, a + 18)]))
            for t, parts in found.items():
                for part in parts:
                    seen[part][toxic[block.first + t]] += 1
    yield pa.RecordBatch.from_arrays([pa.array(list(seen), type=pa.binary()), *(
        pa.array([n[k] for n in seen.values()], type=pa.int64()) for k in (0, 1))], names=["part", "clean", "toxic"])


def _as_words(words: list[bytes]) -> Words:
    """Folded words as if each were a text of its own."""
    edges, own = np.cumsum([0, *map(len, words)]), np.arange(len(words))
    return Words(np.frombuffer(b"".join(words), dtype=np.uint8), tb.Pieces(edges[:-1], edges[1:], edges[:0]), own, own)


def choose_landmarks(texts: DataFrame, sample: Sample) -> list[bytes]:
    """The word beginnings that tell toxic texts best, none of them much like another."""
    n = {r["toxic"]: r["count"] for r in texts.groupBy("toxic").count().collect()}
    parts = texts.mapInArrow(_beginnings, "part binary, clean long, toxic long").groupBy("part").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    odds = F.log((F.col("toxic") + 0.5) / (F.col("clean") + 0.5)) - float(np.log((n.get(1, 0) + 1) / (n.get(0, 0) + 1)))
    best = (parts.filter("toxic > 1").withColumn("weight", odds * F.sqrt("toxic")).filter(F.col("weight") > TELLING)
            .orderBy(F.desc("weight"), "part").limit(8 * sample.landmarks).collect())
    words = [bytes(r["part"]) for r in best]
    if not words:
        return []
    alike, which = likeness(_as_words(words), make_landmarks(words))
    chosen: list[int] = []
    for i in range(len(words)):
        if len(chosen) < sample.landmarks and not (alike[which[i], chosen] > 0.8).any():
            chosen.append(i)
    return [words[i] for i in chosen]


def _sentence_rows(texts: DataFrame, marks: Landmarks, sentences: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Kernel rows of the ``sentences`` most conspicuous sentences of each text, with the text's number and label."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column("toxic").to_pylist()
            for block in tb.blocks(batch.column("text"), BLOCK // 4):
                words = fold_words(block)
                alike, which = likeness(words, marks)
                strength = np.bincount(words.sentence, weights=alike.sum(axis=1)[which]) if len(which) else np.zeros(0)
                first = np.searchsorted(words.sentence, np.arange(len(strength) + 1))
                bounds = np.searchsorted(words.text_of_sentence, np.arange(len(block) + 1))
                out = []
                for t in range(len(block)):
                    mine = np.arange(bounds[t], bounds[t + 1])
                    top = mine[np.argsort(-strength[mine], kind="stable")[:sentences]]
                    kernel = [alike[which[first[s]:first[s + 1]]].sum(axis=0) for s in top] or [np.zeros(marks.number)]
                    out.append(np.asarray(kernel, dtype=np.float32).tobytes())
                yield pa.RecordBatch.from_arrays([pa.array(out, type=pa.binary()), pa.array(toxic[block.first:block.first + len(block)], type=pa.int32())],
                                                 names=["kernel", "toxic"])

    table = sorted(texts.mapInArrow(rows, "kernel binary, toxic int").collect(), key=lambda r: (bytes(r["kernel"]), r["toxic"]))
    kernels = [np.frombuffer(bytes(r["kernel"]), dtype=np.float32).reshape(-1, marks.number) for r in table]
    text = np.repeat(np.arange(len(table)), [len(k) for k in kernels])
    return np.concatenate(kernels).astype(np.float64), text, np.array([r["toxic"] for r in table])


def _svm(rows: np.ndarray, truth: np.ndarray, cost: float) -> np.ndarray:
    """Weights of a linear support vector machine (squared hinge loss, classes weighed alike), the constant last."""
    x = np.c_[rows, np.ones(len(rows))]
    share = cost / np.where(truth > 0, max((truth > 0).sum(), 1), max((truth <= 0).sum(), 1))
    ridge = np.eye(x.shape[1])
    ridge[-1, -1] = 1e-6
    w = np.zeros(x.shape[1])
    for _ in range(30):
        inside = truth * (x @ w) < 1
        a = x[inside] * share[inside, None]
        new = np.linalg.solve(a.T @ x[inside] + ridge, a.T @ truth[inside])
        done = np.abs(new - w).max() < 1e-9
        w = new
        if done:
            break
    return w


def _fit_sentences(rows: np.ndarray, text: np.ndarray, toxic: np.ndarray, cost: float) -> np.ndarray:
    """Train on clean sentences and on one sentence of each toxic text, chosen anew after each round."""
    strength = rows.sum(axis=1)
    clean = toxic[text] == 0
    w = np.zeros(rows.shape[1] + 1)
    for _ in range(4):
        order = np.lexsort((-strength, text))
        witness = order[np.r_[True, text[order][1:] != text[order][:-1]]]
        use = np.r_[np.flatnonzero(clean), witness[~clean[witness]]]
        w = _svm(rows[use], np.where(clean[use], -1.0, 1.0), cost)
        strength = rows @ w[:-1]
    return w


def _calibrate(margins: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve through margins of texts that the model has not seen."""
    x, w = np.c_[margins, np.ones(len(margins))], np.array([1.0, 0.0])
    # Softened labels keep the curve finite where the margins tell all texts apart.
    n1, n0 = (toxic == 1).sum(), (toxic == 0).sum()
    aim = np.where(toxic == 1, (n1 + 1) / (n1 + 2), 1 / (n0 + 2))
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -50, 50)))
        w = w - np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (p - aim) + 1e-3 * (w - [1, 0]))
    if w[0] > 1e-3:
        return float(w[0]), float(w[1])
    return 1e-3, float(np.log((n1 + 1) / (n0 + 1)))  # the margins tell nothing: every text gets about the share of toxic ones


def _unseen_margins(features: np.ndarray, text: np.ndarray, toxic: np.ndarray, cost: float) -> np.ndarray:
    """Margin of each text from a model trained on the other half of the texts."""
    half = np.arange(len(toxic)) % 2
    margins = np.full(len(toxic), -np.inf)
    for part in (0, 1):
        seen = half[text] != part
        w = _fit_sentences(features[seen], text[seen], toxic, cost)
        np.maximum.at(margins, text[~seen], features[~seen] @ w[:-1] + w[-1])
    return margins


def _ranking(margins: np.ndarray, toxic: np.ndarray) -> float:
    """How often a toxic text has a higher margin than a clean one."""
    clean = np.sort(margins[toxic == 0])
    return float(np.searchsorted(clean, margins[toxic == 1]).mean() / max(len(clean), 1))


def fit(docs: DataFrame, labels: DataFrame, sample: Sample = Sample()) -> Model | None:
    """Train on the texts of ``docs`` (doc_id, text) that ``labels`` (doc_id, toxic) marks; None without both labels."""
    texts = stored(_sampled(docs, labels, sample), "toxicity_sample")
    words = choose_landmarks(texts, sample)
    if not words:
        return None
    marks = make_landmarks(words)
    rows, text, toxic = _sentence_rows(texts, marks, sample.sentences)
    if toxic.min() == toxic.max():
        return None
    # The landmarks' own kernel matrix whitens the likenesses to them.
    alike, which = likeness(_as_words(words), marks)
    values, vectors = np.linalg.eigh((alike[which] + alike[which].T) / 2)
    whiten = vectors / np.sqrt(np.maximum(values, 0.05))
    features = rows @ whiten
    unseen = {cost: _unseen_margins(features, text, toxic, cost) for cost in COSTS}
    cost = max(COSTS, key=lambda c: _ranking(unseen[c], toxic))
    slope, offset = _calibrate(unseen[cost], toxic)
    w = _fit_sentences(features, text, toxic, cost)
    return Model(marks, whiten @ w[:-1], float(w[-1]), slope, offset)


def toxicity(model: Model | None, text: str | Column = "text") -> Column:
    """The probability, 0 to 1, that a text is toxic. A null text counts as empty; without a model all texts score 0."""
    if model is None:
        return F.lit(0.0)

    def score(texts: pa.Array) -> pa.Array:
        parts = [model.probability(model.margins(block)) for block in tb.blocks(texts, BLOCK)]
        return pa.array(np.concatenate(parts) if parts else np.zeros(0))

    return F.arrow_udf(score, "double").asNondeterministic()(tb.as_bytes(text))


def run_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document, learned from four fifths of the labelled ones; the rest is held out."""
    docs = spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = fit(docs.filter(~held_out), spark.read.parquet(table_path(folder, "labels")).filter(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
