"""A hidden Markov language model over words.

States emit word classes (by a word's first letters), and a class emits its
words in proportion to their counts, so the state tables stay small while the
vocabulary grows with the corpus. Word counts are summed over all training
texts by dealing words out to tasks; each task answers with its part of every
document's sum. Baum-Welch counts are summed across partitions in every round.
A text's likelihood is exact: one scaled forward pass over all its words.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm import exchange as ex
from lakeshore.llm import text_blocks as tb
from lakeshore.session import table_path

CLASS_BITS = 12
CLASSES = 1 << CLASS_BITS
END = CLASSES  # the class that holds only the end of a text
STATES = 8
ROUNDS = 4
TRAIN_BLOCK_BYTES = 4 << 20
SCORE_BLOCK_BYTES = 8 << 20
_PLACE = np.uint64(64 - CLASS_BITS)


@dataclass(frozen=True)
class Model:
    start: np.ndarray  # states
    move: np.ndarray  # states by states
    emit: np.ndarray  # states by classes and the end


def word_ids(block: tb.Block) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit name for every word, whose first bits are its class, and the first word of each text."""
    low = tb.LOWER[block.data]
    words = tb.split_words(tb.Block(block.first, low, block.bounds))
    lengths = words.ends - words.starts
    padded = np.r_[low, np.zeros(4, np.uint8)]
    head = np.zeros(len(lengths), dtype=np.uint64)
    for i in range(4):
        head = head << np.uint64(8) | np.where(lengths > i, padded[words.starts + i], 0).astype(np.uint64)
    kind = tb.mix(head + np.uint64(1)) >> _PLACE
    return kind << _PLACE | tb.hash_pieces(low, words) >> np.uint64(CLASS_BITS), words.bounds


def _deal_words(targets: int):
    """Each text's distinct words and how often it has them, dealt out by word."""
    def task(batches):
        for batch in batches:
            keys, trains = batch.column("key").to_numpy(), batch.column("train").to_numpy(zero_copy_only=False)
            for block in tb.blocks(batch.column("text"), SCORE_BLOCK_BYTES):
                ids, bounds = word_ids(block)
                owner = np.repeat(np.arange(len(block)), np.diff(bounds))
                order = np.argsort(ids)
                order = order[np.argsort(owner[order].astype(np.uint16 if len(block) < 1 << 16 else np.int64), kind="stable")]
                ids, owner = ids[order], owner[order]
                first = np.flatnonzero(np.r_[True, (ids[1:] != ids[:-1]) | (owner[1:] != owner[:-1])]) if len(ids) else np.zeros(0, int)
                times = np.diff(np.r_[first, len(ids)]).astype(np.uint32)
                at = slice(block.first, block.first + len(block))
                yield from ex.pack(ex.target_of(tb.mix(ids[first]), targets), owner[first],
                                   {"keys": keys[at], "trains": trains[at]}, {"words": ids[first], "times": times})
    return task


def _count_words(targets: int):
    """For one range of words: each text's part of the sum of log counts, and the totals of every class."""
    def task(table: pa.Table) -> pa.Table:
        x = ex.unpack(table, {"keys": np.int64, "trains": np.bool_, "counts": np.int32, "words": np.uint64, "times": np.uint32})
        owner = np.repeat(np.arange(len(x["keys"])), x["counts"])
        words, which = np.unique(x["words"], return_inverse=True)
        count = np.bincount(which, weights=x["times"] * x["trains"][owner], minlength=len(words))
        known, kind = count > 0, (words >> _PLACE).astype(np.int64)
        totals = np.stack([np.bincount(kind, weights=count, minlength=CLASSES), np.bincount(kind[known], minlength=CLASSES)])
        sums = np.bincount(owner, weights=np.log10(count + 1)[which] * x["times"], minlength=len(x["keys"]))
        seen = np.bincount(owner, weights=known[which] * x["times"], minlength=len(x["keys"])).astype(np.int64)
        rows = list(ex.pack(ex.target_of(tb.mix(x["keys"].view(np.uint64)), targets), np.arange(len(sums)),
                            {"keys": x["keys"]}, {"sums": sums, "seen": seen}))
        names = ["target", "keys", "counts", "sums", "seen"]
        rows.append(pa.RecordBatch.from_arrays([pa.array([-1], pa.int32()), *(pa.array([v], pa.binary()) for v in (
            b"", b"", totals.tobytes(), b""))], names=names))
        return pa.Table.from_batches(rows)
    return task


def _sum_by_text(table: pa.Table) -> pa.Table:
    x = ex.unpack(table, {"keys": np.int64, "sums": np.float64, "seen": np.int64})
    keys, which = np.unique(x["keys"], return_inverse=True)
    return pa.table({"key": keys, "log_counts": np.bincount(which, weights=x["sums"], minlength=len(keys)),
                     "seen": np.bincount(which, weights=x["seen"], minlength=len(keys)).astype(np.int64)})


def _add_up(table: pa.Table) -> pa.Table:
    """The sum of equally long vectors of doubles."""
    total = sum(np.frombuffer(v.as_py(), dtype=np.float64) for v in table.column("vector"))
    return pa.table({"part": [table.column("part")[0].as_py()], "vector": pa.array([total.tobytes()], pa.binary())},
                    schema=pa.schema([("part", pa.int32()), ("vector", pa.binary())]))


def expected_counts(model: Model, kinds: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Baum-Welch counts (start, move, emit) of whole sequences of classes, all sequences a step at a time."""
    lengths = np.diff(bounds)
    order = np.argsort(-lengths, kind="stable")
    first, left = bounds[:-1][order], lengths[order]
    k = len(model.start)
    alive = np.searchsorted(-left, -np.arange(int(left[0]) if len(left) else 0), side="left")
    # Rows are kept step by step: those of step t begin at place[t], longest sequence first.
    place = np.r_[0, np.cumsum(alive)]
    row = np.arange(place[-1]) - np.repeat(place[:-1], alive)
    flat = kinds[first[row] + np.repeat(np.arange(len(alive)), alive)]
    emit = np.ascontiguousarray(model.emit.T)[flat]
    ahead, back = np.empty((len(flat), k)), np.ones((len(flat), k))
    come = np.tile(model.start, (len(left), 1))
    for t, n in enumerate(alive):
        here = come[:n] * emit[place[t]:place[t + 1]]
        here /= here.sum(axis=1, keepdims=True)
        ahead[place[t]:place[t + 1]] = here
        come = here @ model.move
    turned = np.ascontiguousarray(model.move.T)
    for t in range(len(alive) - 1, 0, -1):
        here = slice(place[t], place[t + 1])
        come = (emit[here] * back[here]) @ turned
        back[place[t - 1]:place[t - 1] + alive[t]] = come / come.sum(axis=1, keepdims=True)
    begin = int(alive[0]) if len(alive) else 0
    before = ahead[np.repeat(place[:-2], alive[1:]) + row[begin:]] if len(alive) > 1 else ahead[:0]
    emit *= back
    after = emit[begin:]
    after /= ((before @ model.move) * after).sum(axis=1, keepdims=True)
    moves = before.T @ after * model.move
    ahead *= back
    ahead /= ahead.sum(axis=1, keepdims=True)
    counts = np.stack([np.bincount(flat, weights=ahead[:, s], minlength=CLASSES + 1) for s in range(k)])
    return ahead[:begin].sum(axis=0), moves, counts


def _kinds_with_ends(block: tb.Block) -> tuple[np.ndarray, np.ndarray]:
    """The class of every word with an end after each text, and where each text begins."""
    ids, bounds = word_ids(block)
    return np.insert((ids >> _PLACE).astype(np.int32), bounds[1:], END), bounds + np.arange(len(bounds))


def _expect(model: Model):
    """The Baum-Welch counts of all texts of a partition, one row for each state."""
    def task(batches):
        total = None
        for batch in batches:
            for block in tb.blocks(batch.column("text"), TRAIN_BLOCK_BYTES):
                start, move, emit = expected_counts(model, *_kinds_with_ends(block))
                rows = np.c_[start, move, emit]
                total = rows if total is None else total + rows
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array([r.tobytes() for r in total], pa.binary())],
                                             names=["part", "vector"])
    return task


def train(docs: DataFrame, class_counts: np.ndarray, states: int = STATES, rounds: int = ROUNDS) -> Model:
    """Baum-Welch over all of ``docs``; only one small table of summed counts reaches the driver in each round."""
    noise = np.random.default_rng(7).normal(0, 1, (states, CLASSES + 1))
    emit = (np.r_[class_counts, max(class_counts.sum() / 100, 1)] + 0.5) * np.exp(noise)
    move = np.full((states, states), 0.05 / states) + 0.95 * np.eye(states)
    model = Model(np.full(states, 1 / states), move, emit / emit.sum(axis=1, keepdims=True))
    for _ in range(rounds):
        rows = (docs.select(tb.as_bytes("text").alias("text")).mapInArrow(_expect(model), "part int, vector binary")
                .groupBy("part").applyInArrow(_add_up, "part int, vector binary").collect())
        if not rows:
            return model
        total = np.stack([np.frombuffer(bytes(r["vector"])) for r in sorted(rows, key=lambda r: r["part"])])
        start, move, emit = total[:, 0] + 0.1, total[:, 1:states + 1] + 0.1, total[:, states + 1:] + 0.01
        model = Model(start / start.sum(), move / move.sum(axis=1, keepdims=True), emit / emit.sum(axis=1, keepdims=True))
    return model


def forward_log10(model: Model, kinds: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The exact log10 likelihood of each sequence of classes, all sequences a step at a time."""
    lengths = np.diff(bounds)
    order = np.argsort(-lengths, kind="stable")
    first, left = bounds[:-1][order], lengths[order]
    emit = np.ascontiguousarray(model.emit.T)
    out, state = np.zeros(len(order)), np.tile(model.start, (len(order), 1))
    alive = np.searchsorted(-left, -np.arange(int(left[0]) if len(left) else 0), side="left")
    for t, n in enumerate(alive):
        state = state[:n] * emit[kinds[first[:n] + t]]
        scale = state.sum(axis=1)
        out[:n] += np.log10(scale)
        state = (state / scale[:, None]) @ model.move
    result = np.empty(len(order))
    result[order] = out
    return result


def score_texts(docs: DataFrame, train_on: Column, states: int = STATES, rounds: int = ROUNDS) -> DataFrame:
    """doc_id, held_out, n_tokens, n_known, train_tokens, base_score and score (both log10) for every row.

    The model learns from the rows for which ``train_on`` is true. A null or
    empty text is only an end. Rows with the same id and text have the same
    scores; each of them counts when the words are counted.
    """
    targets = max(1, ex.n_targets(docs.sparkSession) // 2)
    rows = docs.select("doc_id", "text", F.coalesce(train_on, F.lit(False)).alias("train")).withColumn("key", F.xxhash64("doc_id", "text"))
    dealt = rows.select("key", "train", tb.as_bytes("text").alias("text")).mapInArrow(
        _deal_words(targets), ex.schema({"keys": 0, "trains": 0}, {"words": 0, "times": 0}))
    answers = ex.stored(dealt.groupBy("target").applyInArrow(
        _count_words(targets), ex.schema({"keys": 0}, {"sums": 0, "seen": 0})), "hidden_markov")
    totals = (answers.filter("target = -1").select(F.lit(0).cast("int").alias("part"), F.col("sums").alias("vector"),
                                                    F.pmod(F.xxhash64("sums"), F.lit(64)).alias("salt"))
              .groupBy("salt").applyInArrow(_add_up, "part int, vector binary").groupBy("part").applyInArrow(_add_up, "part int, vector binary").collect())
    tokens, types = np.frombuffer(bytes(totals[0]["vector"])).reshape(2, CLASSES) if totals else np.zeros((2, CLASSES))
    ends = rows.filter("train").count()
    n, v = int(tokens.sum()) + ends, int(types.sum()) + (ends > 0)
    model = train(rows.filter("train"), tokens, states, rounds)
    # A class gives one count to words never seen.
    within = np.r_[np.log10(tokens + types + 1), 0.0]

    def measure(block: tb.Block) -> dict[str, np.ndarray]:
        kinds, bounds = _kinds_with_ends(block)
        spread = np.r_[0, np.cumsum(within[kinds])]
        return {"n_tokens": np.diff(bounds), "classes": forward_log10(model, kinds, bounds) - (spread[bounds[1:]] - spread[bounds[:-1]])}

    scored = rows.select("doc_id", "key", "train", tb.measured(measure, "n_tokens long, classes double", limit=SCORE_BLOCK_BYTES).alias("m"))
    by_text = answers.filter("target >= 0").groupBy("target").applyInArrow(_sum_by_text, "key long, log_counts double, seen long")
    copies = rows.groupBy("key").agg(F.count(F.lit(1)).alias("copies")).filter("copies > 1")
    part = scored.join(by_text, "key", "left").join(copies, "key", "left")
    once = F.coalesce("copies", F.lit(1))
    logs = F.coalesce(F.col("log_counts") / once, F.lit(0.0))
    return part.select(
        "doc_id", (~F.col("train")).alias("held_out"), "m.n_tokens",
        (F.coalesce(F.col("seen") / once, F.lit(0)) + int(ends > 0)).cast("long").alias("n_known"), F.lit(n).cast("long").alias("train_tokens"),
        (logs + float(np.log10(ends + 1)) - F.col("m.n_tokens") * float(np.log10(n + v + 1))).alias("base_score"),
        (logs + F.col("m.classes")).alias("score"))


def run_language_model(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a model learned from six sevenths of them, beside add-one word frequencies."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    return score_texts(docs, F.crc32(F.col("doc_id").cast("string")) % 7 != 2)
