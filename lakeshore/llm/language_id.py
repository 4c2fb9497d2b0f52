"""Language identification with a string kernel.

Two texts are as similar as the share of byte n-grams of one to three bytes
that both have (presence, not counts: a blended spectrum kernel). A few labelled
texts serve as landmarks; the Nystrom method turns similarities to them into
features, and one ridge regression for each language against the rest gives the
scores. Scoring a block of texts is two matrix products.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm import text_blocks as tb
from lakeshore.session import table_path

# Hashed n-grams; each text is a row of so many bits.
GRAM_SLOTS = 1 << 13
UNDETERMINED = "und"

# ASCII letters in lower case and all bytes of other characters; the rest counts as a blank.
_LETTERS = np.array([b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)], dtype=np.uint8)
FOLDED = tb.LOWER[_LETTERS].astype(np.uint32)


@dataclass(frozen=True)
class Sample:
    """How many labelled texts of each language the classifier is fitted on, and how many of them are landmarks."""

    texts: int = 400
    landmarks: int = 32
    ridge: float = 1.0


@dataclass(frozen=True)
class Model:
    languages: list[str]
    landmarks: np.ndarray  # n-gram slots by landmarks, each column of length 1
    weights: np.ndarray  # landmarks and a constant by languages


def gram_presence(block: tb.Block) -> np.ndarray:
    """A row of 0 and 1 for each text: which hashed n-grams occur anywhere in it."""
    out = np.zeros(len(block) * GRAM_SLOTS, dtype=np.float32)
    data = FOLDED[block.data]
    row = np.repeat(np.arange(len(block), dtype=np.int64) * GRAM_SLOTS, np.diff(block.bounds))
    code = np.zeros(len(data), dtype=np.uint32)
    for n in range(1, 4):
        if len(data) < n:
            break
        code = (code[:len(data) - n + 1] << np.uint32(8)) | data[n - 1:]
        slot = ((code + np.uint32(n << 24)) * np.uint32(2654435761)) >> np.uint32(32 - 13)
        inside = row[:len(slot)] == row[n - 1:]
        out[(row[:len(slot)] + slot)[inside]] = 1
    return out.reshape(len(block), GRAM_SLOTS)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.sqrt(np.maximum(rows.sum(axis=1, keepdims=True), 1))


def _features(docs: DataFrame) -> Column:
    """Presence rows packed into bits."""
    def pack(texts: pa.Array) -> pa.Array:
        rows = [r.tobytes() for b in tb.blocks(texts) for r in np.packbits(gram_presence(b).astype(bool), axis=1)]
        return pa.array(rows, type=pa.binary())
    return F.arrow_udf(pack, "binary").asNondeterministic()(tb.as_bytes("text"))


def fit(labelled: DataFrame, sample: Sample = Sample()) -> Model | None:
    """Fit on at most ``sample.texts`` texts of each value of ``lang``, those with the smallest hash of their text.

    Only their n-gram bits (1 KB each) reach the driver. Without labelled
    texts there is no model.
    """
    known = labelled.filter("lang is not null and text is not null").withColumn("_order", F.xxhash64("text"))
    # A threshold on the hash that lets through about twice as many different texts as needed; the exact cut follows.
    different = known.select("lang", "_order").distinct().groupBy("lang").agg(F.count(F.lit(1)).alias("n"))
    share = F.least(F.lit(1.0), F.lit(2.0 * sample.texts) / F.col("n"))
    # One row for each language, of which the driver keeps whole samples: small enough to send to every task.
    near = (known.join(F.broadcast(different), "lang").filter(F.col("_order") <= (share * 2 - 1) * F.lit(float(2**63 - 1)))
            .dropDuplicates(["lang", "_order"]))
    rows = near.select("lang", "_order", _features(near).alias("bits")).collect()
    by_lang: dict[str, list] = {}
    for r in sorted(rows, key=lambda r: (r["lang"], r["_order"])):
        if len(by_lang.setdefault(r["lang"], [])) < sample.texts:
            by_lang[r["lang"]].append(r["bits"])
    if not by_lang:
        return None
    languages = list(by_lang)
    bits = [np.frombuffer(bytes(b), dtype=np.uint8) for v in by_lang.values() for b in v]
    texts = _unit(np.unpackbits(np.stack(bits), axis=1).astype(np.float32))
    truth = np.repeat(np.arange(len(languages)), [len(v) for v in by_lang.values()])
    marks = np.concatenate([np.flatnonzero(truth == i)[:sample.landmarks] for i in range(len(languages))])
    landmarks = texts[marks].T
    # Nystrom features: similarities to the landmarks, whitened by the landmarks' own kernel matrix.
    values, vectors = np.linalg.eigh(texts[marks].astype(np.float64) @ landmarks)
    whiten = vectors / np.sqrt(np.maximum(values, 1e-6))
    features = np.c_[(texts @ landmarks) @ whiten, np.ones(len(texts))]
    # Every language weighs the same, however many texts it has.
    weight = 1 / np.bincount(truth)[truth]
    target = np.eye(len(languages))[truth]
    gram = (features * weight[:, None]).T @ features + sample.ridge * 1e-3 * np.eye(features.shape[1])
    solved = np.linalg.solve(gram, (features * weight[:, None]).T @ target)
    return Model(languages, landmarks, np.r_[whiten @ solved[:-1], solved[-1:]].astype(np.float32))


def identify(docs: DataFrame, model: Model | None, result: str = "language") -> DataFrame:
    """``docs`` with a struct named by ``result``: lang_pred and score (0 to 1), from the text alone.

    A text that is null or has no letter is ``und`` with score 0, and so is
    every text if there is no model. Ids and repeated rows play no part. A
    column already named like ``result`` is an error.
    """
    if result in docs.columns:
        raise ValueError(f"the documents have a column {result}; pass another name as result")
    none = F.struct(F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    if model is None:
        return docs.withColumn(result, none)

    def score(texts: pa.Array) -> pa.Array:
        best, share = [], []
        for block in tb.blocks(texts):
            raw = (_unit(gram_presence(block)) @ model.landmarks) @ model.weights[:-1] + model.weights[-1]
            raw = np.clip(raw, 0, 1)
            best.append(raw.argmax(axis=1))
            share.append(raw.max(axis=1) / np.maximum(raw.sum(axis=1), 1e-9))
        names = pa.array(model.languages).take(pa.array(np.concatenate(best)))
        return pa.StructArray.from_arrays([names, pa.array(np.concatenate(share).astype(np.float64))], names=["lang_pred", "score"])

    scored = F.arrow_udf(score, "struct<lang_pred:string,score:double>").asNondeterministic()(tb.as_bytes("text"))
    return (docs.withColumn(result, scored)
            .withColumn(result, F.when(F.col("text").rlike(r"\p{L}"), F.col(result)).otherwise(none)))


def run_language_id(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones; the rest is held out."""
    docs = spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = fit(docs.filter(~held_out).select("text", "lang"))
    return identify(docs.select("doc_id", "text"), model).select("doc_id", held_out.alias("held_out"), "language.*")
