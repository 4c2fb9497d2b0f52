"""Phrases of two or three words that belong together, for each language.

A phrase scores by how often its weakest cut is bridged: a * a / (l * r), where a
counts the phrase and l and r the parts before and after the cut. Three-word
phrases are far too many to count them all, so they are grown best first. A pair
x y bounds everything that starts with it: no such phrase scores above
count(x y) / count(x), nor occurs more often than x y. Pairs with the best bounds
are extended first, and the search ends for a language as soon as enough phrases
score at least as well as anything that is still unexplored could.

Words and word runs are counted by 64-bit hashes, summed within each task before
the shuffle; the words themselves are looked up once for the phrases found.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm import text_blocks as tb
from lakeshore.llm.exchange import stored
from lakeshore.operators.common import with_global_rank
from lakeshore.session import table_path

UNDETERMINED = "und"
MAX_BROADCAST_LANGS = 100_000
ENDS = np.zeros(256, dtype=bool)
ENDS[[ord(c) for c in ".,;:!?"]] = True
ENDS[10:14] = True
GAPS = ENDS.copy()
GAPS[[9, 32]] = True

PAIR = ["lang_key", "w1", "w2"]
TRIPLE = [*PAIR, "w3"]


@dataclass(frozen=True)
class Search:
    """What counts as a phrase, how many are wanted, and how much is explored at a time.

    ``frontier`` bounds the pairs extended in one pass over the texts (8 bytes
    each, sent to every task); further passes take the rest. ``held`` bounds the
    distinct runs a task gathers before it passes them on.
    """

    least: int = 10
    wanted: int = 2000
    covered_percent: int = 50
    frontier: int = 1 << 20
    held: int = 1 << 20


def _runs_of_words(block: tb.Block, langs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, tb.Pieces]:
    """Hash and language of every word of a block, and whether the next word follows it in the same piece."""
    data = tb.LOWER[block.data]
    words = tb.split_pieces(block, GAPS[data])
    pieces = np.cumsum(ENDS[data])[words.starts] if len(words.starts) else words.starts
    owners = words.owners()
    follows = np.r_[(pieces[1:] == pieces[:-1]) & (owners[1:] == owners[:-1]), False][:len(owners)]
    return tb.hash_pieces(data, words), langs[block.first + owners], follows, words


def _combined(columns: list[np.ndarray]) -> np.ndarray:
    """One 64-bit key for each row of hashes; the order of the columns matters."""
    key = columns[0].view(np.uint64).copy()
    for c in columns[1:]:
        key = tb.mix(key) + c.view(np.uint64)
    return tb.mix(key)


class _Tally:
    """Counts of hash rows, summed within the task and handed on whenever ``held`` of them have gathered."""

    def __init__(self, names: list[str], held: int) -> None:
        self.names, self.held, self.parts, self.size = names, held, [], 0

    def add(self, columns: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        self.parts.append(self._sum([c.view(np.int64) for c in columns], np.ones(len(columns[0]), dtype=np.int64)))
        self.size += len(self.parts[-1][-1])
        if self.size > self.held:
            yield from self.flush()

    def _sum(self, columns: list[np.ndarray], counts: np.ndarray) -> list[np.ndarray]:
        _, first, which = np.unique(_combined(columns), return_index=True, return_inverse=True)
        return [c[first] for c in columns] + [np.bincount(which, weights=counts, minlength=len(first)).astype(np.int64)]

    def flush(self) -> Iterator[pa.RecordBatch]:
        if self.parts:
            *columns, counts = (np.concatenate(c) for c in zip(*self.parts))
            self.parts, self.size = [], 0
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in self._sum(columns, counts)], names=[*self.names, "n"])


def _texts(docs: DataFrame) -> DataFrame:
    """Texts with a hash of their language; without a language they are ``und``."""
    lang = F.coalesce(F.col("lang"), F.lit(UNDETERMINED))
    return docs.select(F.xxhash64(lang).alias("lang_key"), lang.alias("lang"), tb.as_bytes("text").alias("text"))


def _tallied(docs: DataFrame, names: list[str], held: int,
             rows_of: Callable[[np.ndarray, np.ndarray, np.ndarray], list[np.ndarray]]) -> DataFrame:
    """Sum the hash rows that ``rows_of`` (word hashes, languages, follows) gives for each block of texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tally = _Tally(names, held)
        for batch in batches:
            langs = batch.column("lang_key").to_numpy()
            for block in tb.blocks(batch.column("text")):
                hashes, lang, follows, _ = _runs_of_words(block, langs)
                yield from tally.add(rows_of(hashes, lang, follows))
        yield from tally.flush()

    columns = ", ".join(f"{n} long" for n in [*names, "n"])
    return _texts(docs).select("lang_key", "text").mapInArrow(count, columns).groupBy(*names).agg(F.sum("n").alias("n"))


def count_words(docs: DataFrame) -> DataFrame:
    """Every word of each language: ``lang_key``, ``w`` (its hash), ``n``, ``lang`` and ``word`` (A-Z lower-cased)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, names = batch.column("lang_key").to_numpy(), batch.column("lang")
            for block in tb.blocks(batch.column("text")):
                hashes, lang, _, words = _runs_of_words(block, langs)
                _, first, n = np.unique(_combined([lang, hashes]), return_index=True, return_counts=True)
                data = tb.LOWER[block.data].tobytes()
                spelled = [data[a:b] for a, b in zip(words.starts[first].tolist(), words.ends[first].tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(lang[first]), pa.array(hashes[first].view(np.int64)), pa.array(n),
                     names.take(pa.array(block.first + words.owners()[first])), pa.array(spelled, type=pa.binary())],
                    names=["lang_key", "w", "n", "lang", "word"])

    found = _texts(docs).mapInArrow(count, "lang_key long, w long, n long, lang string, word binary")
    return (found.groupBy("lang_key", "w").agg(F.sum("n").alias("n"), F.first("lang").alias("lang"), F.first("word").alias("word"))
            .withColumn("word", F.col("word").cast("string")))


def count_pairs(docs: DataFrame, search: Search) -> DataFrame:
    """Pairs of neighbouring words that occur often enough: ``lang_key``, ``w1``, ``w2``, ``n``."""
    def pairs(hashes: np.ndarray, lang: np.ndarray, follows: np.ndarray) -> list[np.ndarray]:
        at = np.flatnonzero(follows)
        return [lang[at], hashes[at], hashes[at + 1]]

    return _tallied(docs, PAIR, search.held, pairs).filter(F.col("n") >= search.least)


def grow(docs: DataFrame, frontier: DataFrame, whole: bool, search: Search) -> DataFrame:
    """Three-word phrases that occur often enough and begin or end with a pair of ``frontier``.

    If ``frontier`` is ``whole``, it holds every frequent pair, and a frequent
    phrase both begins and ends with one.
    """
    keys = frontier.select(*PAIR).toArrow()
    known = np.sort(_combined([keys.column(c).to_numpy() for c in PAIR]))

    def triples(hashes: np.ndarray, lang: np.ndarray, follows: np.ndarray) -> list[np.ndarray]:
        at = np.flatnonzero(follows)
        among = np.zeros(len(hashes) + 1, dtype=bool)
        among[at] = tb.member(_combined([lang[at], hashes[at], hashes[at + 1]]), known)
        at = np.flatnonzero(follows[:-1] & follows[1:])
        at = at[among[at] & among[at + 1] if whole else among[at] | among[at + 1]]
        return [lang[at], hashes[at], hashes[at + 1], hashes[at + 2]]

    return _tallied(docs, TRIPLE, search.held, triples).filter(F.col("n") >= search.least)


def _share(numerator: list[str], denominator: list[str]) -> Column:
    """floor(1000000 * numerator / denominator) of counts up to 14 digits, exactly."""
    def product(names: list[str]) -> str:
        return " * ".join(f"cast({n} as decimal(14,0))" for n in names)
    return F.expr(f"(cast(1000000 as decimal(7,0)) * {product(numerator)}) div ({product(denominator)})")


def _standing(score: str, count: str) -> Column:
    """One number that orders phrases by score and then by count; close counts may stand alike."""
    return F.col(score) + F.col(count) / (F.col(count) + 1.0)


def score_pairs(pairs: DataFrame, words: DataFrame) -> DataFrame:
    """Pairs with l, r and score, and the ``standing`` that no phrase starting with them can exceed."""
    left = words.select("lang_key", F.col("w").alias("w1"), F.col("n").alias("l"))
    right = words.select("lang_key", F.col("w").alias("w2"), F.col("n").alias("r"))
    return (pairs.withColumnRenamed("n", "a").join(left, ["lang_key", "w1"]).join(right, ["lang_key", "w2"])
            .withColumn("score", _share(["a", "a"], ["l", "r"])).withColumn("bound", _share(["a"], ["l"]))
            .withColumn("standing", _standing("bound", "a")))


def surviving(pairs: DataFrame, triples: DataFrame, search: Search) -> DataFrame:
    """All phrases known so far, each cut where it scores least, without pairs that mostly occur in a longer phrase."""
    first = pairs.select(*PAIR, F.col("a").alias("f12"), F.col("l").alias("f1"))
    last = pairs.select("lang_key", F.col("w1").alias("w2"), F.col("w2").alias("w3"), F.col("a").alias("f23"), F.col("r").alias("f3"))
    cut = (triples.withColumnRenamed("n", "a").join(first, PAIR).join(last, ["lang_key", "w2", "w3"])
           .withColumn("s1", _share(["a", "a"], ["f1", "f23"])).withColumn("s2", _share(["a", "a"], ["f12", "f3"])))
    early = F.col("s1") <= F.col("s2")
    longer = cut.select(*TRIPLE, "a", F.when(early, F.col("f1")).otherwise(F.col("f12")).alias("l"),
                        F.when(early, F.col("f23")).otherwise(F.col("f3")).alias("r"), F.least("s1", "s2").alias("score"))
    inside = triples.select("n", F.inline(F.array(F.struct("lang_key", "w1", "w2"),
                                                  F.struct("lang_key", F.col("w2").alias("w1"), F.col("w3").alias("w2")))))
    covered = inside.groupBy(*PAIR).agg(F.max("n").alias("most"))
    free = (pairs.join(covered, PAIR, "left")
            .filter(F.col("most").isNull() | (100 * F.col("most") < search.covered_percent * F.col("a"))))
    return free.select(*PAIR, F.lit(None).cast("long").alias("w3"), "a", "l", "r", "score").unionByName(longer)


def mine(docs: DataFrame, search: Search = Search()) -> DataFrame:
    """The best phrases of each language: lang, rank, phrase, a, l, r, n (all words of the language), score.

    Phrases lie within pieces of text between marks and line ends. A null text is
    empty, a null language ``und``; repeated rows count each time, and other
    columns play no part. Ties go to the larger count, then to the phrase itself.
    """
    words = stored(count_words(docs), "phrase_words")
    pairs = stored(score_pairs(count_pairs(docs, search), words), "phrase_pairs")
    open_pairs, grown, first_pass = pairs, [], True
    while True:
        n = open_pairs.count()
        level = None
        if n > search.frontier:
            level = open_pairs.agg(F.percentile_approx("standing", 1 - search.frontier / n)).first()[0]
        best = open_pairs if level is None else open_pairs.filter(F.col("standing") >= level)
        # Pairs that stand alike can't be told apart by level; if they are too many for one pass, they take several.
        passes = 1 if level is None else -(-best.count() // search.frontier)
        for i in range(passes):
            part = best.filter(F.pmod(F.xxhash64(*PAIR), F.lit(passes)) == i)
            grown.append(stored(grow(docs, part, first_pass and level is None, search), "phrase_triples"))
        triples = grown[0]
        for more in grown[1:]:
            triples = triples.unionByName(more)
        phrases = surviving(pairs, triples.dropDuplicates(TRIPLE), search)
        if level is None:
            break
        # Whatever stands at this level or above is known by now, and so is whether it survives.
        enough = (phrases.filter(_standing("score", "a") >= level).groupBy("lang_key").count()
                  .filter(F.col("count") >= search.wanted))
        open_pairs = stored(open_pairs.filter(F.col("standing") < level).join(enough, "lang_key", "left_anti"), "phrase_frontier")
        first_pass = False
    return _ranked(phrases, words, search.wanted)


def _ranked(phrases: DataFrame, words: DataFrame, wanted: int) -> DataFrame:
    """The first phrases of each language, spelled out; no language is ranked in one task."""
    spelled = phrases
    for i in (1, 2, 3):
        spelled = spelled.join(words.select("lang_key", F.col("w").alias(f"w{i}"), F.col("word").alias(f"word{i}")),
                               ["lang_key", f"w{i}"], "left")
    spelled = spelled.select("lang_key", F.concat_ws(" ", "word1", "word2", "word3").alias("phrase"), "a", "l", "r", "score")
    ranked = with_global_rank(spelled, [F.col("lang_key"), F.col("score").desc(), F.col("a").desc(), F.col("phrase")], "place")
    begins = ranked.groupBy("lang_key").agg(F.min("place").alias("begin"))
    sizes = words.groupBy("lang_key").agg(F.sum("n").alias("n"), F.first("lang").alias("lang"))
    langs = begins.join(sizes, "lang_key")
    # One row for each language. Few languages go to every task, so that a large one isn't gathered in one.
    if langs.count() <= MAX_BROADCAST_LANGS:
        langs = F.broadcast(langs)
    return (ranked.join(langs, "lang_key")
            .withColumn("rank", (F.col("place") - F.col("begin") + 1).cast("long")).filter(F.col("rank") <= wanted)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def run_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 best phrases of each language in all documents."""
    return mine(spark.read.parquet(table_path(folder, "documents")))
