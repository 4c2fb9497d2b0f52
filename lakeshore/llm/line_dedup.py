"""Line deduplication over overlapping windows of three units.

A unit ends with its line. Inside a line it also ends at every word that ranks
first in some run of twelve words; ends of sentences and clauses rank before all
other words. Equal passages are therefore cut alike wherever they stand, and one
of 51 words holds at least three whole units. Every run of three consecutive
units is hashed. A window that also occurs earlier in the corpus, by document id
and then position, is a repeat; repeats that overlap or touch merge into one
passage. A passage goes if it holds three whole lines or is long. Single lines
and short phrases that recur by themselves, such as a greeting, stay.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm import text_blocks as tb
from lakeshore.session import table_path

WINDOW_LINES = 3
# Some forty words. Shorter passages go only if they hold three whole lines.
PASSAGE_BYTES = 240
# Words in a run of which the first-ranking one ends a unit.
RUN_WORDS = 12
MARKS = np.zeros(256, dtype=bool)
MARKS[list(b".!?,;:")] = True
WIDE_MARKS = np.array([int.from_bytes(x.encode()) for x in "。！？，；"])
# Named so that they can't clash with the columns of the documents.
ID, STARTS, CUT = "_line_doc", "_line_starts", "_line_cut"
# A place is a unit's index in its text, below so many bits of the text's hash that tell texts with one id apart.
PLACE_BITS = 31


def _words(block: tb.Block) -> tb.Pieces:
    """The words of every text; Chinese and Japanese are written without blanks, so each character is a word."""
    words = tb.split_words(block)
    # These characters take three bytes, of which the first is one of E3 to E9.
    alone = np.flatnonzero((block.data >= 0xE3) & (block.data <= 0xE9))
    if not len(alone):
        return words
    after = alone + 3
    after = after[after < words.ends[np.searchsorted(words.starts, alone, side="right") - 1]]
    starts = np.unique(np.r_[words.starts, alone, after])
    ends = np.minimum(np.r_[starts[1:], len(block.data)], words.ends[np.searchsorted(words.starts, starts, side="right") - 1])
    return tb.Pieces(starts, ends, np.searchsorted(starts, block.bounds))


def _ranks(data: np.ndarray, words: tb.Pieces, hashes: np.ndarray) -> np.ndarray:
    """A pseudo-random rank for every word by its hash, with the ends of sentences and clauses before all others."""
    marked = MARKS[data[words.ends - 1]]
    long = np.flatnonzero(words.ends - words.starts >= 3)
    last = [data[words.ends[long] - i].astype(np.int64) for i in (3, 2, 1)]
    marked[long] |= np.isin(last[0] << 16 | last[1] << 8 | last[2], WIDE_MARKS)
    return hashes >> np.uint64(1) | (~marked).astype(np.uint64) << np.uint64(63)


def first_in_runs(ranks: np.ndarray, bounds: np.ndarray, size: int) -> np.ndarray:
    """Flags for the words that rank first in some run of ``size`` words of one text; of equals, the last."""
    first = np.zeros(len(ranks), dtype=bool)
    least, place, width = ranks, np.arange(len(ranks)), 1
    while width < size and len(least):
        step = min(width, size - width)
        later = least[step:] <= least[:-step]
        least = np.where(later, least[step:], least[:-step])
        place = np.where(later, place[step:], place[:-step])
        width += step
    first[place[tb.window_starts(bounds, size)[:len(place)]]] = True
    return first


def split_units(block: tb.Block) -> tuple[tb.Pieces, np.ndarray]:
    """The units of every text, without the blanks around them, and a hash of each one's words."""
    words = _words(block)
    hashes = tb.hash_pieces(block.data, words)
    if not len(words.starts):
        return words, hashes
    last = first_in_runs(_ranks(block.data, words, hashes), words.bounds, RUN_WORDS)
    line = np.searchsorted(np.flatnonzero(block.data == 10), words.starts)
    last[:-1] |= line[1:] != line[:-1]
    last[words.bounds[1:][np.diff(words.bounds) > 0] - 1] = True
    ends = np.flatnonzero(last)
    begins = np.r_[0, ends[:-1] + 1]
    starts = words.starts[begins]
    return tb.Pieces(starts, words.ends[ends], np.searchsorted(starts, block.bounds)), tb.hash_runs(hashes, begins, ends + 1)


def _windows(docs: DataFrame, size: int) -> DataFrame:
    """One row for each window: document id, place of its first unit, hash, and whether its own text has it before."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bodies = batch.column("body").to_numpy()
            for block in tb.blocks(batch.column("text")):
                units, hashes = split_units(block)
                first = np.flatnonzero(tb.window_starts(units.bounds, size))
                keys = tb.hash_windows(hashes, size)[first]
                owner = units.owners()[first]
                again = np.ones(len(keys), dtype=bool)
                again[np.unique(tb.mix(keys + owner.astype(np.uint64)), return_index=True)[1]] = False
                yield pa.RecordBatch.from_arrays(
                    [batch.column(ID).take(pa.array(owner + block.first)),
                     pa.array(bodies[owner + block.first] + (first - units.bounds[owner])), pa.array(keys.view(np.int64)), pa.array(again)],
                    names=[ID, "place", "hash", "again"])
    kind = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select(F.col("doc_id").alias(ID), _body().alias("body"), tb.as_bytes("text").alias("text"))
            .mapInArrow(task, f"{ID} {kind}, place long, hash long, again boolean"))


def _body() -> Column:
    """The part of a place that tells texts apart."""
    return F.shiftleft(F.shiftrightunsigned(F.xxhash64("text"), PLACE_BITS + 1), PLACE_BITS)


def repeated_windows(docs: DataFrame, size: int = WINDOW_LINES) -> DataFrame:
    """Windows that occur earlier in the corpus, as the sorted first units of each text that has any."""
    windows = _windows(docs, size)
    # Combined within each task first, so a window found everywhere costs one row a task.
    shared = (windows.filter("not again").groupBy("hash")
              .agg(F.min(ID).alias("least"), F.max(ID).alias("most"), F.max(F.col(ID).isNull()).alias("unnamed"))
              .filter("least < most or unnamed and most is not null").select("hash", "least", "unnamed"))
    body = F.shiftleft(F.shiftright("place", PLACE_BITS), PLACE_BITS)
    return (windows.join(shared, "hash", "left").filter(F.col("again") | (F.col(ID) > F.col("least")) | F.col("unnamed") & F.col(ID).isNotNull())
            .groupBy(ID, body.alias("_line_body")).agg(F.sort_array(F.collect_set((F.col("place") - body).cast("int"))).alias(STARTS)))


def _repeated_units(lines: np.ndarray, sizes: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """Flags for the units that go, given each unit's line and bytes, and the first units of the repeated windows."""
    gone = np.zeros(len(lines), dtype=bool)
    for run in np.split(starts, np.flatnonzero(np.diff(starts) > size) + 1):
        first, end = run[0], run[-1] + size
        whole = (lines[end - 1] - lines[first] + 1 - (first > 0 and lines[first - 1] == lines[first])
                 - (end < len(lines) and lines[end] == lines[end - 1]))
        if whole >= size or sizes[first:end].sum() >= PASSAGE_BYTES:
            gone[first:end] = True
    return gone


def _cut(text: str, starts: np.ndarray, size: int) -> tuple[str, int, int]:
    """The text that is left, the number of lines, and how many of them lost text."""
    data = text.encode()
    block = tb.Block(0, np.frombuffer(data, np.uint8), np.array([0, len(data)]))
    units, _ = split_units(block)
    row = np.searchsorted(np.flatnonzero(block.data == 10), units.starts)
    full, lines = np.unique(row, return_inverse=True)
    gone = _repeated_units(lines, units.ends - units.starts, starts, size)
    if gone.all():
        return "", len(full), len(full)
    kept, n_removed, place = [], 0, 0
    bounds = np.searchsorted(row, np.arange(row[-1] + 2))
    for i, line in enumerate(data.split(b"\n")):
        here = slice(*bounds[i:i + 2]) if i <= row[-1] else slice(0, 0)
        begin, place = place, place + len(line) + 1
        if gone[here].any():
            n_removed += 1
            edges = [*(units.starts[here] - begin), len(line)]
            edges[0] = 0
            line = b"".join(line[a:b] for a, b, out in zip(edges, edges[1:], gone[here]) if not out).rstrip(b" ")
            if gone[here].all():
                continue
        kept.append(line)
    return b"\n".join(kept).decode(), len(full), n_removed


def _without(size: int):
    def cut(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, starts in parts:
            out = [(text, sum(bool(x.strip(" \t\r\x0b\x0c")) for x in (text or "").split("\n")), 0) if text is None or at is None
                   else _cut(text, np.asarray(at), size) for text, at in zip(texts, starts)]
            yield pd.DataFrame(out, columns=["text", "n_lines", "n_removed"])
    return F.pandas_udf(cut, "text string, n_lines long, n_removed long").asNondeterministic()


def drop_repeated_lines(docs: DataFrame, size: int = WINDOW_LINES, report: str = "line_dedup") -> DataFrame:
    """``docs`` with the repeated passages taken out of ``text``, and a struct (n_lines, n_removed) added as ``report``.

    ``n_removed`` counts the lines that lost all or some of their text.
    Null texts stay null and texts of fewer than ``size`` units stay as they
    are. Rows that share an id are one document, so they don't repeat each other;
    neither do rows without an id, which come before all others. A document
    whose lines all go whole keeps an empty text. A column already named like ``report`` is an
    error, so that none is lost.
    """
    if report in docs.columns:
        raise ValueError(f"the documents have a column {report}; pass another name as report")
    starts = repeated_windows(docs.select("doc_id", "text"), size)
    same: Column = docs["doc_id"].eqNullSafe(starts[ID]) & (_body() == starts["_line_body"])
    return (docs.join(starts, same, "left")
            .withColumn(CUT, F.when(F.col("text").isNotNull(), _without(size)("text", STARTS)))
            .withColumn("text", F.col(f"{CUT}.text"))
            .withColumn(report, F.when(F.col(CUT).isNotNull(), F.struct(f"{CUT}.n_lines", f"{CUT}.n_removed")))
            .drop(ID, "_line_body", STARTS, CUT))


def run_line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its repeated passages removed, and how many lines lost text."""
    docs = spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text")
    return drop_repeated_lines(docs).select("doc_id", "line_dedup.*", "text")
