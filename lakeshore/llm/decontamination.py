"""Benchmark decontamination with spaced seeds.

A spaced seed is a fixed mask over a run of words: its ones are hashed, its
zeros are ignored, so a changed word under a zero does not hide a match. Seeds
of the benchmark and of the corpus are joined by hash. Around every hit the two
texts are laid over each other without gaps, and the passage counts as leaked
when enough words agree, substitutions included.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm import text_blocks as tb
from lakeshore.llm.exchange import stored
from lakeshore.session import table_path

# Each keeps 8 words of a run of 8 to 12, so that changed words seldom hide a passage from all of them.
MASKS = ("11111111", "111010010111", "110110100111", "110101101011")
# Size of the bit table that spares the join nearly all seeds of clean text; it never depends on the data.
TABLE_BITS = 25

# Bytes that separate words here: everything in ASCII but letters and digits.
GAP = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


@dataclass(frozen=True)
class Leak:
    """When an aligned passage counts as leaked."""

    words: int = 13  # so many words agree, or for a shorter benchmark text ...
    short_percent: int = 80  # ... this share of its words
    percent: int = 75  # and this share of the words in the passage


def _words(block: tb.Block) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words (lower-cased before) and the first word of each text.

    Chinese and Japanese are written without blanks, so each of their characters counts as a word.
    """
    gap = GAP[block.data]
    runs = tb.split_pieces(block, gap)
    # These characters take three bytes, of which the first is one of E3 to E9.
    alone = (block.data >= 0xE3) & (block.data <= 0xE9)
    if not alone.any():
        return tb.hash_pieces(block.data, runs), runs.bounds
    begins = alone.copy()
    begins[3:] |= alone[:-3] & ~gap[3:]
    begins[runs.starts] = True
    starts = np.flatnonzero(begins)
    ends = np.minimum(np.r_[starts[1:], len(block.data)], runs.ends[np.searchsorted(runs.starts, starts, side="right") - 1])
    bounds = np.searchsorted(starts, block.bounds)
    return tb.hash_pieces(block.data, tb.Pieces(starts, ends, bounds)), bounds


def seeds_of(hashes: np.ndarray, bounds: np.ndarray, mask: str) -> tuple[np.ndarray, np.ndarray]:
    """Positions at which ``mask`` fits into one text, and the hash of the words it keeps there."""
    at = np.flatnonzero(tb.window_starts(bounds, len(mask)))
    value = np.full(len(at), int(mask, 2), dtype=np.uint64)
    for i, keep in enumerate(mask):
        if keep == "1":
            value = value * np.uint64(0xD6E8FEB86659FD93) + hashes[at + i]
    return at, tb.mix(value)


def _slots(seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two places of each seed in the bit table."""
    first = seeds >> np.uint64(64 - TABLE_BITS)
    return first, (seeds >> np.uint64(64 - 2 * TABLE_BITS)) & np.uint64((1 << TABLE_BITS) - 1)


def _texts(rows: DataFrame, key: str) -> DataFrame:
    return rows.select(F.col(key).alias("key"), tb.as_bytes(F.lower("text")).alias("text"))


def benchmark_seeds(benchmark: DataFrame) -> DataFrame:
    """item_id, words (hashes), and the seeds of all masks with their positions, one row for each benchmark text."""
    def task(batches):
        for batch in batches:
            for block in tb.blocks(batch.column("text")):
                hashes, bounds = _words(block)
                found = [seeds_of(hashes, bounds, m) for m in MASKS]
                at, seeds = (np.concatenate(x) for x in zip(*found))
                owner = np.searchsorted(bounds, at, side="right") - 1
                slots = _slots(seeds)
                rows = [{"words": hashes[bounds[i]:bounds[i + 1]].view(np.int64), "at": (at[owner == i] - bounds[i]),
                         "seeds": seeds[owner == i].view(np.int64),
                         "slots": np.concatenate([s[owner == i] for s in slots]).astype(np.int64)} for i in range(len(block))]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("key").slice(block.first, len(block)),
                     *(pa.array([r[n] for r in rows], type=pa.list_(pa.int64())) for n in ("words", "at", "seeds", "slots"))],
                    names=["item_id", "words", "at", "seeds", "slots"])
    kind = benchmark.schema["item_id"].dataType.simpleString()
    return _texts(benchmark, "item_id").mapInArrow(
        task, f"item_id {kind}, words array<long>, at array<long>, seeds array<long>, slots array<long>")


def _bit_table(items: DataFrame) -> np.ndarray:
    """The fixed-size table with a set bit for both places of every benchmark seed."""
    slot = items.select(F.explode("slots").alias("slot"))
    pages = slot.groupBy(F.expr("bitmap_bucket_number(slot + 1)").alias("page")).agg(
        F.expr("bitmap_construct_agg(bitmap_bit_position(slot + 1))").alias("bits"))
    table = np.zeros(1 << (TABLE_BITS - 3), dtype=np.uint8)
    for page, bits in pages.collect():  # at most 2**TABLE_BITS bits in all
        raw = np.frombuffer(bytes(bits), dtype=np.uint8)
        start = (page - 1) * len(raw)
        table[start:start + len(raw)] = raw
    return table


def suspicious_passages(docs: DataFrame, table: np.ndarray, reach: int) -> DataFrame:
    """Passages with seeds that may be in the benchmark, with ``reach`` words on either side of them."""
    def hits_of(hashes, bounds):
        for mask in MASKS:
            at, seeds = seeds_of(hashes, bounds, mask)
            for place in (0, 1):
                slot = _slots(seeds)[place]
                seen = (table[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 == 1
                at, seeds = at[seen], seeds[seen]
            yield at, seeds

    def task(batches):
        for batch in batches:
            for block in tb.blocks(batch.column("text")):
                hashes, bounds = _words(block)
                at, seeds = (np.concatenate(x) for x in zip(*hits_of(hashes, bounds)))
                order = np.argsort(at, kind="stable")
                at, seeds = at[order], seeds[order]
                owner = np.searchsorted(bounds, at, side="right") - 1
                if not len(at):
                    continue
                new = np.flatnonzero((np.diff(owner) > 0) | (np.diff(at) > 2 * reach)) + 1
                cuts = np.r_[0, new, len(at)]
                rows = {n: [] for n in ("row", "start", "words", "at", "seeds")}
                for a, b in zip(cuts[:-1], cuts[1:]):
                    text = owner[a]
                    low, high = max(bounds[text], at[a] - reach), min(bounds[text + 1], at[b - 1] + 2 * reach)
                    rows["row"].append(block.first + text)
                    rows["start"].append(low - bounds[text])
                    rows["words"].append(hashes[low:high].view(np.int64))
                    rows["at"].append(at[a:b] - low)
                    rows["seeds"].append(seeds[a:b].view(np.int64))
                lists = [pa.array(rows[n], type=pa.list_(pa.int64())) for n in ("words", "at", "seeds")]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(n).take(pa.array(rows["row"])) for n in ("key", "body")] + [pa.array(rows["start"], pa.int64()), *lists],
                    names=["doc_id", "body", "start", "words", "at", "seeds"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select(F.col("doc_id").alias("key"), F.xxhash64("text").alias("body"), tb.as_bytes(F.lower("text")).alias("text"))
            .mapInArrow(task, f"doc_id {kind}, body long, start long, words array<long>, at array<long>, seeds array<long>"))


def best_stretch(same: np.ndarray, percent: int) -> tuple[int, int]:
    """Begin and end of the stretch with the most agreeing words, of which at least ``percent`` percent agree."""
    # Over a stretch these add up to zero or more if the share is reached.
    total = np.r_[0, np.cumsum(np.where(same, 100 - percent, -percent))]
    agree = np.r_[0, np.cumsum(same)]
    # For each end, the earliest begin from which the share is reached.
    begin = np.searchsorted(-np.minimum.accumulate(total), -total)
    end = int(np.argmax(agree - agree[begin]))
    inside = np.flatnonzero(same[begin[end]:end])
    return (int(begin[end] + inside[0]), end) if len(inside) else (0, 0)


def _lay_over(rule: Leak):
    """Lay a benchmark text over a passage at a given shift; find the stretch in which the words agree best."""
    def task(words: pa.Array, item: pa.Array, shift: pa.Array) -> pa.Array:
        out = []
        for i in range(len(words)):
            text, test = words[i].values.to_numpy(), item[i].values.to_numpy()
            by = shift[i].as_py()  # word j of the benchmark text lies on word j + by of the passage
            low, high = max(0, -by), min(len(test), len(text) - by)
            same = text[low + by:high + by] == test[low:high]
            begin, end = best_stretch(same, rule.percent)
            agree = int(same[begin:end].sum())
            needed = min(rule.words, -(-rule.short_percent * len(test) // 100))
            out.append({"at": low + by + begin, "n_words": end - begin, "n_agree": agree, "leaked": agree >= max(needed, 1)})
        return pa.array(out, type=pa.struct([("at", pa.int64()), ("n_words", pa.int64()), ("n_agree", pa.int64()), ("leaked", pa.bool_())]))
    return F.arrow_udf(task, "struct<at:long,n_words:long,n_agree:long,leaked:boolean>").asNondeterministic()


def find_leaks(docs: DataFrame, benchmark: DataFrame, rule: Leak = Leak()) -> DataFrame:
    """One row for each document and benchmark text found in it.

    Columns: doc_id, body (hash of the document's text, to tell rows with one
    id apart), item_id, start (word at which the longest match begins), n_words
    and n_agree. Words are runs of letters and digits, in lower case, and single Chinese or Japanese characters. Null and
    empty texts, and benchmark texts shorter than every mask, match nothing; an
    empty benchmark gives an empty result. Repeated rows are reported once.
    """
    items = stored(benchmark_seeds(benchmark), "decontamination")
    reach = items.agg(F.max(F.size("words"))).first()[0] or 0
    passages = stored(suspicious_passages(docs, _bit_table(items), max(reach, 16))
                      .withColumn("passage", F.monotonically_increasing_id()), "decontamination")
    ours = passages.select("passage", F.explode(F.arrays_zip("at", "seeds")).alias("s")).select("passage", "s.at", F.col("s.seeds").alias("seed"))
    tests = items.select("item_id", F.explode(F.arrays_zip("at", "seeds")).alias("s")).select(
        "item_id", F.col("s.at").alias("item_at"), F.col("s.seeds").alias("seed"))
    hits = ours.join(tests, "seed").select("passage", "item_id", (F.col("at") - F.col("item_at")).alias("shift")).distinct()
    laid = (hits.join(passages.select("passage", "doc_id", "body", "start", "words"), "passage")
            .join(items.select("item_id", F.col("words").alias("item_words")), "item_id")
            .withColumn("best", _lay_over(rule)("words", "item_words", "shift")).filter("best.leaked"))
    return (laid.groupBy("doc_id", "body", "item_id")
            .agg(F.max(F.struct("best.n_agree", "best.n_words", (F.col("start") + F.col("best.at")).alias("start"))).alias("b"))
            .select("doc_id", "body", "item_id", "b.start", "b.n_words", "b.n_agree"))


def drop_leaked(docs: DataFrame, benchmark: DataFrame, rule: Leak = Leak()) -> DataFrame:
    """The rows of ``docs`` in which no benchmark text was found, with their columns unchanged."""
    leaks = find_leaks(docs.select("doc_id", "text"), benchmark, rule).select(
        F.col("doc_id").alias("_leak_doc"), F.col("body").alias("_leak_body")).distinct()
    same = docs["doc_id"].eqNullSafe(leaks["_leak_doc"]) & (F.xxhash64(docs["text"]) == leaks["_leak_body"])
    return docs.join(leaks, same, "left_anti")


def run_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark text found in a document, with the place and length of the match."""
    docs, benchmark = (spark.read.parquet(table_path(folder, t)) for t in ("documents", "benchmark"))
    return find_leaks(docs, benchmark).drop("body")
