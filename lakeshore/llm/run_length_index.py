"""Removal of long repeated byte strings, with a run-length compressed index.

A byte goes when a string of ``LENGTH`` bytes around it also starts in a document
with a smaller id. Three steps find these strings without ever sorting the
corpus in one place:

1. Every string of that length holds an anchor: the k-byte piece with the
   smallest hash in it. Anchors are dealt out by hash, and those found in only
   one document are done with.
2. What surrounds the others is dealt out by anchor, so that equal strings meet
   in one task. The task builds the Burrows-Wheeler transform of its different
   surroundings, keeps its runs with the text position and match length at each
   run's head, and streams over the text: between two heads the matching
   statistics just fall by one with each byte.
3. Long matches form groups, and a group's smallest id decides which documents
   lose the string. Removed stretches that overlap merge.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshore.llm import exchange as ex
from lakeshore.llm import text_blocks as tb
from lakeshore.session import table_path

LENGTH = 50
ANCHOR = 24
_BEFORE = LENGTH - ANCHOR  # an anchor's strings begin at most so many bytes before it
_WIDTH = _BEFORE + LENGTH
INDEXES = 8  # a task's surroundings are split by anchor into so many indexes, which are sorted quickly
_AROUND = np.dtype(("V", _WIDTH))


def _sliding(values: np.ndarray, size: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) over every run of ``size`` values."""
    out, done = values, 1
    while done < size:
        step = min(done, size - done)
        out = pick(out[:len(out) - step], out[step:])
        done += step
    return out


def anchors_of(block: tb.Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte positions of all anchors of a block's texts, their hashes, and the anchor's hash for each string by its start."""
    n = len(block.data)
    if n < LENGTH:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    at = np.arange(n - ANCHOR + 1)
    hashes = tb.hash_pieces(block.data, tb.Pieces(at, at + ANCHOR, at))
    least = _sliding(hashes, _BEFORE + 1, np.minimum)  # of each string of LENGTH bytes
    whole = tb.window_starts(block.bounds, LENGTH)[:len(least)]
    # A string across two texts has no anchor; zero never wins the search for the largest below.
    least = np.where(whole, least, np.uint64(0))
    edge = np.zeros(_BEFORE, dtype=np.uint64)
    chosen = np.flatnonzero(_sliding(np.r_[edge, least, edge], _BEFORE + 1, np.maximum) == hashes)
    return chosen, hashes[chosen], least


def strings_of(at: np.ndarray, hashes: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts of the first and the last string that each anchor stands for; all between them are its own too."""
    first, last = at.copy(), at - _BEFORE
    padded = np.r_[np.zeros(_BEFORE, np.uint64), least, np.zeros(LENGTH, np.uint64)]
    for i in range(_BEFORE + 1):
        own = padded[at - i + _BEFORE] == hashes
        first[own] = at[own] - i
        last[own] = np.maximum(last[own], at[own] - i)
    return first, last


def _named_anchors(block: tb.Block, at: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The text of each anchor, and the anchors' hashes spread evenly (an anchor's own hash is small)."""
    return np.searchsorted(block.bounds, at, side="right") - 1, tb.mix(hashes)


def _deal_anchors(targets: int):
    """The low half of every anchor's hash; the high half picks the target. A chance match only costs a later comparison."""
    def task(batches):
        for batch in batches:
            docs = batch.column("doc_id").to_numpy()
            for block in tb.blocks(batch.column("text")):
                at, hashes, _ = anchors_of(block)
                owner, names = _named_anchors(block, at, hashes)
                yield from ex.pack(ex.target_of(names, targets), owner, {"docs": docs[block.first:block.first + len(block)]},
                                   {"anchors": names.astype(np.uint32)})
    return task


def _shared_anchors(targets: int):
    """Anchors that occur in two documents or more, sent on by document."""
    def task(table: pa.Table) -> pa.Table:
        x = ex.unpack(table, {"docs": np.int64, "counts": np.int32, "anchors": np.uint32})
        owner = np.repeat(np.arange(len(x["docs"])), x["counts"])
        mine = x["docs"][owner]
        again = np.flatnonzero(tb.repeated(x["anchors"].astype(np.uint64) << np.uint64(32)))
        _, which = np.unique(x["anchors"][again], return_inverse=True)
        low, high = np.full(which.max(initial=-1) + 1, np.iinfo(np.int64).max), np.full(which.max(initial=-1) + 1, np.iinfo(np.int64).min)
        np.minimum.at(low, which, mine[again])
        np.maximum.at(high, which, mine[again])
        kept = again[(low < high)[which]]
        rows = ex.pack(ex.target_of(tb.mix(x["docs"].view(np.uint64)), targets)[owner[kept]], owner[kept], {"docs": x["docs"]},
                       {"anchors": x["anchors"][kept]})
        return pa.Table.from_batches(list(rows), schema=_schema("docs", "counts", "anchors"))
    return task


def _schema(*names: str) -> pa.Schema:
    return pa.schema([("target", pa.int32()), *((n, pa.binary()) for n in names)])


def _by_document(values: dict[str, type]):
    """One row for each document, with all its values of the target's rows."""
    def task(table: pa.Table) -> pa.Table:
        x = ex.unpack(table, {"docs": np.int64, "counts": np.int32, **values})
        owner = np.repeat(x["docs"], x["counts"])
        order = np.argsort(owner, kind="stable")
        edges = tb.runs(owner[order])
        columns = {n: pa.array([x[n][order[a:b]].tobytes() for a, b in zip(edges[:-1], edges[1:])], pa.binary()) for n in values}
        return pa.table({"found_in": pa.array(owner[order][edges[:-1]], pa.int64()), **columns})
    return task


def _of_text(text: np.ndarray, names: np.ndarray) -> np.ndarray:
    """Anchor and text as one number."""
    return names.astype(np.uint64) << np.uint64(32) | text.astype(np.uint64)


def _deal_surroundings(targets: int):
    """The strings that each shared anchor stands for, as one stretch of bytes, dealt out by anchor."""
    def task(batches):
        for batch in batches:
            docs = batch.column("doc_id").to_numpy()
            for block in tb.blocks(batch.column("text")):
                shared = [np.frombuffer(batch.column("anchors")[block.first + i].as_py(), np.uint32) for i in range(len(block))]
                known = np.repeat(np.arange(len(block)), [len(s) for s in shared])
                at, hashes, least = anchors_of(block)
                owner, names = _named_anchors(block, at, hashes)
                found = tb.member(_of_text(owner, names), np.sort(_of_text(known, np.concatenate(shared))))
                at, owner, names = at[found], owner[found], names[found]
                start, last = strings_of(at, hashes[found], least)
                size = last + LENGTH - start
                padded = np.r_[block.data, np.zeros(_WIDTH, np.uint8)]
                for a in range(0, len(at), 1 << 18):
                    part = slice(a, a + (1 << 18))
                    around = padded[start[part, None] + np.arange(_WIDTH)]
                    around[np.arange(_WIDTH) >= size[part, None]] = 0
                    index = ex.target_of(names[part], targets * INDEXES)
                    yield from ex.pack(index // INDEXES, owner[part],
                                       {"docs": docs[block.first:block.first + len(block)]},
                                       {"start": (start - block.bounds[owner])[part].astype(np.uint32), "size": size[part].astype(np.uint8),
                                        "index": (index % INDEXES).astype(np.uint8),
                                        "around": np.ascontiguousarray(around).view(_AROUND).ravel()})
    return task


def _ordered(key: np.ndarray, key_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions in the order of their keys, and the keys in order."""
    place_bits = len(key).bit_length()
    if key_bits + place_bits > 64:
        order = np.argsort(key)
        return order, key[order]
    # Sorting whole numbers that end in the position is many times faster than sorting positions by key.
    both = np.sort(key << np.uint64(place_bits) | np.arange(len(key), dtype=np.uint64))
    return (both & np.uint64((1 << place_bits) - 1)).astype(np.int64), both >> np.uint64(place_bits)


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes of a text of small integers (below 512, the last one unique), in order."""
    n, depth = len(text), 4
    padded = np.r_[text.astype(np.uint64), np.zeros(depth, np.uint64)]
    key, bits, rank_bits = np.zeros(n, dtype=np.uint64), 9 * depth, (n + 1).bit_length()
    for i in range(depth):
        key = key << np.uint64(9) | padded[i:i + n]
    while True:
        order, ranked = _ordered(key, bits)
        rank = np.empty(n, dtype=np.uint64)
        rank[order] = np.cumsum(np.r_[False, ranked[1:] != ranked[:-1]]).astype(np.uint64)
        if rank[order[-1]] == n - 1:
            return order
        key, bits = rank << np.uint64(rank_bits), 2 * rank_bits
        key[:n - depth] |= rank[depth:] + np.uint64(1)
        depth *= 2


def match_heads(text: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Heads of the runs of the text's transform: their text positions, and how far each matches the suffix before it.

    Codes 0 and 1 part the strings of the text: they never match, and a string's
    first byte always heads a run.
    """
    before = text[order - 1]
    head = np.r_[True, (before[1:] != before[:-1]) | (before[1:] <= 1)]
    at, other = order[head], np.r_[-1, order[:-1]][head]
    length = np.zeros(len(at), dtype=np.int64)
    alive = np.flatnonzero(other >= 0)
    while len(alive):
        x, y = text[at[alive] + length[alive]], text[other[alive] + length[alive]]
        alive = alive[(x == y) & (x > 1)]
        length[alive] += 1
    by_place = np.argsort(at)
    return at[by_place], length[by_place]


def matching_statistics(n: int, at: np.ndarray, length: np.ndarray) -> np.ndarray:
    """How far each suffix matches the one before it in order, streamed from the run heads alone."""
    head = np.repeat(np.arange(len(at)), np.diff(np.r_[at, n]))
    return np.maximum(length[head] - (np.arange(n) - at[head]), 0)


def earlier_strings(docs: np.ndarray, around: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For each surrounding, the strings in it (by their start, as bits) that a document with a smaller id has too."""
    edges = np.arange(len(around) + 1) * _WIDTH
    names = np.concatenate([tb.hash_pieces(part.ravel(), tb.Pieces(edges[:len(part)], edges[1:len(part) + 1], edges))
                            for part in np.split(around, range(1 << 15, len(around), 1 << 15))]) + sizes
    _, first, which = np.unique(names, return_index=True, return_inverse=True)
    least = np.full(len(first), np.iinfo(np.int64).max)
    np.minimum.at(least, which, docs)
    # One text of all different surroundings, each closed by a 1, and a 0 at the end.
    codes = np.c_[around[first].astype(np.int16) + 2, np.ones(len(first), np.int16)]
    size = sizes[first].astype(np.int64)
    codes[np.arange(len(first)), size] = 1
    inside = np.arange(_WIDTH + 1) <= size[:, None]
    text = np.r_[codes[inside], np.int16(0)]
    order = suffix_order(text)
    matched = matching_statistics(len(text), *match_heads(text, order))
    groups = np.flatnonzero(matched[order] < LENGTH)
    string = np.r_[np.repeat(np.arange(len(first)), size + 1), 0]
    smallest = np.minimum.reduceat(np.r_[least, 0][string[order]], groups)
    smallest_at = np.empty(len(text), dtype=np.int64)
    smallest_at[order] = np.repeat(smallest, np.diff(np.r_[groups, len(text)]))
    begins = np.r_[0, np.cumsum(size + 1)][:-1]
    bits = np.zeros(len(docs), dtype=np.uint32)
    for i in range(_BEFORE + 1):
        there = i + LENGTH <= size
        earliest = np.where(there, smallest_at[np.minimum(begins + i, len(text) - 1)], np.iinfo(np.int64).max)
        bits |= (earliest[which] < docs).astype(np.uint32) << np.uint32(i)
    return bits


def _mark_repeats(targets: int):
    """The strings of a target's surroundings that an earlier document has too, sent on by document."""
    def task(table: pa.Table) -> pa.Table:
        x = ex.unpack(table, {"docs": np.int64, "counts": np.int32, "start": np.uint32, "size": np.uint8, "index": np.uint8, "around": np.uint8})
        owner = np.repeat(np.arange(len(x["docs"])), x["counts"])
        docs, around = x["docs"][owner], x["around"].reshape(-1, _WIDTH)
        bits = np.zeros(len(docs), dtype=np.uint32)
        for i in np.unique(x["index"]):
            mine = np.flatnonzero(x["index"] == i)
            bits[mine] = earlier_strings(docs[mine], around[mine], x["size"][mine])
        hit = np.flatnonzero(bits)
        rows = ex.pack(ex.target_of(tb.mix(x["docs"].view(np.uint64)), targets)[owner[hit]], owner[hit], {"docs": x["docs"]},
                       {"start": x["start"][hit], "bits": bits[hit]})
        return pa.Table.from_batches(list(rows), schema=_schema("docs", "counts", "start", "bits"))
    return task


def repeated_strings(docs: DataFrame) -> DataFrame:
    """found_in (a doc_id), with start and bits: where strings begin that a document with a smaller id has too."""
    targets = ex.n_targets(docs.sparkSession) // 2
    texts = docs.select("doc_id", "text")
    dealt = texts.select("doc_id", tb.as_bytes("text").alias("text")).mapInArrow(_deal_anchors(targets), ex.schema({"docs": 0}, {"anchors": 0}))
    shared = (dealt.groupBy("target").applyInArrow(_shared_anchors(targets), ex.schema({"docs": 0}, {"anchors": 0}))
              .groupBy("target").applyInArrow(_by_document({"anchors": np.uint32}), "found_in long, anchors binary"))
    around = (texts.join(shared, texts["doc_id"] == shared["found_in"])
              .select("doc_id", tb.as_bytes("text").alias("text"), "anchors")
              .mapInArrow(_deal_surroundings(targets), ex.schema({"docs": 0}, {"start": 0, "size": 0, "index": 0, "around": 0})))
    return (around.groupBy("target").applyInArrow(_mark_repeats(targets), ex.schema({"docs": 0}, {"start": 0, "bits": 0}))
            .groupBy("target").applyInArrow(_by_document({"start": np.uint32, "bits": np.uint32}), "found_in long, start binary, bits binary"))


def _cut(texts: pa.Array, starts: pa.Array, bits: pa.Array) -> pa.Array:
    out = []
    for text, start, bit in zip(texts, starts, bits):
        data = np.frombuffer(text.as_py() or b"", dtype=np.uint8)
        gone = np.zeros(len(data) + 1, dtype=np.int64)
        if start.is_valid:
            at, mask = np.frombuffer(start.as_py(), np.uint32).astype(np.int64), np.frombuffer(bit.as_py(), np.uint32)
            for i in range(_BEFORE + 1):
                begin = at[(mask >> np.uint32(i)) & 1 == 1] + i
                np.add.at(gone, begin, 1)
                np.add.at(gone, begin + LENGTH, -1)
        away = np.cumsum(gone[:-1]) > 0
        kept = data[~away].tobytes()
        out.append({"n_bytes": len(data), "n_removed": int(away.sum()), "n_spans": int((away & ~np.r_[False, away[:-1]]).sum()) if len(away) else 0,
                    "kept_sha256": hashlib.sha256(kept).hexdigest(), "kept": kept})
    return pa.array(out, type=pa.struct([*((n, pa.int64()) for n in ("n_bytes", "n_removed", "n_spans")),
                                         ("kept_sha256", pa.string()), ("kept", pa.binary())]))


def drop_repeated_strings(docs: DataFrame) -> DataFrame:
    """doc_id (an integer) and the struct ``cut``: n_bytes, n_removed, n_spans, kept_sha256 and kept (the bytes left).

    A null text is an empty one. Rows with a null id are neither searched nor
    cut. Rows that share an id are one document, which never repeats itself.
    """
    texts = docs.select("doc_id", "text")
    if texts.schema["doc_id"].dataType != T.LongType():  # a needless cast would keep the joins from sharing a shuffle
        texts = texts.withColumn("doc_id", F.col("doc_id").cast("long"))
    named = texts.filter("doc_id is not null")
    found = repeated_strings(named)
    cut = F.arrow_udf(_cut, "struct<n_bytes:long,n_removed:long,n_spans:long,kept_sha256:string,kept:binary>").asNondeterministic()
    # Both joins of the texts go by id, so they share one shuffle; rows without an id need none.
    joined = named.join(found, named["doc_id"] == found["found_in"], "left").select("doc_id", "text", "start", "bits")
    rest = texts.filter("doc_id is null").select("doc_id", "text", F.lit(None).cast("binary").alias("start"), F.lit(None).cast("binary").alias("bits"))
    return joined.unionByName(rest).select("doc_id", cut(tb.as_bytes("text"), "start", "bits").alias("cut"))


def run_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 50-byte strings that an earlier one has, as sizes and a checksum."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    return drop_repeated_strings(docs).select("doc_id", "cut.n_bytes", "cut.n_removed", "cut.n_spans", "cut.kept_sha256")
