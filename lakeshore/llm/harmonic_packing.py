"""Harmonic packing of tokenized documents into fixed-length training sequences.

Lengths fall into classes by the reciprocals of the capacity: a piece of class
j is at most one j-th of a sequence, and exactly j of them fill one. Every task
fills the sequences of each class by itself, so packing needs no shuffle and no
exchange between workers. A document's rest that would leave much padding in its
class is cut, so that its first part fills a slot of the next class exactly.
What is left in open sequences at the end of a task is laid end to end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm import text_blocks as tb
from lakeshore.llm.byte_bpe import default_tokenizer, load
from lakeshore.session import table_path

CAPACITY = 2048
END_ID = 1
# A piece may go into its class uncut when that class's full sequences are filled to this share.
FILL_PERCENT = 98
# Texts tokenized together: more of them share more words.
TOKEN_BLOCK_BYTES = 8 << 20

Piece = tuple[int, int, int]  # document, first id, number of ids


def cut_lengths(length: int, capacity: int = CAPACITY, fill_percent: int = FILL_PERCENT) -> list[tuple[int, int]]:
    """(class, length) of the pieces of a document of ``length`` ids."""
    out = [(1, capacity)] * (length // capacity)
    rest = length % capacity
    while rest:
        k = capacity // rest
        if 100 * rest * k >= fill_percent * capacity:
            out.append((k, rest))
            break
        out.append((k + 1, capacity // (k + 1)))
        rest -= capacity // (k + 1)
    return out


class Packer:
    """The open sequences of one task. ``add`` and ``finish`` give rows of closed ones."""

    def __init__(self, first_sequence: int, capacity: int = CAPACITY):
        self.next, self.capacity = first_sequence, capacity
        self.open: dict[int, list[tuple]] = {}

    def _close(self, pieces: list[tuple]) -> Iterator[tuple]:
        offset = 0
        for key, start, ids, doc_tokens in pieces:
            yield key, start, len(ids), doc_tokens, self.next, offset, ids.tobytes()
            offset += len(ids)
        self.next += 1

    def add(self, key, ids: np.ndarray) -> Iterator[tuple]:
        start = 0
        for k, length in cut_lengths(len(ids), self.capacity):
            held = self.open.setdefault(k, [])
            held.append((key, start, ids[start:start + length].copy(), len(ids)))
            start += length
            if len(held) == k:
                yield from self._close(self.open.pop(k))

    def finish(self) -> Iterator[tuple]:
        """Lay the pieces of open sequences end to end; the last ones get lengths that need no padding (powers of two)."""
        left = [p for _, held in sorted(self.open.items()) for p in held]
        total, self.open = sum(len(p[2]) for p in left), {}
        while total:
            room = self.capacity if total >= self.capacity else 1 << (total.bit_length() - 1)
            total -= room
            taken = []
            while room:
                key, start, ids, doc_tokens = left.pop(0)
                taken.append((key, start, ids[:room], doc_tokens))
                if len(ids) > room:
                    left.insert(0, (key, start + room, ids[room:], doc_tokens))
                room -= len(taken[-1][2])
            yield from self._close(taken)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """One row for each piece: doc_id, start, length, doc_tokens, sequence_id, offset and ids (uint32, little-endian).

    Every document ends with ``end_id``, so a null or empty text is that one
    id. Rows are packed one by one: repeated rows are packed as often as they
    occur, and null ids are kept. ``tokenizer`` is the path of a tokenizer file
    that every worker can read.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
    schema = f"doc_id {kind}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"

    def task(batches):
        bpe = load(tokenizer)
        packer = Packer(TaskContext.get().partitionId() << 40, capacity)
        type_ = None

        def table(rows):
            columns = list(zip(*rows))
            types = [type_, *[pa.int64()] * 5, pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(c, type=t) for c, t in zip(columns, types)], names=names)

        for batch in batches:
            type_ = batch.column("doc_id").type
            keys = batch.column("doc_id").to_pylist()
            for block in tb.blocks(batch.column("text"), TOKEN_BLOCK_BYTES):
                ids, bounds = bpe.encode(block)
                rows = [row for i in range(len(block)) for row in packer.add(
                    keys[block.first + i], np.r_[ids[bounds[i]:bounds[i + 1]], np.uint32(end_id)])]
                if rows:
                    yield table(rows)
        rows = list(packer.finish())
        if rows:
            yield table(rows)

    return docs.select("doc_id", tb.as_bytes("text").alias("text")).mapInArrow(task, schema)


def run_packing(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens: where each piece lies, with a checksum of its ids."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    return with_checksums(pack_documents(docs, tokenizer or default_tokenizer()))


def with_checksums(pieces: DataFrame) -> DataFrame:
    """The place of every piece and the CRC-32 of its ids in place of the ids themselves."""
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
