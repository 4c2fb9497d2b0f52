"""Whole texts as blocks of bytes, for vectorised work inside Spark tasks.

Spark hands a task Arrow batches of rows; a ``Block`` is a run of whole texts
from one batch, at most ``BLOCK_BYTES`` long unless a single text is longer.
Words are maximal runs of bytes other than space and the controls 9 to 13, so
every byte of a character outside ASCII belongs to a word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK_BYTES = 2 << 20

SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = np.uint64(0x9E3779B97F4A7C15)
_MASK = (1 << 64) - 1
_STEP = np.uint64(0xD6E8FEB86659FD93)
# A pseudo-random 64-bit value for every byte, so that texts hash by content and position.
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
_powers: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, at least ``n`` of each."""
    if len(_powers.get("up", ())) < n:
        size = max(n, BLOCK_BYTES + 1)
        inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
        for name, base in (("up", _BASE), ("down", inverse)):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (a bijection, so no new collisions)."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


@dataclass
class Block:
    """Whole texts: the row of the first, their bytes end to end, and where each begins (and the last ends)."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def text(self, i: int) -> bytes:
        return self.data[self.bounds[i]:self.bounds[i + 1]].tobytes()

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """Number of set flags (one for each byte) in each text."""
        return np.diff(np.searchsorted(np.flatnonzero(flags), self.bounds))


@dataclass
class Pieces:
    """Words or lines of a block: start and end byte, and the first piece of each text."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def owners(self) -> np.ndarray:
        """Index of the text that holds each piece."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a binary Arrow column into blocks of whole texts; a null text is an empty one."""
    if texts.null_count:
        texts = texts.fill_null(b"")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64 if pa.types.is_large_binary(texts.type) else np.int32)
    offsets = offsets[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1)
        yield Block(first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


def split_words(block: Block) -> Pieces:
    """The words of every text."""
    return split_pieces(block, SPACE[block.data])


def split_lines(block: Block) -> Pieces:
    """The non-empty lines of every text, without their line ends."""
    return split_pieces(block, block.data == 10)


def split_pieces(block: Block, gap: np.ndarray) -> Pieces:
    """The maximal runs of bytes that are not flagged in ``gap``, text by text."""
    inside = ~gap
    begins, closes = inside.copy(), inside.copy()
    begins[1:] &= gap[:-1]
    closes[:-1] &= gap[1:]
    edges = block.bounds[:-1][np.diff(block.bounds) > 0]
    begins[edges] = inside[edges]
    before = edges[1:] - 1
    closes[before] = inside[before]
    starts = np.flatnonzero(begins)
    return Pieces(starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, block.bounds))


def hash_pieces(data: np.ndarray, pieces: Pieces) -> np.ndarray:
    """A 64-bit hash of each piece's bytes; equal pieces hash alike wherever they stand."""
    return hash_runs(_BYTE_VALUES[data], pieces.starts, pieces.ends)


def hash_runs(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run of 64-bit values; equal runs hash alike wherever they stand."""
    up, down = _power_tables(len(values) + 1)
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * up[:len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def hash_windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for every run of ``size`` neighbouring pieces, by its first piece; texts are not told apart."""
    if len(hashes) < size:
        return np.zeros(0, dtype=np.uint64)
    out = hashes[:len(hashes) - size + 1].copy()
    for i in range(1, size):
        out *= _STEP
        out += hashes[i:len(hashes) - size + 1 + i]
    return mix(out)


def window_starts(bounds: np.ndarray, size: int) -> np.ndarray:
    """Flags for the pieces at which a run of ``size`` pieces within one text begins."""
    n = int(bounds[-1])
    ok = np.zeros(n + 1, dtype=np.int32)
    room = np.maximum(np.diff(bounds) - size + 1, 0)
    has = room > 0
    np.add.at(ok, bounds[:-1][has], 1)
    np.add.at(ok, (bounds[:-1] + room)[has], -1)
    return np.cumsum(ok[:-1]) > 0


def repeated(keys: np.ndarray) -> np.ndarray:
    """Flags for the keys that occur twice or more."""
    order = np.sort(keys)
    twice = order[1:][order[1:] == order[:-1]]
    return member(keys, twice[np.r_[True, twice[1:] != twice[:-1]]] if len(twice) else twice)


def member(keys: np.ndarray, among: np.ndarray) -> np.ndarray:
    """Flags for the keys found in the sorted array ``among``; a bit table spares most keys the search."""
    out = np.zeros(len(keys), dtype=bool)
    if not len(among) or not len(keys):
        return out
    bits = np.uint64(min(26, max(16, int(len(among)).bit_length() + 4)))
    table = np.zeros(1 << int(bits), dtype=bool)
    table[among >> (np.uint64(64) - bits)] = True
    maybe = np.flatnonzero(table[keys >> (np.uint64(64) - bits)])
    at = np.searchsorted(among, keys[maybe])
    at[at == len(among)] = 0
    out[maybe] = among[at] == keys[maybe]
    return out


def runs(sorted_keys: np.ndarray) -> np.ndarray:
    """First index of every run of equal values, and the length at the end."""
    if not len(sorted_keys):
        return np.zeros(1, dtype=np.int64)
    return np.r_[0, np.flatnonzero(sorted_keys[1:] != sorted_keys[:-1]) + 1, len(sorted_keys)]


def as_bytes(column: str | Column) -> Column:
    """A text column as UTF-8 bytes for the task side."""
    return (F.col(column) if isinstance(column, str) else column).cast("binary")


def measured(measure: Callable[[Block], dict[str, np.ndarray]], schema: str, text: str | Column = "text",
             limit: int = BLOCK_BYTES) -> Column:
    """A struct for every text; ``measure`` gives one array for each field of ``schema``.

    The function is marked so that the optimizer never evaluates it twice for one row.
    """
    names = [field.split()[0] for field in schema.split(",")]

    def evaluate(texts: pa.Array) -> pa.Array:
        parts = [measure(block) for block in blocks(texts, limit)]
        return pa.StructArray.from_arrays(
            [pa.concat_arrays([pa.array(p[n]) for p in parts]) for n in names], names=names)

    return F.arrow_udf(evaluate, f"struct<{schema}>".replace(" ", ":").replace(",:", ",")).asNondeterministic()(as_bytes(text))
