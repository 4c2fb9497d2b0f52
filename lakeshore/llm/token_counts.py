"""Token counts from a finite-state transducer compiled from a byte-level BPE vocabulary.

The transducer reads a word byte by byte. Its state holds every vocabulary
entry that may be under way, each with the token before it and the tokens
counted up to there; a transition carries the change in the number of tokens.
Only one way to end a token at each byte agrees with the merges, so the states
are deterministic. They are compiled as texts first need them.

A word's end takes the transducer back to its start, so whatever state a word
is entered from, its effect is a constant. The state maps of all words
therefore compose into sums, taken for a whole block by one prefix scan.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm import text_blocks as tb
from lakeshore.llm.byte_bpe import ByteBpe, default_tokenizer, load
from lakeshore.session import table_path

LIMIT_TOKENS = 512
# A worker starts a new table when it holds so many states, which bounds its memory; counts don't depend on it.
MAX_STATES = 100_000
TOKEN_BLOCK_BYTES = 8 << 20
_SHIFT = 128  # added to a transition's change in tokens, so that it fits a byte


class Transducer:
    """States are tuples of (vocabulary node, token before it, tokens up to there less those counted now)."""

    def __init__(self, bpe: ByteBpe):
        self.words = {i: bpe.by_word.decode_single_token_bytes(i) for i in range(bpe.n_plain)}
        self.ids = {word: i for i, word in self.words.items()}
        self.children: list[dict[int, int]] = [{}]
        self.token = [-1]
        for i, word in self.words.items():
            node = 0
            for b in word:
                if b not in self.children[node]:
                    self.children[node][b] = len(self.children)
                    self.children.append({})
                    self.token.append(-1)
                node = self.children[node][b]
            self.token[node] = i
        self.reset()

    def reset(self) -> None:
        start = ((0, -1, 0),)
        self.states, self.keys = {start: 0}, [start]
        self.neighbours: dict[tuple[int, int], bool] = {}
        self.column = np.full(256, -1, dtype=np.int64)
        self.table = np.full((1024, 32), -1, dtype=np.int32)

    def _merge(self, text: bytes) -> list[int]:
        """The ids of a few bytes, by the merges alone."""
        parts = [bytes([b]) for b in text]
        while len(parts) > 1:
            rank, i = min((self.ids.get(a + b, 1 << 30), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == 1 << 30:
                break
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return [self.ids[p] for p in parts]

    def _may_follow(self, before: int, token: int) -> bool:
        """Whether the merges leave these two tokens side by side."""
        pair = (before, token)
        if pair not in self.neighbours:
            text = (self.words[before] if before >= 0 else b"") + self.words[token]
            self.neighbours[pair] = self._merge(text) == [t for t in pair if t >= 0]
        return self.neighbours[pair]

    def _compile(self, state: int, byte: int) -> int:
        """The transition from ``state`` on ``byte``: next state and change in tokens, in one number."""
        under_way, ended = [], None
        for node, before, so_far in self.keys[state]:
            child = self.children[node].get(byte)
            if child is None:
                continue
            if ended is None and self.token[child] >= 0 and self._may_follow(before, self.token[child]):
                ended = (self.token[child], so_far + 1)
            if self.children[child]:
                under_way.append((child, before, so_far))
        token, change = ended
        key = (*((node, before, n - change) for node, before, n in under_way), (0, token, 0))
        if key not in self.states:
            self.states[key] = len(self.keys)
            self.keys.append(key)
        return self.states[key] << 8 | change + _SHIFT

    def _fill(self, states: np.ndarray, data: np.ndarray) -> None:
        for pair in np.unique(states << 8 | data).tolist():
            state, byte = pair >> 8, pair & 255
            value = self._compile(state, byte)
            if len(self.keys) > len(self.table):
                self.table = np.r_[self.table, np.full_like(self.table, -1)]
            self.table[state, self.column[byte]] = value

    def counts(self, data: np.ndarray, words: tb.Pieces) -> np.ndarray:
        """Tokens of each word; all words advance by a byte at a time."""
        if len(self.keys) > MAX_STATES:
            self.reset()
        for byte in np.flatnonzero(np.bincount(data, minlength=256) > 0):
            if self.column[byte] < 0:
                self.column[byte] = self.column.max() + 1
        while self.column.max() >= self.table.shape[1]:
            self.table = np.c_[self.table, np.full((len(self.table), 32), -1, dtype=np.int32)]
        lengths = words.ends - words.starts
        order = np.argsort(-lengths, kind="stable")
        starts, lengths = words.starts[order], lengths[order]
        state, total = np.zeros(len(order), dtype=np.int64), np.zeros(len(order), dtype=np.int64)
        for i, n in enumerate(np.searchsorted(-lengths, -np.arange(int(lengths[0]) if len(lengths) else 0), side="left")):
            here = data[starts[:n] + i]
            step = self.table[state[:n], self.column[here]]
            new = step < 0
            if new.any():
                self._fill(state[:n][new], here[new].astype(np.int64))
                step = self.table[state[:n], self.column[here]]
            state[:n] = step >> 8
            total[:n] += (step & 255) - _SHIFT
        out = np.empty_like(total)
        out[order] = total
        return out


@lru_cache(maxsize=1)
def _transducer(path: str) -> Transducer:
    return Transducer(load(path))


def count_block(path: str, block: tb.Block) -> np.ndarray:
    """Tokens of each text of a block, as the tokenizers library counts them."""
    bpe = load(path)

    def by_library(texts: list[bytes]) -> list[int]:
        return [len(x.ids) for x in bpe.library.encode_batch_fast([x.decode() for x in texts], add_special_tokens=False)]

    if bpe.by_word is None:
        return np.array(by_library([block.text(i) for i in range(len(block))]))
    words = bpe.words(block)
    _, first, which = np.unique(tb.hash_pieces(block.data, words), return_index=True, return_inverse=True)
    different = tb.Pieces(words.starts[first], words.ends[first], words.bounds)
    total = np.r_[0, np.cumsum(_transducer(path).counts(block.data, different)[which])]
    counts = np.diff(total[words.bounds])
    if bpe.has_special(block):
        # Special tokens are not made by merges, so the texts that hold one are left to the library.
        special = [i for i in range(len(block)) if any(x in block.text(i) for x in bpe.special)]
        counts[special] = by_library([block.text(i) for i in special])
    return counts


def count_tokens(docs: DataFrame, tokenizer: str, result: str = "tokens") -> DataFrame:
    """``docs`` with a struct named by ``result``: n_bytes (UTF-8) and n_tokens, without begin, end or padding.

    Null and empty texts have none. Strings of special tokens inside a text
    count as the library counts them by default. Each row stands for itself. A
    column already named like ``result`` is an error.
    """
    if result in docs.columns:
        raise ValueError(f"the documents have a column {result}; pass another name as result")
    def measure(block: tb.Block) -> dict[str, np.ndarray]:
        return {"n_bytes": np.diff(block.bounds), "n_tokens": count_block(tokenizer, block)}
    return docs.withColumn(result, tb.measured(measure, "n_bytes long, n_tokens long", limit=TOKEN_BLOCK_BYTES))


def run_token_counts(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than 512 tokens."""
    docs = spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text")
    return count_tokens(docs, tokenizer or default_tokenizer()).select(
        "doc_id", "tokens.*", (F.col("tokens.n_tokens") > LIMIT_TOKENS).alias("over_limit"))
