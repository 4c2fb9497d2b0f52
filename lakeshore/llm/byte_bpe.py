"""Token ids of whole texts for byte-level BPE tokenizers, one distinct word at a time.

The tokenizer's file says how texts are split into words before merging, and a
word's ids don't depend on its neighbours. So a block of texts is split with
array operations, each distinct word is encoded once, and the ids are put back
in order. Texts with special strings, and tokenizers of another kind, go through
the tokenizers library itself.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from lakeshore.llm import text_blocks as tb

SPACE, LETTER, NUMBER, OTHER, UNKNOWN = range(5)
CONTRACTIONS = ("s", "t", "m", "d", "re", "ve", "ll")


def default_tokenizer() -> str:
    """The byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _byte_letters() -> dict[str, int]:
    """The printable characters by which byte-level vocabularies write the 256 bytes."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class ByteBpe:
    """A tokenizer file, loaded once in each Python worker (see ``load``)."""

    def __init__(self, path: str):
        self.library = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            config = json.load(file)
        self.special = [t["content"].encode() for t in config["added_tokens"]]
        self.classes = np.full(0x110000, UNKNOWN, dtype=np.uint8)
        self.by_word = self._merges_by_id(config)

    def _merges_by_id(self, config: dict) -> tiktoken.Encoding | None:
        """An encoder for words parted by NUL, if ids follow the order of merges; else None."""
        splitter, model = config["pre_tokenizer"] or {}, config["model"]
        plain = (splitter.get("type") == "ByteLevel" and splitter.get("use_regex", True) and not splitter["add_prefix_space"]
                 and config["normalizer"] is None and model["type"] == "BPE" and not model.get("ignore_merges"))
        if not plain:
            return None
        letters = _byte_letters()
        added = {t["content"] for t in config["added_tokens"]}
        ranks = {bytes(letters[c] for c in word): i for word, i in model["vocab"].items() if word not in added}
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        order = [model["vocab"]["".join(m)] for m in pairs]
        if order != sorted(order) or len(set(order)) != len(order) or len(ranks) != len(order) + 256:
            return None
        self.nul, self.n_plain = ranks[b"\0"], len(ranks)
        return tiktoken.Encoding("words", pat_str=r"[^\x00]+|\x00", mergeable_ranks=ranks, special_tokens={})

    def _class_of(self, points: np.ndarray) -> np.ndarray:
        """Letter, number, space or other for each code point, as the tokenizer's own splitter sees it."""
        unknown = np.unique(points[self.classes[points] == UNKNOWN])
        for point in unknown:
            c = chr(point)
            joins = [len(self.library.pre_tokenizer.pre_tokenize_str(x + c)) == 1 for x in ("a", "1", "!")]
            self.classes[point] = (LETTER, NUMBER, OTHER)[joins.index(True)] if any(joins) else SPACE
        return self.classes[points]

    def words(self, block: tb.Block) -> tb.Pieces:
        """Where the words begin into which the tokenizer splits each text."""
        data = block.data
        at = np.flatnonzero((data & 0xC0) != 0x80)  # first byte of every character
        lead = data[at]
        points = lead.astype(np.int32)
        wide = np.flatnonzero(lead >= 0x80)
        if len(wide):
            padded = np.r_[data, np.zeros(3, np.uint8)]
            b = [padded[at[wide] + i].astype(np.int32) for i in range(4)]
            points[wide] = np.select(
                [b[0] < 0xE0, b[0] < 0xF0],
                [(b[0] & 31) << 6 | b[1] & 63, (b[0] & 15) << 12 | (b[1] & 63) << 6 | b[2] & 63],
                (b[0] & 7) << 18 | (b[1] & 63) << 12 | (b[2] & 63) << 6 | b[3] & 63)
        kind = self._class_of(points)
        n = len(at)
        head = np.zeros(n + 1, dtype=bool)  # first character of a text
        head[np.searchsorted(at, block.bounds)] = True
        gap = kind == SPACE
        begin = np.ones(n, dtype=bool)
        begin[1:] = kind[1:] != kind[:-1]
        # A single blank before a word belongs to it; the last space of a longer run stands apart from the run.
        begin[1:] &= gap[1:] | (lead[:-1] != 32)
        begin[:-1] |= gap[:-1] & ~gap[1:] & ~head[1:-1]
        begin |= head[:-1]
        quotes = np.flatnonzero((lead == 39) & begin)
        if len(quotes):
            text = np.r_[points, np.zeros(3, np.int32)]
            ends = np.r_[head, np.ones(3, dtype=bool)]
            for tail in CONTRACTIONS:
                fits = np.ones(len(quotes), dtype=bool)
                for i, c in enumerate(tail, 1):
                    fits &= (text[quotes + i] == ord(c)) & ~ends[quotes + i]
                found = quotes[fits]
                begin[found + 1] = False
                after = found + 1 + len(tail)
                begin[after[after < n]] = True
        starts = at[begin]
        return tb.Pieces(starts, np.r_[starts[1:], len(data)][:len(starts)], np.searchsorted(starts, block.bounds))

    def has_special(self, block: tb.Block) -> bool:
        """Whether the string of a special token stands anywhere in the block."""
        raw = block.data.tobytes()
        return any(s in raw for s in self.special)

    def encode(self, block: tb.Block) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end (uint32), and where each text's ids begin (and the last end)."""
        raw = block.data.tobytes()
        if self.by_word is None or b"\0" in raw or self.has_special(block):
            whole = self.library.encode_batch_fast([block.text(i).decode() for i in range(len(block))], add_special_tokens=False)
            lists = [np.array(x.ids, dtype=np.uint32) for x in whole]
            return np.concatenate(lists), np.r_[0, np.cumsum([len(x) for x in lists])]
        if not raw:
            return np.zeros(0, np.uint32), np.zeros(len(block) + 1, np.int64)
        words = self.words(block)
        _, first, which = np.unique(tb.hash_pieces(block.data, words), return_index=True, return_inverse=True)
        pool = self.by_word.encode_to_numpy("\0".join([raw[a:b].decode() for a, b in zip(words.starts[first].tolist(), words.ends[first].tolist())]))
        cuts = np.flatnonzero(pool == self.nul)
        begins, ends = np.r_[0, cuts + 1], np.r_[cuts, len(pool)]
        lengths = (ends - begins)[which]
        total = np.r_[0, np.cumsum(lengths)]
        ids = pool[np.repeat(begins[which] - total[:-1], lengths) + np.arange(total[-1])]
        return ids.astype(np.uint32), total[words.bounds]


@lru_cache(maxsize=2)
def load(path: str) -> ByteBpe:
    return ByteBpe(path)
