"""Quality rules as a bitmask ledger.

Every rule is evaluated once per document. The ledger keeps the measurements
and one integer whose bits name the rules that failed, so that any policy (a
named, versioned choice of rules) and any ablation of it is bit arithmetic on
the ledger and never reads the texts again.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm import text_blocks as tb
from lakeshore.session import table_path

SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", dtype=np.uint8))
LETTERS = np.array([chr(b).isalpha() and b < 128 or b >= 0xC0 for b in range(256)])
CAPITALS = np.array([65 <= b <= 90 for b in range(256)])

MEASURES = {
    "n_words": "words", "word_chars": "characters inside words", "n_symbols": "characters of #*$%&|<>",
    "n_dup_lines": "lines equal to an earlier line", "n_repeat_words": "words inside repeated three-word windows",
    "n_lines": "lines with a word", "n_letters": "letters", "n_capitals": "capitals A-Z", "n_marks": "exclamation marks",
}

# Bit of each rule in ``failed`` and the condition under which a document fails it.
RULES: dict[str, str] = {
    "too_short": "n_words < 50",
    "repeated_windows": "100 * n_repeat_words > 50 * n_words",
    "symbol_heavy": "10 * n_symbols > n_words",
    "duplicate_lines": "n_lines >= 4 and 100 * n_dup_lines > 30 * n_lines",
    "odd_word_length": "word_chars < 2 * n_words or word_chars > 15 * n_words",
    "few_letters": "100 * n_letters < 70 * word_chars",
    "shouting": "n_letters > 0 and 100 * n_capitals > 40 * n_letters",
    "exclamations": "10 * n_marks > n_words",
}


@dataclass(frozen=True)
class Policy:
    """A versioned choice of rules; a document is kept when it fails none of them."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(1 << list(RULES).index(r) for r in self.rules)


BASE_POLICY = Policy("base-1", ("too_short", "repeated_windows"))
DEFAULT_POLICY = Policy("clean-1", tuple(RULES))


def measure(block: tb.Block) -> dict[str, np.ndarray]:
    """Every measurement of each text of a block."""
    words, n = tb.split_words(block), len(block)
    owners = words.owners()
    windows = tb.hash_windows(tb.hash_pieces(block.data, words), 3)
    starts = np.flatnonzero(tb.window_starts(words.bounds, 3))
    again = starts[tb.repeated(tb.mix(windows[starts] + owners[starts].astype(np.uint64)))]
    covered = np.zeros(len(owners), dtype=bool)
    for i in range(3):
        covered[again + i] = True
    lines = tb.split_lines(block)
    with_word = np.searchsorted(words.starts, lines.ends) > np.searchsorted(words.starts, lines.starts)
    line_owners = lines.owners()[with_word]
    n_lines = np.bincount(line_owners, minlength=n)
    _, first = np.unique(tb.mix(tb.hash_pieces(block.data, lines)[with_word] + line_owners.astype(np.uint64)),
                         return_index=True)
    return {
        "n_words": np.diff(words.bounds),
        "word_chars": block.per_text(~tb.SPACE[block.data] & ((block.data & 0xC0) != 0x80)),
        "n_symbols": block.per_text(SYMBOLS[block.data]),
        "n_dup_lines": n_lines - np.bincount(line_owners[first], minlength=n),
        "n_repeat_words": np.bincount(owners[covered], minlength=n),
        "n_lines": n_lines,
        "n_letters": block.per_text(LETTERS[block.data]),
        "n_capitals": block.per_text(CAPITALS[block.data]),
        "n_marks": block.per_text(block.data == 33),
    }


def failure_bits(measured: str) -> Column:
    """One bit for each failed rule, in the order of ``RULES``, from a struct of measurements."""
    def on(rule: str) -> str:
        return re.sub(r"\b(" + "|".join(MEASURES) + r")\b", rf"{measured}.\1", rule)

    bits = [F.when(F.expr(on(rule)), F.lit(1 << i).cast("long")).otherwise(F.lit(0).cast("long"))
            for i, rule in enumerate(RULES.values())]
    total = bits[0]
    for b in bits[1:]:
        total = total.bitwiseOR(b)
    return total


def ledger(docs: DataFrame) -> DataFrame:
    """``docs`` with the structs ``ledger`` (measurements) and ``failed`` (bits) added.

    A null or empty text has only zero measurements and fails ``too_short``.
    Rows are judged one by one, so repeated rows, null ids and further columns
    stay as they are.
    """
    measured = docs.withColumn("ledger", tb.measured(measure, ", ".join(f"{m} long" for m in MEASURES)))
    return measured.withColumn("failed", failure_bits("ledger"))


def passes(policy: Policy, failed: str = "failed") -> Column:
    """Whether a ledger row fails none of the policy's rules."""
    return F.col(failed).bitwiseAND(F.lit(policy.mask)) == 0


def ablation(rows: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """For each rule of a policy: documents that fail it, and those that would be kept without it.

    Rows are first counted by failure bits (at most two to the number of
    rules), so the ledger is read once however many rules there are.
    """
    counted = rows.groupBy("failed").agg(F.count(F.lit(1)).alias("n"))
    per_rule = F.explode(F.array(*[
        F.struct(F.lit(r).alias("rule"), F.lit(1 << list(RULES).index(r)).cast("long").alias("bit"))
        for r in policy.rules])).alias("r")
    hit = F.col("failed").bitwiseAND(F.lit(policy.mask))
    return (counted.select("failed", "n", per_rule)
            .groupBy(F.lit(policy.version).alias("policy"), F.col("r.rule").alias("rule"))
            .agg(F.sum(F.when(F.col("failed").bitwiseAND(F.col("r.bit")) != 0, F.col("n")).otherwise(0)).alias("n_failed"),
                 F.sum(F.when(hit == F.col("r.bit"), F.col("n")).otherwise(0)).alias("n_only_this_rule")))


def keep_good(docs: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The rows of ``docs`` that pass the policy, with their columns unchanged."""
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    return ledger(docs.select(row, "text")).filter(passes(policy)).select("row.*")


def run_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document: measurements, failure bits, the base verdict and the default policy's verdict."""
    rows = ledger(spark.read.parquet(table_path(folder, "documents")))
    return rows.select("doc_id", *[f"ledger.{m}" for m in list(MEASURES)[:5]],
                       (~passes(BASE_POLICY)).alias("base_failed"), passes(DEFAULT_POLICY).alias("kept"),
                       "failed", F.lit(DEFAULT_POLICY.version).alias("policy"))
