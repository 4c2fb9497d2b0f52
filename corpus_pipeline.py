"""From raw documents to packed training sequences, one written stage after the other.

Each stage takes the session, the documents that the stage before it kept, and
the folder of input tables. All but the last return rows with the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm import decontamination, harmonic_packing, line_dedup, ngram_join, quality_rules
from lakeshore.llm.byte_bpe import default_tokenizer
from lakeshore.llm.exchange import stored
from lakeshore.session import table_path


def reject_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that fail a quality rule."""
    return quality_rules.keep_good(docs)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take long passages and runs of three and more lines out of all documents but the first that has them.

    Documents of which nothing is left go; ``n_chars`` follows the new text.
    """
    cleaned = line_dedup.drop_repeated_lines(docs).filter("text is null or text <> '' or line_dedup.n_removed = 0")
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned.select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of every group of near duplicates."""
    return ngram_join.keep_first(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a text of the benchmark."""
    return decontamination.drop_leaked(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize what is left and pack it into sequences; one row for each piece, with its ids."""
    return harmonic_packing.pack_documents(docs, default_tokenizer())


STAGES = [
    ("quality rules", reject_low_quality),
    ("line dedup", cut_repeated_lines),
    ("near duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder; each stage's result is written before the next reads it."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus/{name.replace(' ', '_')}")
    return docs
