"""Broker records of the transactions topic.

With a Kafka connector on the classpath the records come from the broker;
otherwise a folder of stored records with the same columns (topic,
partition, offset, timestamp, value) stands in for the topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.functions.parsing import decode_utf8
from lakeshore.schemas import BROKER_RECORD_SCHEMA
from lakeshore.sources.tables import read_table, read_table_stream

RECORD_COLUMNS = [f.name for f in BROKER_RECORD_SCHEMA.fields]


def broker_stream(spark: SparkSession, *, brokers: str | None = None, topic: str = "transactions",
                  starting_offsets: str = "earliest", root: str | None = None,
                  table: str = "txn_messages", max_files_per_trigger: int | None = None,
                  folder: str | None = None, max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to ``topic`` on ``brokers``, or stream stored records of ``table`` under ``root`` (or in ``folder``)."""
    if brokers:
        raw = (spark.readStream.format("kafka")
               .option("kafka.bootstrap.servers", brokers)
               .option("subscribe", topic)
               .option("startingOffsets", starting_offsets)
               .option("failOnDataLoss", "true"))
        if max_offsets_per_trigger:
            raw = raw.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
        raw = raw.load()
        return raw.select(*RECORD_COLUMNS)
    return read_table_stream(spark, root, table, max_files_per_trigger, folder).filter(F.col("topic") == topic)


def broker_records(spark: SparkSession, root: str, table: str = "txn_messages", topic: str = "transactions") -> DataFrame:
    """All stored records of ``topic`` as a batch DataFrame."""
    return read_table(spark, root, table).filter(F.col("topic") == topic)


def record_text(records: DataFrame) -> DataFrame:
    """Each record with its value decoded as UTF-8 text, nothing parsed or dropped."""
    return records.select("topic", "partition", "offset", "timestamp",
                          decode_utf8("value").alias("value_text"))
