"""Table movement: mirroring a partitioned table and publishing messages."""

from __future__ import annotations

from pyspark.sql import DataFrame


def mirror_table(rows: DataFrame, destination: str, by: list[str], fmt: str = "parquet") -> None:
    """Copy a table's rows to another location (any Hadoop file system URI), laid out by the columns ``by``.

    The destination is replaced, so copying again after the source grew gives
    an equal copy, never a doubled one. The copy is a distributed read and
    write; nothing passes through the driver.
    """
    (rows.write.format(fmt).mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy(*by).save(destination))


def publish_messages(messages: DataFrame, *, brokers: str | None = None, topic: str = "transactions",
                     folder: str | None = None) -> None:
    """Publish (topic, id, value) rows: to Kafka with acks=all and 3 retries, or to a message folder.

    Without a key the broker spreads messages over partitions. The Kafka
    writer delivers at least once; the folder form is for offline runs.
    """
    if brokers:
        (messages.selectExpr("value").write.format("kafka")
         .option("kafka.bootstrap.servers", brokers)
         .option("topic", topic)
         .option("kafka.acks", "all")
         .option("kafka.retries", "3")
         .save())
        return
    messages.write.mode("overwrite").parquet(folder)


def write_layer(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Replace a bronze, silver or gold table."""
    df.write.format(fmt).mode("overwrite").save(path)


def write_partitioned(df: DataFrame, path: str, by: str = "event_date", fmt: str = "parquet") -> None:
    """Replace a whole table laid out one folder per value of ``by``.

    Rows are clustered by the partition column first, so each folder gets few
    files; use this for aggregated tables whose rows per value are bounded.
    """
    df.repartition(by).write.format(fmt).mode("overwrite").option("partitionOverwriteMode", "static") \
        .partitionBy(by).save(path)
