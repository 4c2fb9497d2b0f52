"""Broker messages to typed transaction rows, shared by the stream jobs and their batch checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.functions.parsing import decode_utf8, event_date_from_text, parse_event_json, parse_event_time
from lakeshore.schemas import TRANSACTION_FIELDS

STREAM_COLUMNS = ["id", "user_id", "category", "region", "amount", "event_type", "timestamp", "event_date",
                  "is_anomaly"]


def decode_messages(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Each broker record's JSON value as the seven transaction fields (timestamp still text).

    Malformed values give a row of nulls; ``keep`` lists record columns to carry along.
    """
    carried = [F.col(c) for c in (keep or [])]
    # inline() of a one-element array turns the parsed struct into columns through a generator. Filters
    # on those columns cannot be pushed below a generator, so each message is parsed once, not once
    # per field a later filter reads (JSON parsing is the dominant cost of every stream job).
    parsed = F.inline(F.array(parse_event_json(decode_utf8("value"))))
    return records.select(*carried, parsed).select(*carried, *TRANSACTION_FIELDS)


def enrich_events(decoded: DataFrame, limit: float = 3000.0) -> DataFrame:
    """Type the event time (UTC), add its date and flag amounts above ``limit``; no cleaning."""
    return (decoded.withColumn("_ts_text", F.col("timestamp"))
            .withColumn("timestamp", parse_event_time("_ts_text"))
            .withColumn("event_date", event_date_from_text("_ts_text", "timestamp"))
            .withColumn("is_anomaly", F.col("amount") > F.lit(limit))
            .drop("_ts_text"))


def stream_rows(records: DataFrame, limit: float = 3000.0, keep: list[str] | None = None) -> DataFrame:
    """Broker records to stream-table rows (plus any ``keep`` record columns)."""
    return enrich_events(decode_messages(records, keep), limit).select(*(keep or []), *STREAM_COLUMNS)


def to_event_messages(silver: DataFrame, topic: str = "transactions") -> DataFrame:
    """One JSON message per transaction: id, user_id, category, region, amount, event_type, ISO UTC timestamp.

    Nulls are written as JSON null so every message has the same seven fields.
    """
    iso = F.date_format(F.col("timestamp"), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    body = F.struct("id", "user_id", "category", "region", "amount", "event_type", iso.alias("timestamp"))
    return silver.select(F.lit(topic).alias("topic"), "id",
                         F.to_json(body, {"ignoreNullFields": "false"}).alias("value"))


def late_arrivals(rows_with_broker_time: DataFrame) -> DataFrame:
    """Rows whose broker arrival date is after their event date, by (event_date, arrival_date).

    Expects stream rows plus ``broker_ts``; the delay is broker time minus event time in seconds.
    """
    rows = (rows_with_broker_time
            .withColumn("arrival_date", F.to_date("broker_ts"))
            .filter(F.col("event_date").isNotNull() & (F.col("arrival_date") > F.col("event_date"))))
    delay = (F.unix_micros("broker_ts") - F.unix_micros("timestamp")) / 1e6
    return (rows.groupBy("event_date", "arrival_date")
            .agg(F.count(F.lit(1)).alias("late_rows"), F.max(delay).alias("max_delay_s")))
