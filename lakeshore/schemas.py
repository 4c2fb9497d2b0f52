"""Explicit schemas for every input; nothing is inferred at read time."""

from pyspark.sql import types as T

TRANSACTION_FIELDS = ["id", "user_id", "category", "region", "amount", "event_type", "timestamp"]

# Landed CSV rows: every field as text, plus where the row came from.
LANDED_CSV_SCHEMA = T.StructType([T.StructField(name, T.StringType()) for name in TRANSACTION_FIELDS])
LANDED_SCHEMA = T.StructType(
    LANDED_CSV_SCHEMA.fields
    + [T.StructField("source_file", T.StringType()), T.StructField("line_no", T.LongType())]
)

# The JSON object carried by each broker message.
MESSAGE_SCHEMA = T.StructType([
    T.StructField(name, T.DoubleType() if name == "amount" else T.StringType())
    for name in TRANSACTION_FIELDS
])

# A broker record as exposed by a Kafka source (key and headers are unused).
BROKER_RECORD_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("value", T.BinaryType()),
])

# Rows of the stream table: typed, dated and flagged, one per message.
STREAM_ROW_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("event_date", T.DateType()),
    T.StructField("is_anomaly", T.BooleanType()),
])

MARKET_FEED_SCHEMA = T.StructType([
    T.StructField("snapshot_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("id", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("current_price", T.DoubleType()),
    T.StructField("market_cap", T.DoubleType()),
    T.StructField("total_volume", T.DoubleType()),
    T.StructField("price_change_percentage_24h", T.DoubleType()),
    T.StructField("price_change_percentage_7d_in_currency", T.DoubleType()),
    T.StructField("high_24h", T.DoubleType()),
    T.StructField("low_24h", T.DoubleType()),
])

BATCH_LOG_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("job", T.StringType()),
    T.StructField("epoch_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("latency_s", T.DoubleType()),
    T.StructField("rows_in", T.LongType()),
    T.StructField("rows_written", T.LongType()),
    T.StructField("failed_tasks", T.LongType()),
    T.StructField("status", T.StringType()),
])

CONSUMER_OFFSETS_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("group_id", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("end_offset", T.LongType()),
    T.StructField("committed_offset", T.LongType()),
])

# The keyed serving table of user profiles.
PROFILE_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("total_orders", T.LongType()),
    T.StructField("lifetime_value", T.DecimalType(18, 2)),
    T.StructField("avg_order", T.DecimalType(18, 4)),
    T.StructField("last_seen", T.TimestampType()),
    T.StructField("is_churned", T.BooleanType()),
    T.StructField("updated_at", T.TimestampType()),
])

TABLE_SCHEMAS = {
    "txn_landed": LANDED_SCHEMA,
    "txn_messages": BROKER_RECORD_SCHEMA,
    "market_feed": MARKET_FEED_SCHEMA,
    "batch_log": BATCH_LOG_SCHEMA,
    "consumer_offsets": CONSUMER_OFFSETS_SCHEMA,
    "profile_store": PROFILE_SCHEMA,
}
