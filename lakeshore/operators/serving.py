"""Loading gold tables into keyed serving tables.

The serving tables have fixed decimal money columns, text keys of at most
64 characters and a primary key. Rows that such a table would reject are
reported instead of failing the load, and the upsert keeps one row per key.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshore.operators.transactions import DAILY_KEYS

MAX_TEXT = 64
MONEY_2 = T.DecimalType(18, 2)
MONEY_4 = T.DecimalType(18, 4)
# Largest magnitude that fits 16 digits before the decimal point.
MONEY_LIMIT = 10 ** 16


def _too_long(cols: list[str]) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.coalesce(F.char_length(c) > MAX_TEXT, F.lit(False))
    return cond


def _null_key(cols: list[str]) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond


def _overflows(schema: T.StructType, df: DataFrame) -> Column:
    """Whether a money value is too large for its column (or not a number at all)."""
    cond = F.lit(False)
    for field in schema.fields:
        if isinstance(field.dataType, T.DecimalType) and field.name in df.columns:
            cond = cond | (F.col(field.name).isNotNull() & F.col(field.name).try_cast(field.dataType).isNull())
    return cond


# Serving table layouts: column types, and the default for a column the input lacks
# ("now" is the load time of the run).
DAILY_SERVING_SCHEMA = T.StructType([
    T.StructField("event_date", T.DateType()), T.StructField("region", T.StringType()),
    T.StructField("category", T.StringType()), T.StructField("total_events", T.LongType()),
    T.StructField("total_revenue", MONEY_2), T.StructField("avg_order", MONEY_4),
    T.StructField("unique_users", T.LongType()), T.StructField("anomaly_count", T.LongType()),
    T.StructField("loaded_at", T.TimestampType()),
])
DAILY_SERVING_DEFAULTS = {"total_events": 0, "total_revenue": 0, "avg_order": 0, "unique_users": 0,
                          "anomaly_count": 0, "loaded_at": "now"}
PROFILE_SERVING_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()), T.StructField("total_orders", T.LongType()),
    T.StructField("lifetime_value", MONEY_2), T.StructField("avg_order", MONEY_4),
    T.StructField("last_seen", T.TimestampType()), T.StructField("is_churned", T.BooleanType()),
    T.StructField("updated_at", T.TimestampType()),
])
PROFILE_SERVING_DEFAULTS = {"total_orders": 0, "lifetime_value": 0, "avg_order": 0, "is_churned": False,
                            "updated_at": "now"}


def conform_serving(df: DataFrame, schema: T.StructType, defaults: dict, now: datetime,
                    stamp: tuple[str, ...] = ()) -> DataFrame:
    """Shape rows for a serving table: its columns in order, cast to its types, defaults where absent.

    Decimal columns round the value's decimal text half away from zero;
    columns named in ``stamp`` always get the load time ``now``.
    """
    cols = []
    for field in schema.fields:
        if field.name in stamp or (field.name not in df.columns and defaults.get(field.name) == "now"):
            value = F.lit(now).cast(T.TimestampType())
        elif field.name in df.columns:
            value = F.col(field.name).try_cast(field.dataType)
        else:
            value = F.lit(defaults.get(field.name)).cast(field.dataType)
        cols.append(value.alias(field.name))
    return df.select(*cols)


def _split(rows: DataFrame, reason: Column, schema: T.StructType, defaults: dict, now: datetime,
           stamp: str) -> tuple[DataFrame, DataFrame]:
    marked = rows.withColumn("reason", reason)
    loadable = conform_serving(marked.filter(F.col("reason").isNull()), schema, defaults, now, stamp=(stamp,))
    return loadable, marked.filter(F.col("reason").isNotNull())


def conform_daily(daily: DataFrame, loaded_at: datetime) -> tuple[DataFrame, DataFrame]:
    """Split daily gold rows into serving rows and rejected rows (null key, over-long text or too much money)."""
    reason = (F.when(_null_key(DAILY_KEYS), "null_key").when(_too_long(["region", "category"]), "over_length")
              .when(_overflows(DAILY_SERVING_SCHEMA, daily), "money_overflow"))
    return _split(daily, reason, DAILY_SERVING_SCHEMA, DAILY_SERVING_DEFAULTS, loaded_at, "loaded_at")


def conform_profiles(flagged: DataFrame, updated_at: datetime) -> tuple[DataFrame, DataFrame]:
    """Split churn-flagged profiles into serving rows and rejected rows (over-long user_id or too much money)."""
    reason = (F.when(_too_long(["user_id"]), "over_length")
              .when(_overflows(PROFILE_SERVING_SCHEMA, flagged), "money_overflow"))
    return _split(flagged, reason, PROFILE_SERVING_SCHEMA, PROFILE_SERVING_DEFAULTS, updated_at, "updated_at")


def upsert_by_key(target: DataFrame, updates: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key: update rows win whole, other target rows stay unchanged.

    An anti join drops replaced target rows, then the updates are appended;
    running it again with the same updates gives the same table.
    """
    kept = target.join(updates.select(*keys), keys, "left_anti")
    return kept.unionByName(updates.select(*target.columns))


PROFILE_VALUES = ["total_orders", "lifetime_value", "avg_order", "last_seen", "is_churned"]
# A profile has changed when one of these has; the mean follows from them.
_COMPARED = ["total_orders", "lifetime_value", "last_seen", "is_churned"]
HISTORY_COLUMNS = ["user_id", "version", *PROFILE_VALUES, "valid_from", "valid_to", "is_current"]


def first_versions(profiles: DataFrame) -> DataFrame:
    """Stored profiles as the start of a history: version 1 of each user, valid since it was updated."""
    return profiles.select("user_id", F.lit(1).alias("version"), *PROFILE_VALUES, F.col("updated_at").alias("valid_from"),
                           F.lit(None).cast("timestamp").alias("valid_to"), F.lit(True).alias("is_current"))


def add_versions(history: DataFrame, load: DataFrame, loaded_at: datetime) -> DataFrame:
    """The history after a load: changed users get a new version and their last one ends; all else stays.

    Null equals null when profiles are compared, so repeating a load changes
    nothing. Users who are not in the load keep their current version.
    """
    at = F.lit(loaded_at).cast("timestamp")
    compared = F.struct(*_COMPARED)
    current = history.filter("is_current").select("user_id", F.col("version").alias("_last"), compared.alias("_old"))
    changed = (load.join(current, "user_id", "left")
               .filter(F.col("_last").isNull() | ~compared.eqNullSafe(F.col("_old"))))
    new = changed.select("user_id", (F.coalesce("_last", F.lit(0)) + 1).alias("version"), *PROFILE_VALUES,
                         at.alias("valid_from"), F.lit(None).cast("timestamp").alias("valid_to"), F.lit(True).alias("is_current"))
    ended = changed.select("user_id", F.col("_last").alias("version"), F.lit(True).alias("_ended"))
    old = (history.join(ended, ["user_id", "version"], "left")
           .withColumn("valid_to", F.when(F.col("_ended"), at).otherwise(F.col("valid_to")))
           .withColumn("is_current", F.col("is_current") & F.col("_ended").isNull()))
    return old.select(*HISTORY_COLUMNS).unionByName(new)


def constraint_violations(df: DataFrame, table_name: str, keys: list[str], text_cols: list[str],
                          money_cols: list[str]) -> DataFrame:
    """Count rows a keyed serving table would reject: null keys, duplicate keys, long text, money overflow."""
    overflow = F.lit(False)
    for c in money_cols:
        overflow = overflow | F.coalesce(F.abs(F.round(F.col(c), 2)) >= F.lit(float(MONEY_LIMIT)), F.lit(False))
    per_key = (df.groupBy(*keys)
               .agg(F.count(F.lit(1)).alias("_n"),
                    F.count_if(_null_key(keys)).alias("_null"),
                    F.count_if(_too_long(text_cols)).alias("_long"),
                    F.count_if(overflow).alias("_over")))
    return per_key.agg(
        F.lit(table_name).alias("table_name"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows_count"),
        F.coalesce(F.sum("_null"), F.lit(0)).cast("long").alias("null_key_rows"),
        F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0)).cast("long").alias("duplicate_key_rows"),
        F.coalesce(F.sum("_long"), F.lit(0)).cast("long").alias("over_length_rows"),
        F.coalesce(F.sum("_over"), F.lit(0)).cast("long").alias("overflow_rows"))
