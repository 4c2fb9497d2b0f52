"""Bronze to silver for transactions: dedupe, validate, type, date and flag.

The order of the steps is part of the meaning: duplicates are removed
before validation, so an invalid first copy of an event hides a valid later
copy.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.functions.parsing import event_date_from_text, parse_amount, parse_event_time
from lakeshore.schemas import TRANSACTION_FIELDS

LANDED_COLUMNS = TRANSACTION_FIELDS + ["source_file", "line_no"]
SILVER_COLUMNS = ["id", "user_id", "category", "region", "amount", "event_type", "timestamp",
                  "event_date", "is_anomaly"]
REQUIRED_FIELDS = ["id", "user_id", "timestamp"]


def dedupe_first_landed(landed: DataFrame, key: str = "id") -> DataFrame:
    """One row per ``key`` (all null keys form one group): the copy with the smallest (source_file, line_no).

    Written as a min-of-struct aggregation rather than a window so that the
    shuffle carries one partially aggregated row per key and map task; a key
    holding a large share of the rows (such as the null-id group) never lands
    whole in a single task.
    """
    rest = [c for c in landed.columns if c not in (key, "source_file", "line_no")]
    first = F.min(F.struct("source_file", "line_no", *rest)).alias("_first")
    kept = landed.groupBy(key).agg(first)
    return kept.select(*[F.col(key) if c == key else F.col(f"_first.{c}").alias(c) for c in landed.columns])


def drop_incomplete(df: DataFrame, required: list[str] | None = None) -> DataFrame:
    """Keep rows whose required fields are all non-null (empty text counts as present)."""
    return df.dropna(how="any", subset=required or REQUIRED_FIELDS)


def coerce_amount(df: DataFrame, col: str = "amount") -> DataFrame:
    """Amount text to double; unreadable amounts become null."""
    return df.withColumn(col, parse_amount(col))


def keep_positive(df: DataFrame, col: str = "amount") -> DataFrame:
    """Keep rows with a parsed amount above zero."""
    return df.filter(F.col(col) > 0)


def derive_event_date(df: DataFrame, col: str = "timestamp", out: str | None = None) -> DataFrame:
    """Parse the event time text and add its UTC date; rows that do not parse keep null values."""
    out = out or col
    text = F.col(col)
    return (df.withColumn("_ts_text", text)
            .withColumn(out, parse_event_time("_ts_text"))
            .withColumn("event_date", event_date_from_text("_ts_text", out))
            .drop("_ts_text"))


def flag_threshold(df: DataFrame, col: str = "amount", limit: float = 3000.0, out: str = "is_anomaly") -> DataFrame:
    """One-sided flag: ``col`` strictly above ``limit`` (null stays null)."""
    return df.withColumn(out, F.col(col) > F.lit(limit))


def flag_sigma(df: DataFrame, col: str = "amount", k: float = 3.0, out: str = "is_anomaly") -> DataFrame:
    """Flag |x - mean| > k * sample std, with mean and std over all rows of ``df``.

    The statistics are one global aggregate, partially aggregated in every
    task, and enter the row expression as scalar subqueries, so the flagging
    itself is a map-only projection. With fewer than two rows, or a zero
    deviation, nothing is flagged.
    """
    stats = df.agg(F.struct(F.avg(col).alias("m"), F.stddev_samp(col).alias("s"))).scalar()
    mean, std = stats.getField("m"), stats.getField("s")
    flag = F.when((std.isNotNull()) & (std > 0), F.abs(F.col(col) - mean) > F.lit(k) * std)
    return df.withColumn(out, F.coalesce(flag, F.lit(False)))


def validate_kept(kept: DataFrame) -> DataFrame:
    """Steps after deduplication and before flagging: required fields, amount, positivity, time and date."""
    return (kept.transform(drop_incomplete)
            .transform(coerce_amount)
            .transform(keep_positive)
            .transform(derive_event_date))


def validated_transactions(landed: DataFrame) -> DataFrame:
    """Steps before flagging: dedupe, required fields, amount, positivity, time and date."""
    return validate_kept(dedupe_first_landed(landed))


def clean_transactions(landed: DataFrame, k: float = 3.0) -> DataFrame:
    """Silver transactions: one valid, typed, dated row per event id, flagged by a k-sigma rule.

    Silver columns missing from ``landed`` (see :func:`landed_columns_for`) are left out.
    """
    flagged = validated_transactions(landed).transform(flag_sigma, "amount", k)
    return flagged.select(*[c for c in SILVER_COLUMNS if c in flagged.columns])


# Landed columns every cleaning step reads: the dedupe order, the required fields and the amount.
CLEANING_INPUTS = ["id", "user_id", "amount", "timestamp", "source_file", "line_no"]


def landed_columns_for(silver_columns: list[str]) -> list[str]:
    """Landed columns to keep so that cleaning yields ``silver_columns``.

    Deduplication carries every column it is given through its shuffle, and
    the optimizer cannot prune inside that aggregate, so narrowing the input
    first is what keeps unused text out of the shuffle.
    """
    extra = [c for c in silver_columns if c in TRANSACTION_FIELDS and c not in CLEANING_INPUTS]
    return [c for c in LANDED_COLUMNS if c in CLEANING_INPUTS or c in extra]


def reject_reasons(landed: DataFrame, kept: DataFrame | None = None) -> DataFrame:
    """Every landed row that does not reach silver, with the first rule it breaks.

    Losing copies are found with an anti join on (source_file, line_no), a
    unique and evenly spread key, against the kept copies. Pass ``kept`` (the
    output of :func:`dedupe_first_landed`) to reuse a deduplication already done.
    """
    kept = kept if kept is not None else dedupe_first_landed(landed)
    losers = (landed.join(kept.select("source_file", "line_no"), ["source_file", "line_no"], "left_anti")
              .select("source_file", "line_no", "id", F.col("amount").alias("amount_text"),
                      F.lit("duplicate_id").alias("reason")))
    parsed = parse_amount("amount")
    missing = F.col("id").isNull() | F.col("user_id").isNull() | F.col("timestamp").isNull()
    reason = (F.when(missing, "missing_field")
              .when(parsed.isNull(), "bad_amount")
              .when(parsed <= 0, "non_positive_amount"))
    failed = (kept.select("source_file", "line_no", "id", F.col("amount").alias("amount_text"),
                          reason.alias("reason"))
              .filter(F.col("reason").isNotNull()))
    return losers.unionByName(failed)


def route_landed_rows(landed: DataFrame, k: float = 3.0, kept: DataFrame | None = None) -> DataFrame:
    """Every landed row once, routed to ``outcome`` 'silver' or 'quarantine', in a single plan.

    Silver rows carry the silver columns, quarantined rows their reason and
    amount text; both keep source_file and line_no. Silver, its three-sigma
    statistics and the losing copies all start from the deduplicated rows: pass
    them as ``kept``, stored, so that they are computed once.
    """
    kept = kept if kept is not None else dedupe_first_landed(landed)
    silver = (validate_kept(kept).transform(flag_sigma, "amount", k)
              .withColumn("amount_text", F.lit(None).cast("string"))
              .withColumn("reason", F.lit(None).cast("string"))
              .withColumn("outcome", F.lit("silver")))
    rejected = (reject_reasons(landed, kept)
                .withColumn("outcome", F.lit("quarantine")))
    return silver.unionByName(rejected, allowMissingColumns=True)


def stamp_time(df: DataFrame, name: str, at: datetime | None = None) -> DataFrame:
    """Add one audit time to every row: ``at``, or the query start time."""
    value = F.lit(at).cast("timestamp") if at is not None else F.current_timestamp()
    return df.withColumn(name, value)
