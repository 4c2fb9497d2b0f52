"""Batch jobs over landed transactions: the scheduled ETL, the full medallion run and incremental refreshes."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lakeshore.operators import cleaning, transactions
from lakeshore.operators.transactions import DAILY_COLUMNS, DEFAULT_AS_OF
from lakeshore.session import run_dir, use_utc
from lakeshore.sources.landed import read_landed_csv, read_landed_csv_stream
from lakeshore.sources.tables import read_table
from lakeshore.plans.tables import write_layer, write_partitioned
from lakeshore.streaming.jobs import landed_file_stream
from lakeshore.streaming.sinks import EPOCH_COLUMN, finish, read_epoch_table, write_epoch


@dataclass
class BatchEtlResult:
    daily: DataFrame
    users: DataFrame
    daily_rows: int
    user_rows: int


def batch_etl(spark: SparkSession, landed: DataFrame, gold: str) -> BatchEtlResult:
    """Landed rows to silver, then the daily table (one folder per event_date) and the users table.

    Silver is written once and both gold tables read it back, so the
    deduplication shuffle runs once. Both gold tables are replaced, so a rerun
    over the same landed files gives the same tables. Row counts are observed
    while the tables are written, not counted by another scan.
    """
    use_utc(spark)
    silver_path = f"{gold}/_silver"
    cleaning.clean_transactions(landed).write.mode("overwrite").parquet(silver_path)
    silver = spark.read.parquet(silver_path)
    daily_seen, users_seen = Observation("daily_rows"), Observation("user_rows")
    rows = F.count(F.lit(1)).alias("rows")
    write_partitioned(transactions.daily_events(silver).observe(daily_seen, rows), f"{gold}/daily", "event_date")
    write_layer(transactions.user_profiles(silver).observe(users_seen, rows), f"{gold}/users")
    daily = spark.read.parquet(f"{gold}/daily").select(*DAILY_COLUMNS)
    users = spark.read.parquet(f"{gold}/users")
    return BatchEtlResult(daily, users, int(daily_seen.get["rows"]), int(users_seen.get["rows"]))


def run_batch_etl_csv(spark: SparkSession, landing: str, source_root: str | None = None) -> DataFrame:
    """The scheduled job over a folder of landed CSV files; returns the daily table."""
    gold = f"{run_dir(spark, 'batch_etl')}/gold"
    return batch_etl(spark, read_landed_csv(spark, landing, source_root), gold).daily


@dataclass
class MedallionResult:
    bronze: DataFrame
    silver: DataFrame
    gold_daily: DataFrame
    gold_users: DataFrame
    revenue_by_region: DataFrame
    churn: DataFrame
    top_spenders: DataFrame
    layer_counts: DataFrame


def medallion_run(spark: SparkSession, landed: DataFrame, out: str, as_of: datetime = DEFAULT_AS_OF,
                  now: datetime | None = None) -> MedallionResult:
    """Bronze, silver and gold layers with the report: revenue by region, churn and top spenders.

    Bronze carries one ingestion time, silver one processing time; every layer
    is written and the next one reads it back, which also cuts the lineage.
    The report tables (revenue by region, churn count, top three spenders,
    rows per layer with silver anomalies) are written under ``<out>/report``.
    """
    use_utc(spark)
    now = now or datetime.now(timezone.utc)
    cleaning.stamp_time(landed, "_ingested_at", now).write.mode("overwrite").parquet(f"{out}/bronze")
    bronze = spark.read.parquet(f"{out}/bronze")
    silver_rows = cleaning.clean_transactions(bronze.drop("_ingested_at"))
    cleaning.stamp_time(silver_rows, "_processed_at", now).write.mode("overwrite").parquet(f"{out}/silver")
    silver = spark.read.parquet(f"{out}/silver")
    transactions.daily_purchases(silver).write.mode("overwrite").parquet(f"{out}/gold/daily")
    profiles = transactions.flag_churn(transactions.user_profiles(silver), as_of)
    profiles.write.mode("overwrite").parquet(f"{out}/gold/users")
    gold_daily = spark.read.parquet(f"{out}/gold/daily").select(*DAILY_COLUMNS)
    gold_users = spark.read.parquet(f"{out}/gold/users")
    report = {
        "revenue_by_region": transactions.revenue_by_region(gold_daily),
        "churn": transactions.churn_summary(gold_users),
        "top_spenders": transactions.top_spenders(gold_users, 3),
        "layer_counts": transactions.layer_counts(bronze, silver, gold_daily, gold_users),
    }
    for name, table in report.items():
        write_layer(table, f"{out}/report/{name}")
    return MedallionResult(
        bronze=bronze, silver=silver, gold_daily=gold_daily, gold_users=gold_users,
        **{name: spark.read.parquet(f"{out}/report/{name}") for name in report},
    )


def run_medallion(spark: SparkSession, root: str) -> DataFrame:
    """The medallion run over the stored landed table; returns the gold daily purchases table."""
    result = medallion_run(spark, read_table(spark, root, "txn_landed"), run_dir(spark, "medallion_run"))
    return result.gold_daily


def landing_date(source_file_col: str = "source_file"):
    """The dt= landing date in a landed file's path."""
    return F.to_date(F.regexp_extract(F.col(source_file_col), r"dt=([0-9]{4}-[0-9]{2}-[0-9]{2})", 1))


def _overwrite_days(daily: DataFrame, daily_table: str) -> None:
    # Aggregated rows per date are bounded (regions x categories), so clustering the write by date is safe.
    (daily.repartition("event_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("event_date").parquet(daily_table))


def seed_daily_state(spark: SparkSession, landed: DataFrame, state: str, daily_table: str) -> None:
    """Start the incremental daily job from the files landed so far.

    Keeps two tables under ``state``: ``first_copies`` (the first landed copy
    of every id, valid or not; it decides which later copies are repeats) and
    ``silver`` (validated rows before flagging, partitioned by event_date so
    a refresh reads only the dates it touches), and writes the daily table.
    """
    use_utc(spark)
    write_epoch(cleaning.dedupe_first_landed(landed), 0, f"{state}/first_copies", [])
    _append_silver(spark, state, 0)
    silver = cleaning.flag_sigma(read_epoch_table(spark, f"{state}/silver"), "amount", 3.0)
    _overwrite_days(transactions.daily_events(silver), daily_table)


def _append_silver(spark: SparkSession, state: str, run: int) -> DataFrame:
    """Validate this run's first copies (read back, not recomputed) into silver; returns them."""
    copies = spark.read.parquet(f"{state}/first_copies").filter(F.col(EPOCH_COLUMN) == run).drop(EPOCH_COLUMN)
    write_epoch(cleaning.validate_kept(copies), run, f"{state}/silver", ["event_date"])
    return spark.read.parquet(f"{state}/silver").filter(F.col(EPOCH_COLUMN) == run)


def refresh_from_state(spark: SparkSession, new_landed: DataFrame, state: str, daily_table: str,
                       run: int) -> DataFrame:
    """Fold newly landed files into the daily job's state and refresh only the dates they touch.

    ``new_landed`` holds only the new files, which land after every file
    already folded in, so an id seen before keeps its earlier copy. Work is
    proportional to the new files: they are deduplicated among themselves,
    anti-joined on id against the ids seen so far (a one-column read), and
    their valid rows appended to silver. The three-sigma statistics come from
    silver's amount column; the daily rows are recomputed for the touched
    dates from those dates' silver partitions only. ``run`` numbers the
    refresh: rerunning a failed refresh with the same number replaces its own
    partial writes. Returns the daily table's rows for the touched dates.
    """
    use_utc(spark)
    seen = (spark.read.parquet(f"{state}/first_copies").filter(F.col(EPOCH_COLUMN) != run)
            .select(F.col("id").alias("_seen_id")))
    candidates = cleaning.dedupe_first_landed(new_landed)
    fresh = candidates.join(seen, candidates["id"].eqNullSafe(seen["_seen_id"]), "left_anti")
    write_epoch(fresh, run, f"{state}/first_copies", [])
    added = _append_silver(spark, state, run)
    # The calendar bounds the touched dates, and as constants they prune the partitions that are read.
    dates = [r["event_date"] for r in added.select("event_date").distinct().collect()]
    touched = F.col("event_date").isin([d for d in dates if d is not None])
    if None in dates:
        touched = touched | F.col("event_date").isNull()
    silver = cleaning.flag_sigma(read_epoch_table(spark, f"{state}/silver"), "amount", 3.0)
    _overwrite_days(transactions.daily_events(silver.filter(touched)), daily_table)
    table = spark.read.parquet(daily_table).select(*DAILY_COLUMNS)
    return table.filter(touched)


def run_refresh_touched_days(spark: SparkSession, root: str, since: str = "2026-01-25") -> DataFrame:
    """Seed the daily job with the files landed before ``since``, then fold in the rest and refresh."""
    landed = read_table(spark, root, "txn_landed")
    out = run_dir(spark, "refresh_touched_days")
    is_new = landing_date() >= F.lit(since).cast("date")
    seed_daily_state(spark, landed.filter(~is_new), f"{out}/state", f"{out}/daily")
    return refresh_from_state(spark, landed.filter(is_new), f"{out}/state", f"{out}/daily", run=1)


def ingest_new_files(spark: SparkSession, landing: str, bronze: str, checkpoint: str,
                     source_root: str | None = None, max_files_per_trigger: int | None = None) -> None:
    """One run of the incremental landing: process files not seen by earlier runs, append to bronze."""
    files = read_landed_csv_stream(spark, landing, max_files_per_trigger)
    finish(landed_file_stream(files, bronze, checkpoint, source_root=source_root, available_now=True))


def read_bronze(spark: SparkSession, bronze: str) -> DataFrame:
    return read_epoch_table(spark, bronze).select(*cleaning.LANDED_COLUMNS)
