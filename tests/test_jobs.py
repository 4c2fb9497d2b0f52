"""End-to-end jobs over landed CSV files: scheduled ETL, medallion layers and incremental landing."""

import datetime as dt
import os

from lakeshore.operators import cleaning, transactions
from lakeshore.plans import medallion
from tests.test_sources import made_up_rows, write_files


def landed_files(scratch):
    files = {f"landing/transactions/dt=2026-01-0{d}/batch-000-00000{d}.csv": made_up_rows(40 + d, d)
             for d in range(1, 5)}
    for name, rows in files.items():
        for i, r in enumerate(rows):
            r[4] = f"{(i * 37) % 500 + 1}.25" if i % 7 else r[4]
            r[6] = f"2026-01-0{1 + i % 4}T0{i % 10}:00:00"
    expected = write_files(scratch, files)
    return files, expected


def test_incremental_landing_reads_each_file_once(spark, scratch):
    staged = os.path.join(scratch, "staged")
    files, expected = landed_files(staged)
    inbox = os.path.join(scratch, "inbox")
    bronze, ckpt = os.path.join(scratch, "bronze"), os.path.join(scratch, "ckpt")
    names = sorted(files)
    for wave in (names[:2], [], names[2:]):
        for name in wave:
            os.makedirs(os.path.dirname(os.path.join(inbox, name)), exist_ok=True)
            os.rename(os.path.join(staged, name), os.path.join(inbox, name))
        medallion.ingest_new_files(spark, os.path.join(inbox, "landing"), bronze, ckpt, source_root=inbox,
                                   max_files_per_trigger=1)
    got = sorted(map(tuple, medallion.read_bronze(spark, bronze).collect()), key=str)
    assert got == sorted(expected, key=str)


def test_incremental_refresh_equals_a_full_recompute_and_reruns_cleanly(spark, scratch):
    from pyspark.sql import functions as F

    from tests.test_cleaning import LANDED, row

    old = [row("a", "10", ts="2026-01-20T10:00:00", f="dt=2026-01-20/b1.csv", line=2),
           row("b", "-5", ts="2026-01-21T10:00:00", f="dt=2026-01-21/b2.csv", line=2),
           row(None, "7", ts="2026-01-21T11:00:00", f="dt=2026-01-21/b2.csv", line=3),
           row("c", "30", ts="2026-01-22T10:00:00", f="dt=2026-01-22/b3.csv", line=2, region="eu-central")]
    new = [row("a", "99", ts="2026-01-20T10:00:00", f="dt=2026-01-25/b4.csv", line=2),   # repeat: old copy wins
           row("b", "50", ts="2026-01-21T10:00:00", f="dt=2026-01-25/b4.csv", line=3),   # invalid first copy hides it
           row(None, "8", ts="2026-01-26T00:00:00", f="dt=2026-01-26/b5.csv", line=2),   # null ids already taken
           row("d", "40", ts="2026-01-22T09:00:00", f="dt=2026-01-26/b5.csv", line=3),   # late row, old date
           row("e", "60", ts="not-a-time", f="dt=2026-01-26/b5.csv", line=4),            # null date is touched
           row("f", "70", ts="2026-01-26T08:00:00", f="dt=2026-01-26/b5.csv", line=5)]
    all_rows = spark.createDataFrame(old + new, LANDED)
    state, daily = os.path.join(scratch, "state"), os.path.join(scratch, "daily")
    medallion.seed_daily_state(spark, spark.createDataFrame(old, LANDED), state, daily)
    first = medallion.refresh_from_state(spark, spark.createDataFrame(new, LANDED), state, daily, run=1)
    got = sorted(map(tuple, first.collect()), key=str)
    again = medallion.refresh_from_state(spark, spark.createDataFrame(new, LANDED), state, daily, run=1)
    assert sorted(map(tuple, again.collect()), key=str) == got

    full = transactions.daily_events(cleaning.clean_transactions(all_rows))
    touched_dates = {None, dt.date(2026, 1, 22), dt.date(2026, 1, 26)}
    want = sorted((tuple(r) for r in full.collect() if r.event_date in touched_dates), key=str)
    assert got == want
    assert spark.read.parquet(os.path.join(state, "first_copies")).filter(F.col("id") == "a").count() == 1


def test_command_line_batch_etl(spark, scratch, capsys):
    import json

    from lakeshore.__main__ import main

    landed_files(scratch)
    assert main(["batch-etl", "--landing", os.path.join(scratch, "landing"), "--landing-root", scratch,
                 "--out", os.path.join(scratch, "gold")]) == 0
    summary = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert summary["daily_rows"] == spark.read.parquet(os.path.join(scratch, "gold", "daily")).count()


def test_command_line_market_silver(spark, scratch, data_root, capsys):
    from lakeshore.__main__ import main

    out = os.path.join(scratch, "market_silver")
    assert main(["market-silver", "--tables", os.path.join(data_root, "sf0.001"), "--out", out]) == 0
    written = spark.read.parquet(out)
    assert "snapshot_date" in written.columns and written.count() > 0
    assert written.select("snapshot_id", "id").distinct().count() == written.count()
