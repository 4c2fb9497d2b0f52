"""Command-line entry for scheduled runs: ``python -m lakeshore <job> [options]``.

The same module works under ``spark-submit`` (pass this file as the
application). Every job reads its inputs from the given locations, writes
its outputs to ``--out``, and prints a one-line JSON summary.

Jobs
----
batch-etl      landed CSV files -> silver, daily (one folder per event_date) and users tables
medallion      stored landed table -> bronze, silver, gold and report tables
market-silver  stored market feed -> market silver partitioned by fetch date
ingest-stream  broker topic (Kafka, or a folder of stored records) -> stream table, runs until stopped
"""

from __future__ import annotations

import argparse
import json
import sys

from lakeshore.session import build_session


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="lakeshore")
    jobs = parser.add_subparsers(dest="job", required=True)

    etl = jobs.add_parser("batch-etl", help="landed CSV files to silver and gold tables")
    etl.add_argument("--landing", required=True, help="folder of landed CSV files")
    etl.add_argument("--landing-root", default=None, help="prefix removed from file paths in source_file")
    etl.add_argument("--out", required=True, help="gold folder")

    med = jobs.add_parser("medallion", help="bronze, silver, gold and report from the stored landed table")
    med.add_argument("--tables", required=True, help="folder holding txn_landed.parquet")
    med.add_argument("--out", required=True)

    mkt = jobs.add_parser("market-silver", help="market silver from the stored feed")
    mkt.add_argument("--tables", required=True, help="folder holding market_feed.parquet")
    mkt.add_argument("--out", required=True)

    ing = jobs.add_parser("ingest-stream", help="broker JSON to the date-partitioned stream table")
    ing.add_argument("--brokers", default=None, help="Kafka bootstrap servers; omit to stream stored records")
    ing.add_argument("--records", default=None, help="folder of stored broker records when no Kafka is used")
    ing.add_argument("--topic", default="transactions")
    ing.add_argument("--table", required=True)
    ing.add_argument("--checkpoint", required=True)
    ing.add_argument("--trigger", default="30 seconds")
    ing.add_argument("--available-now", action="store_true", help="process what is there, then stop")
    return parser


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = build_session(f"lakeshore-{args.job}")
    summary: dict = {"job": args.job}
    if args.job == "batch-etl":
        from lakeshore.plans.medallion import batch_etl
        from lakeshore.sources.landed import read_landed_csv

        result = batch_etl(spark, read_landed_csv(spark, args.landing, args.landing_root), args.out)
        summary.update(daily_rows=result.daily_rows, user_rows=result.user_rows)
    elif args.job == "medallion":
        from lakeshore.plans.medallion import medallion_run
        from lakeshore.sources.tables import read_table

        result = medallion_run(spark, read_table(spark, args.tables, "txn_landed"), args.out)
        summary.update(layers={r.layer: r.rows_count for r in result.layer_counts.collect()})
    elif args.job == "market-silver":
        from lakeshore.plans.market import silver, write_market_silver

        write_market_silver(silver(spark, args.tables), args.out)
        summary.update(out=args.out)
    elif args.job == "ingest-stream":
        from lakeshore.sources.broker import broker_stream
        from lakeshore.streaming.jobs import ingest_stream
        from lakeshore.streaming.sinks import finish

        records = broker_stream(spark, brokers=args.brokers, topic=args.topic, folder=args.records)
        query = ingest_stream(records, args.table, args.checkpoint, processing_time=args.trigger,
                              available_now=args.available_now)
        finish(query)
        summary.update(table=args.table)
    print(json.dumps(summary))
    return 0


if __name__ == "__main__":
    sys.exit(main())
