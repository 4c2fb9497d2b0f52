"""Readers for the raw inputs: stored tables, landed CSV files, broker records and market fetch documents."""

from lakeshore.sources.tables import read_table, read_table_stream
from lakeshore.sources.broker import broker_records, broker_stream, record_text
from lakeshore.sources.market_json import read_market_fetches

__all__ = [
    "broker_records",
    "broker_stream",
    "read_market_fetches",
    "read_table",
    "read_table_stream",
    "record_text",
]
