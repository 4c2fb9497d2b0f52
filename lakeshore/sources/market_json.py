"""Landed market-data fetches: one JSON document per fetch, holding the page of assets.

Each file is an object ``{"snapshot_id": n, "fetched_at": "<ISO UTC time>", "coins": [...]}``
whose ``coins`` array holds the asset records as the market-data API returns
them. The reader turns every file into one feed row per asset, with the
fetch's id and time on each row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshore.operators.market import snapshot_top
from lakeshore.schemas import MARKET_FEED_SCHEMA

COIN_SCHEMA = T.StructType([f for f in MARKET_FEED_SCHEMA.fields if f.name not in ("snapshot_id", "fetched_at")])
FETCH_SCHEMA = T.StructType([
    T.StructField("snapshot_id", T.LongType()),
    T.StructField("fetched_at", T.StringType()),
    T.StructField("coins", T.ArrayType(COIN_SCHEMA)),
])


def read_market_fetches(spark: SparkSession, path: str) -> DataFrame:
    """Feed rows (the market_feed columns) from a folder of landed fetch documents.

    Files are read whole (a fetch is one page of at most a few hundred assets)
    and spread over tasks by file; the assets array is exploded in place.
    """
    fetches = (spark.read.schema(FETCH_SCHEMA).option("multiLine", "true").option("mode", "PERMISSIVE")
               .option("recursiveFileLookup", "true").json(path))
    coins = fetches.select("snapshot_id", F.col("fetched_at").try_cast("timestamp").alias("fetched_at"),
                           F.explode("coins").alias("c"))
    return coins.select("snapshot_id", "fetched_at", *[F.col(f"c.{f.name}").alias(f.name) for f in COIN_SCHEMA])


def top_by_market_cap(feed: DataFrame, top: int = 100) -> DataFrame:
    """The ``top`` largest assets of each fetch, as the API's market-cap-descending page would hold them."""
    return snapshot_top(feed, top)
