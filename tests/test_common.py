"""Skew-safe ranking helpers against brute force."""

import random

import pandas as pd
from pyspark.sql import functions as F

from lakeshore.operators.common import top_k_per_group, with_global_rank


def test_top_k_per_group_matches_brute_force(spark):
    rng = random.Random(7)
    # One hot group holds most rows; values repeat so ties matter.
    rows = [("hot" if rng.random() < 0.6 else f"g{rng.randint(0, 9)}", f"id{i:05d}", float(rng.randint(0, 50)))
            for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, id string, v double")
    got = top_k_per_group(df, ["g"], [F.desc("v"), F.asc("id")], 7).toPandas()
    pdf = pd.DataFrame(rows, columns=["g", "id", "v"]).sort_values(["g", "v", "id"], ascending=[True, False, True])
    pdf["rank"] = pdf.groupby("g").cumcount() + 1
    want = pdf[pdf["rank"] <= 7]
    key = ["g", "rank"]
    pd.testing.assert_frame_equal(got.sort_values(key).reset_index(drop=True)[["g", "id", "v", "rank"]],
                                  want.sort_values(key).reset_index(drop=True)[["g", "id", "v", "rank"]],
                                  check_dtype=False)


def test_global_rank_matches_brute_force(spark):
    rng = random.Random(3)
    rows = [(f"r{i:04d}", float(rng.randint(0, 100))) for i in range(500)]
    df = spark.createDataFrame(rows, "k string, v double").repartition(7)
    got = with_global_rank(df, [F.desc("v"), F.asc("k")]).toPandas().sort_values("rank")
    want = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert list(got["k"]) == [k for k, _ in want]
    assert list(got["rank"]) == list(range(1, 501))
