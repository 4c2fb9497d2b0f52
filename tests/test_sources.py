"""Landed CSV files: fixed text schema, exact values, file path and line numbers across splits."""

import os
import random

HEADER = "id,user_id,category,region,amount,event_type,timestamp"


def field(v):
    return "\\N" if v is None else '"' + v.replace('"', '""') + '"'


def write_files(root, files):
    expected = []
    for name, rows in files.items():
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as out:
            out.write(HEADER + "\n")
            for i, r in enumerate(rows):
                out.write(",".join(field(v) for v in r) + "\n")
                expected.append(tuple(r) + (name, i + 2))
    return expected


def made_up_rows(n, seed):
    rng = random.Random(seed)
    odd = [" 88.03 ", "", None, "1,250.00", 'say "hi"', "été ☃ 数据", "n/a", "$12.00"]
    rows = []
    for i in range(n):
        rows.append([f"id-{seed}-{i}", rng.choice(["user_0007", None, ""]), rng.choice(odd), "us-east",
                     rng.choice(odd + ["12.50"]), "purchase", "2026-01-01T00:00:00"])
    return rows


def test_market_fetch_documents(spark, scratch):
    import datetime as dt
    import json

    from lakeshore.sources.market_json import read_market_fetches

    # Made-up fetch documents with a null price, an accented name and a repeated asset.
    docs = [{"snapshot_id": 1, "fetched_at": "2026-01-02T18:55:34.821339Z",
             "coins": [{"id": "votemori", "symbol": "vote", "name": "Vøtémøri", "current_price": None,
                        "market_cap": 1.26e12, "total_volume": 6.0e10, "price_change_percentage_24h": -3.5,
                        "price_change_percentage_7d_in_currency": 1.0, "high_24h": 5.4, "low_24h": 5.2},
                       {"id": "votemori", "symbol": "VOTE", "name": "Vøtémøri", "current_price": 5.3}]},
            {"snapshot_id": 2, "fetched_at": "2026-01-02T19:00:00.000000Z", "coins": []}]
    for i, doc in enumerate(docs):
        folder = os.path.join(scratch, f"fetch-{i}")
        os.makedirs(folder)
        with open(os.path.join(folder, "coins.json"), "w", encoding="utf-8") as out:
            json.dump(doc, out, ensure_ascii=False)
    rows = read_market_fetches(spark, scratch).collect()
    assert len(rows) == 2
    assert {r.fetched_at for r in rows} == {dt.datetime(2026, 1, 2, 18, 55, 34, 821339)}
    assert sorted((r.symbol, r.current_price) for r in rows) == [("VOTE", 5.3), ("vote", None)]
    assert rows[0].name == "Vøtémøri"
