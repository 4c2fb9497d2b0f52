"""Parsing of landed text and broker payloads."""

import datetime as dt

from tests.helpers import python_operators

from lakeshore.functions.parsing import parse_amount, parse_event_json, parse_event_time


def test_amount_text(spark):
    cases = [(" 88.03 ", 88.03), ("-5", -5.0), ("1e3", 1000.0), ("+2.5", 2.5), ("0", 0.0), ("n/a", None),
             ("", None), ("NaN", None), ("Infinity", None), ("$12.00", None), ("1,250.00", None), (None, None),
             ("1e400", None), ("12.", None), ("\t7.5\n", 7.5)]
    df = spark.createDataFrame([(t,) for t, _ in cases], "t string")
    got = [r.a for r in df.select(parse_amount("t").alias("a")).collect()]
    assert got == [want for _, want in cases]


def test_event_time_text(spark):
    cases = [
        ("2026-01-11T00:05:00", dt.datetime(2026, 1, 11, 0, 5)),
        ("2026-01-11 00:05:00.123456", dt.datetime(2026, 1, 11, 0, 5, 0, 123456)),
        ("2026-01-11T00:05:00.5", dt.datetime(2026, 1, 11, 0, 5, 0, 500000)),
        ("11/01/2026 00:05", None), ("not-a-time", None), ("2026-02-30T00:00:00", None),
        ("2026-01-11T00:05:00.1234567", None), ("2026-01-11  00:05:00", None), (None, None),
    ]
    df = spark.createDataFrame([(t,) for t, _ in cases], "t string")
    got = [r.ts for r in df.select(parse_event_time("t").alias("ts")).collect()]
    assert got == [want for _, want in cases]


def test_event_json(spark):
    # Made-up broker payloads, including deliberately broken ones.
    values = ['{"id":"a","user_id":"u1","amount":12.5,"timestamp":"2026-01-01T00:00:00"}',
              '{"id":"b","amount":"12.5"}', '{"id":"c","user_id":null}', '{"id":"d","user_id":"u',
              'ping', '[1, 2]', '{"id":"e"} trailing', '{"id":"f","amount":NaN}', '{"id":"g","extra":1}']
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select(parse_event_json("v").alias("m")).select("m.*").collect()
    assert (rows[0].id, rows[0].user_id, rows[0].amount) == ("a", "u1", 12.5)
    assert (rows[1].id, rows[1].amount) == ("b", None)
    assert (rows[2].id, rows[2].user_id) == ("c", None)
    for broken in rows[3:7]:
        assert all(v is None for v in broken)
    assert rows[7].id is None
    assert rows[8].id == "g"


def test_bad_utf8_is_replaced(spark):
    from lakeshore.functions.parsing import decode_utf8

    df = spark.createDataFrame([(bytearray(b"ab\xffc"),)], "b binary")
    assert df.select(decode_utf8("b").alias("s")).first().s == "ab�c"


def test_no_python_udfs_in_parsing(spark):
    df = spark.createDataFrame([("1.5", "2026-01-01T00:00:00", '{"id":"a"}')], "a string, t string, j string")
    assert python_operators(df.select(parse_amount("a"), parse_event_time("t"), parse_event_json("j"))) == []


def _amount_rule(text):
    """The amount rule in plain Python: trimmed plain decimal, finite, else None."""
    import math
    import re

    if text is None:
        return None
    trimmed = text.strip(" \t\n\r\f\v")
    if not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?", trimmed):
        return None
    value = float(trimmed)
    return value if math.isfinite(value) else None


def test_amount_parser_agrees_with_the_rule_on_generated_text(spark):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    alphabet = st.sampled_from(list("0123456789.+-eE ,$\t"))
    words = st.sampled_from(["NaN", "inf", "-Infinity", "n/a", "", " 88.03 ", "1e400", "$12.00", "1,250.00"])
    texts = st.lists(st.one_of(st.none(), st.text(alphabet, max_size=12), words,
                               st.decimals(allow_nan=False, allow_infinity=False).map(str)), min_size=1, max_size=60)

    @settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
    @given(texts)
    def check(batch):
        df = spark.createDataFrame([(t,) for t in batch], "t string")
        got = [r.a for r in df.select(parse_amount("t").alias("a")).collect()]
        assert got == [_amount_rule(t) for t in batch]

    check()


def test_decoder_takes_exactly_one_object_and_each_field_by_kind(spark):
    # Messages made up for this test.
    from lakeshore.functions.parsing import parse_event_json

    whole = {'{"id":"a","amount":1}\n': ("a", 1.0), ' {"id":"a","amount":12.5} ': ("a", 12.5), '{"id":"a","amount":"3"}': ("a", None),
             '{"id":5,"amount":1e3}': (None, 1000.0), '{"id":true,"amount":null}': (None, None), '{"id":{"x":1},"amount":2}': (None, 2.0)}
    broken = ['{"id":"a"} {"id":"b"}', '{"id":"a"},"end"] junk', '{"id":"a"} junk}', "{'id':'x'}", '{"id":"a"', '["id"]', "ping", "", '{"id":"a"},{"id":"b"}', None,
              '{"id":"a","id":"b"}']
    df = spark.createDataFrame([(t,) for t in [*whole, *broken]], "t string").select("t", parse_event_json("t").alias("r"))
    got = {r.t: r.r for r in df.collect()}
    assert {t: (got[t].id, got[t].amount) for t in whole} == whole
    assert all(got[t] is None or not any(got[t]) for t in broken)
