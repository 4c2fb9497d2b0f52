"""Parsing of landed text and broker payloads into typed columns.

All parsers are built-in Spark expressions (regular expressions, casts,
``try_parse_json``), so they run inside whole-stage code generation and never
raise on bad input: unreadable values become null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeshore.schemas import MESSAGE_SCHEMA

# A plain decimal number: optional sign, digits, optional point and digits, optional exponent.
AMOUNT_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"
# Event time text: YYYY-MM-DD, then T or one space, then HH:MM:SS with up to six fraction digits.
EVENT_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"
_EDGE_SPACE = r"^\s+|\s+$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_amount(text: str | Column) -> Column:
    """Amount text to double: trimmed plain decimals only; NaN, infinities, symbols and separators give null."""
    trimmed = F.regexp_replace(_col(text), _EDGE_SPACE, "")
    value = F.when(trimmed.rlike(AMOUNT_PATTERN), trimmed.try_cast("double"))
    return F.when(F.abs(value) != F.lit(float("inf")), value)


def parse_event_time(text: str | Column) -> Column:
    """Naive ISO event time read as UTC; any other text gives null (the row is kept)."""
    t = _col(text)
    # The explicit zone suffix makes the cast independent of the session time zone.
    as_utc = F.concat(F.regexp_replace(t, " ", "T"), F.lit("Z"))
    return F.when(t.rlike(EVENT_TIME_PATTERN), as_utc.try_cast("timestamp"))


def event_date_from_text(text: str | Column, parsed: str | Column) -> Column:
    """UTC calendar date of a naive UTC time: the date part of its text, when the time parsed."""
    return F.when(_col(parsed).isNotNull(), F.to_date(F.substring(_col(text), 1, 10)))


def decode_utf8(value: str | Column) -> Column:
    """Message bytes as text; invalid UTF-8 sequences become U+FFFD."""
    return F.make_valid_utf8(_col(value).cast("string"))


def parse_event_json(text: str | Column) -> Column:
    """Broker JSON text to a struct of the seven transaction fields.

    A field that is missing, JSON null or of the wrong kind (a quoted amount, a
    number as id) is null on its own. Text that is not exactly one JSON object
    (truncated, plain words, an array, anything after the object, an object
    that repeats a key) gives null in every field. Blanks around the object are
    fine.
    """
    # Inside an array with a closing mark, whatever follows the object shows: it is a further element or an error.
    # The mark is the text's own hash, which the text can't contain to pass itself off as complete.
    mark = F.xxhash64(_col(text)).cast("string")
    whole = F.try_parse_json(F.concat(F.lit("["), _col(text), F.lit(',"'), mark, F.lit('"]')))

    def field(value: Column, name: str, kind: str) -> Column:
        found = F.try_variant_get(value, f"$[0].{name}", "variant")
        is_kind = F.schema_of_variant(found).rlike("^STRING$" if kind == "string" else "^(BIGINT|DECIMAL|DOUBLE|FLOAT)")
        return F.when(is_kind, F.try_variant_get(found, "$", kind)).alias(name)

    def fields(value: Column) -> Column:
        one_object = (F.schema_of_variant(F.try_variant_get(value, "$[0]", "variant")).startswith("OBJECT")
                      & (F.try_variant_get(value, "$[1]", "string") == mark)
                      & F.try_variant_get(value, "$[2]", "variant").isNull())
        return F.when(one_object, F.struct(*[field(value, f.name, f.dataType.simpleString()) for f in MESSAGE_SCHEMA.fields]))

    # The lambda binds the parsed text, so that each message is parsed once for all its fields.
    return F.transform(F.array(whole), fields)[0]
