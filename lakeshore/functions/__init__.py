"""Column expressions shared by batch and streaming operators."""

from lakeshore.functions.parsing import (
    decode_utf8,
    event_date_from_text,
    parse_amount,
    parse_event_json,
    parse_event_time,
)
from lakeshore.functions.market import cap_tier, direction_label, tier_order

__all__ = [
    "cap_tier",
    "decode_utf8",
    "direction_label",
    "event_date_from_text",
    "parse_amount",
    "parse_event_json",
    "parse_event_time",
    "tier_order",
]
