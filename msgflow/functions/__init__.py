"""Column-level building blocks.  Every function returns a Spark Column built from
built-in expressions, so it stays inside whole-stage codegen and works unchanged on
batch and streaming DataFrames."""

from msgflow.functions.text import decode_utf8, is_valid_utf8, byte_length
from msgflow.functions.timefmt import iso8601_zoned, millis_instant
from msgflow.functions.jsonfn import (
    payload_reason,
    payload_accepted,
    envelope,
    data_text,
    single_line,
    stamp_text_of,
)
from msgflow.functions.ids import stable_doc_id, bulk_action_line

__all__ = [
    "decode_utf8",
    "is_valid_utf8",
    "byte_length",
    "iso8601_zoned",
    "millis_instant",
    "payload_reason",
    "payload_accepted",
    "envelope",
    "data_text",
    "single_line",
    "stamp_text_of",
    "stable_doc_id",
    "bulk_action_line",
]
