"""Byte-to-text decoding of record keys and values."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def decode_utf8(c) -> Column:
    """Decode binary as UTF-8.  Each maximal invalid byte subsequence becomes one
    U+FFFD; valid text (BOMs, line breaks, white space) is kept verbatim; null stays
    null.  A bare cast would keep malformed bytes, and ``decode`` would throw."""
    return F.make_valid_utf8(_col(c).cast("string"))


def is_valid_utf8(c) -> Column:
    """True when the bytes are well-formed UTF-8 (no overlong forms, surrogates,
    FE/FF bytes or truncated sequences); null for null input."""
    return F.is_valid_utf8(_col(c).cast("string"))


def byte_length(c) -> Column:
    """Length in bytes of a binary column (null stays null)."""
    return F.octet_length(_col(c))
