"""Decoding of raw feed bytes, which are usually UTF-8 and occasionally cp1252."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    decode,
    is_valid_utf8,
    make_valid_utf8,
    translate,
    when,
)

# cp1252 differs from ISO-8859-1 only in bytes 0x80 to 0x9F, five of which are undefined.
_DIFFERING_BYTES = bytes(range(0x80, 0xA0))
_AS_LATIN1 = _DIFFERING_BYTES.decode("latin-1")
_AS_CP1252 = _DIFFERING_BYTES.decode("cp1252", errors="replace")


def is_utf8(raw: Column) -> Column:
    return is_valid_utf8(raw.cast("string"))


def decode_utf8(raw: Column) -> Column:
    """Decode as UTF-8, replacing each maximal invalid subpart with U+FFFD."""
    return make_valid_utf8(raw.cast("string"))


def decode_cp1252(raw: Column) -> Column:
    """Decode as cp1252, which Spark's ``decode`` does not support. Undefined bytes become U+FFFD."""
    text = decode(raw, "ISO-8859-1")
    return when(
        text.rlike(r"[\x80-\x9F]"), translate(text, _AS_LATIN1, _AS_CP1252)
    ).otherwise(text)
