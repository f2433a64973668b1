"""The 5-byte frame in front of every topic record: magic byte, schema id, payload."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HEADER_BYTES = 5


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def magic(value: Column | str) -> Column:
    """First byte as 0..255; null for a null or empty value."""
    v = _col(value)
    return F.when(F.octet_length(v) >= 1,
                  F.ascii(F.decode(F.substring(v, 1, 1), "ISO-8859-1"))).cast("int")


def schema_id(value: Column | str) -> Column:
    """Bytes 2 to 5 as a big-endian signed 32-bit integer; null if fewer than 5 bytes."""
    v = _col(value)
    unsigned = F.conv(F.hex(F.substring(v, 2, 4)), 16, 10).cast("long")
    signed = F.when(unsigned >= F.lit(2 ** 31), unsigned - F.lit(2 ** 32)).otherwise(unsigned)
    return F.when(F.octet_length(v) >= HEADER_BYTES, signed.cast("int"))


def payload(value: Column | str) -> Column:
    """The bytes after the header: empty for 5 bytes or fewer, null for null."""
    v = _col(value)
    return F.when(v.isNotNull(), F.substring(v, HEADER_BYTES + 1, 2 ** 31 - 1))
