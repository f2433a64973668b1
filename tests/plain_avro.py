"""A plain-Python Avro reader for flat records, used only to check the Spark codec."""

from __future__ import annotations

import json
import struct


class Truncated(Exception):
    pass


def _varint(buf: bytes, pos: int) -> tuple[int, int]:
    raw, shift = 0, 0
    for j in range(10):
        if pos >= len(buf):
            raise Truncated
        b = buf[pos]
        pos += 1
        raw |= (b & 0x7F) << shift
        shift += 7
        if b < 0x80:
            raw &= (1 << 64) - 1
            value = (raw >> 1) ^ -(raw & 1)
            if value >= 1 << 63:
                value -= 1 << 64
            return value, pos
    raise Truncated


def _value(kind: str, buf: bytes, pos: int):
    if kind in ("long", "int"):
        return _varint(buf, pos)
    if kind in ("string", "bytes"):
        n, pos = _varint(buf, pos)
        if n < 0 or pos + n > len(buf):
            raise Truncated
        data = buf[pos:pos + n]
        return (data.decode("utf-8", "surrogateescape") if kind == "string" else data), pos + n
    if kind == "double":
        if pos + 8 > len(buf):
            raise Truncated
        return struct.unpack("<d", buf[pos:pos + 8])[0], pos + 8
    if kind == "float":
        if pos + 4 > len(buf):
            raise Truncated
        return struct.unpack("<f", buf[pos:pos + 4])[0], pos + 4
    if kind == "boolean":
        if pos >= len(buf):
            raise Truncated
        return buf[pos] == 1, pos + 1
    if kind == "null":
        return None, pos
    raise ValueError(kind)


def read_record(schema_json: str, buf: bytes):
    """(dict of field values, bytes consumed), or None if the record is incomplete."""
    schema = json.loads(schema_json)
    out, pos = {}, 0
    try:
        for f in schema["fields"]:
            t = f["type"]
            if isinstance(t, list):
                index, pos = _varint(buf, pos)
                if index not in (0, 1):
                    raise Truncated
                branch = t[index]
                kind = branch if isinstance(branch, str) else branch["type"]
            else:
                kind = t if isinstance(t, str) else t["type"]
            out[f["name"]], pos = _value(kind, buf, pos)
    except Truncated:
        return None
    return out, pos
