"""Avro binary encoding of flat records, as built-in Spark column expressions.

Stands in for ``from_avro``/``to_avro`` where the spark-avro package is not on
the classpath, and adds what those lack for topic audits: whether a payload
holds one complete record and whether bytes follow it.  The schema JSON is
read once when the plan is built.  Encoding runs in the JVM as ordinary
expressions; decoding runs as a vectorised Arrow UDF (see below).

Supported: records whose fields are ``string``, ``bytes``, ``long``, ``int``,
``double``, ``float``, ``boolean`` or ``null``, ``long`` with the
``timestamp-micros``/``timestamp-millis`` logical types, and two-branch unions
of ``null`` with one of those.  Other schemas are rejected up front.

Wire format (Avro specification, binary encoding): ``long``/``int`` are
zig-zag varints of up to 10 bytes, ``string``/``bytes`` a varint length then
the bytes, ``double``/``float`` IEEE 754 little-endian, ``boolean`` one byte,
a union a varint branch index then the branch value.
"""

from __future__ import annotations

import json
import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The decoder runs on executors; ship this module with the function so the
# workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PRIMITIVES = {"string", "bytes", "long", "int", "double", "float", "boolean", "null"}
TIMESTAMP_LOGICAL = {"timestamp-micros", "timestamp-millis"}
MAX_VARINT_BYTES = 10


@dataclass(frozen=True)
class AvroField:
    name: str
    kind: str                 # one of PRIMITIVES
    logical: str | None = None
    optional: bool = False    # union of null and ``kind``
    null_index: int = 0       # position of "null" in the union

    @property
    def spark_type(self) -> T.DataType:
        if self.logical in TIMESTAMP_LOGICAL:
            return T.TimestampType()
        return {"string": T.StringType(), "bytes": T.BinaryType(), "long": T.LongType(),
                "int": T.IntegerType(), "double": T.DoubleType(), "float": T.FloatType(),
                "boolean": T.BooleanType(), "null": T.NullType()}[self.kind]


def _primitive(spec) -> tuple[str, str | None]:
    if isinstance(spec, str) and spec in PRIMITIVES:
        return spec, None
    if isinstance(spec, dict) and spec.get("type") in PRIMITIVES:
        logical = spec.get("logicalType")
        if logical is not None and not (logical in TIMESTAMP_LOGICAL and spec["type"] == "long"):
            raise ValueError(f"unsupported logical type {logical!r}")
        return spec["type"], logical
    raise ValueError(f"unsupported Avro type {spec!r}")


def parse_record(schema_json: str) -> list[AvroField]:
    """Fields of a flat record schema, in wire order."""
    schema = json.loads(schema_json)
    if not isinstance(schema, dict) or schema.get("type") != "record":
        raise ValueError("only record schemas are supported")
    fields = []
    for f in schema["fields"]:
        spec = f["type"]
        if isinstance(spec, list):
            if len(spec) != 2 or "null" not in spec:
                raise ValueError(f"field {f['name']}: only unions of null and one type")
            null_index = spec.index("null")
            kind, logical = _primitive(spec[1 - null_index])
            fields.append(AvroField(f["name"], kind, logical, True, null_index))
        else:
            kind, logical = _primitive(spec)
            fields.append(AvroField(f["name"], kind, logical))
    return fields


def record_type(fields: list[AvroField]) -> T.StructType:
    return T.StructType([T.StructField(f.name, f.spark_type) for f in fields])


# ---------------------------------------------------------------- decoding
#
# Decoding walks variable-length fields whose offsets depend on every field
# before them, which Catalyst expressions can only state as deeply nested
# trees or interpreted lambdas.  It therefore runs as an Arrow-batched UDF:
# each batch of payloads is parsed column-wise with numpy (one vectorised pass
# per field across all rows of the batch), so the work stays on the executors
# and no Python runs per row.

def _varints(data: np.ndarray, pos: np.ndarray, end: np.ndarray):
    """Zig-zag varints at ``pos``: (values, byte counts; 0 where none fits before ``end``)."""
    idx = pos[:, None] + np.arange(MAX_VARINT_BYTES)
    inside = idx < end[:, None]
    b = data[np.minimum(idx, len(data) - 1)].astype(np.uint64)
    last = (b < 128) & inside
    found = last.any(axis=1)
    count = np.where(found, last.argmax(axis=1) + 1, 0)
    used = np.arange(MAX_VARINT_BYTES)[None, :] < count[:, None]
    shifts = (7 * np.arange(MAX_VARINT_BYTES, dtype=np.uint64))[None, :]
    raw = np.bitwise_or.reduce(np.where(used, (b & np.uint64(127)) << shifts, np.uint64(0)), axis=1)
    value = (raw >> np.uint64(1)) ^ (np.uint64(0) - (raw & np.uint64(1)))
    return value.view(np.int64), count


def _fixed(data: np.ndarray, pos: np.ndarray, width: int, dtype: str) -> np.ndarray:
    idx = np.minimum(pos[:, None] + np.arange(width), len(data) - 1)
    return np.ascontiguousarray(data[idx]).view(dtype).reshape(-1)


def _arrow_type(field: AvroField) -> pa.DataType:
    if field.logical in TIMESTAMP_LOGICAL:
        return pa.timestamp("us", tz="UTC")
    return {"string": pa.string(), "bytes": pa.binary(), "long": pa.int64(), "int": pa.int32(),
            "double": pa.float64(), "float": pa.float32(), "boolean": pa.bool_(),
            "null": pa.null()}[field.kind]


def decode_batch(payloads: pa.Array, fields: list[AvroField], skip: int = 0) -> pa.StructArray:
    """Decode a batch of binary payloads (after ``skip`` header bytes).

    Returns struct<record, complete, exact> per row: the record (null unless
    complete), whether one whole record was read, and whether nothing followed.
    """
    arr = payloads.cast(pa.large_binary())
    n = len(arr)
    valid = arr.is_valid().to_numpy(zero_copy_only=False)
    offsets = np.frombuffer(arr.buffers()[1], dtype=np.int64)[arr.offset:arr.offset + n + 1]
    body = arr.buffers()[2]
    raw = np.frombuffer(body, dtype=np.uint8) if body is not None else np.zeros(0, np.uint8)
    data = np.concatenate([raw, np.zeros(16, np.uint8)])
    end = offsets[1:].copy()
    pos = offsets[:-1] + skip
    ok = valid & (pos <= end)
    columns = []
    for field in fields:
        present = ok.copy()
        if field.optional:
            index, used = _varints(data, pos, end)
            ok &= (used > 0) & ((index == 0) | (index == 1))
            present = ok & (index != field.null_index)
            pos = np.where(ok, pos + used, pos)
        kind = field.kind
        if kind in ("long", "int"):
            value, used = _varints(data, pos, end)
            if kind == "int":
                ok &= ~present | ((value >= -(2 ** 31)) & (value < 2 ** 31))
                value = value.astype(np.int32)
            ok &= ~present | (used > 0)
            pos = np.where(present, pos + used, pos)
            col = pa.array(value, mask=~(present & ok))
            if field.logical == "timestamp-millis":
                col = pa.array(np.where(present & ok, value, 0) * 1000, mask=~(present & ok))
            col = col.cast(_arrow_type(field)) if field.logical in TIMESTAMP_LOGICAL else col
        elif kind in ("double", "float"):
            width = 8 if kind == "double" else 4
            ok &= ~present | (pos + width <= end)
            value = _fixed(data, pos, width, "<f8" if kind == "double" else "<f4")
            pos = np.where(present & ok, pos + width, pos)
            col = pa.array(value, mask=~(present & ok))
        elif kind == "boolean":
            ok &= ~present | (pos + 1 <= end)
            value = data[np.minimum(pos, len(data) - 1)] == 1
            pos = np.where(present & ok, pos + 1, pos)
            col = pa.array(value, mask=~(present & ok))
        elif kind in ("string", "bytes"):
            length, used = _varints(data, pos, end)
            fits = (used > 0) & (length >= 0) & (length <= end - pos - used)
            ok &= ~present | fits
            take = present & ok
            sizes = np.where(take, length, 0)
            starts = pos + used
            out_offsets = np.zeros(n + 1, dtype=np.int64)
            np.cumsum(sizes, out=out_offsets[1:])
            gather = np.repeat(starts - out_offsets[:-1], sizes) + np.arange(out_offsets[-1])
            chunk = data[gather].tobytes()
            col = pa.Array.from_buffers(
                pa.large_string() if kind == "string" else pa.large_binary(), n,
                [_validity_buffer(take), pa.py_buffer(out_offsets.tobytes()),
                 pa.py_buffer(chunk)])
            col = col.cast(pa.string() if kind == "string" else pa.binary(), safe=False)
            pos = np.where(take, starts + length, pos)
        else:
            col = pa.nulls(n)
        columns.append(col)
    exact = ok & (pos == end)
    record = pa.StructArray.from_arrays(
        columns, fields=[pa.field(f.name, _arrow_type(f)) for f in fields],
        mask=pa.array(~ok))
    return pa.StructArray.from_arrays(
        [record, pa.array(ok), pa.array(exact)], names=["record", "complete", "exact"])


def _validity_buffer(valid: np.ndarray) -> pa.Buffer:
    return pa.py_buffer(np.packbits(valid, bitorder="little").tobytes())


def _decoder(fields: list[AvroField], skip: int):
    result = T.StructType([T.StructField("record", record_type(fields)),
                           T.StructField("complete", T.BooleanType()),
                           T.StructField("exact", T.BooleanType())])

    def decode_payloads(payloads: pa.Array) -> pa.Array:
        return decode_batch(payloads, fields, skip)

    return F.arrow_udf(decode_payloads, result)


def decode_batch_by_id(payloads: pa.Array, ids: pa.Array, schemas: dict[int, list[AvroField]],
                       names: list[str], skip: int = 0) -> pa.StructArray:
    """Decode each payload with the schema its id selects, in one pass per schema.

    Returns struct<record (the union of the schemas' fields), exact> per row;
    rows whose id selects no schema get a null record and ``exact`` false.
    """
    n = len(payloads)
    id_values = ids.to_numpy(zero_copy_only=False)
    id_known = ids.is_valid().to_numpy(zero_copy_only=False)
    order, pieces, exact_parts = [], [], []
    for sid, fields in schemas.items():
        rows = np.nonzero(id_known & (id_values == sid))[0]
        if not len(rows):
            continue
        decoded = decode_batch(payloads.take(pa.array(rows)), fields, skip)
        record = decoded.field("record")
        have = {f.name: record.field(i) for i, f in enumerate(fields)}
        pieces.append((record.is_valid(), have, len(rows)))
        exact_parts.append(decoded.field("exact"))
        order.append(rows)
    rest = np.setdiff1d(np.arange(n), np.concatenate(order) if order else np.zeros(0, np.int64))
    order.append(rest)
    position = np.empty(n, dtype=np.int64)
    position[np.concatenate(order).astype(np.int64)] = np.arange(n)
    types = {f.name: _arrow_type(f) for fields in schemas.values() for f in fields}
    columns = []
    for name in names:
        chunks = [have[name].cast(types[name]) if name in have else pa.nulls(size, types[name])
                  for _, have, size in pieces]
        chunks.append(pa.nulls(len(rest), types[name]))
        columns.append(pa.concat_arrays(chunks).take(pa.array(position)))
    valid = pa.concat_arrays([v for v, _, _ in pieces] + [pa.array(np.zeros(len(rest), bool))])
    valid = valid.take(pa.array(position)).to_numpy(zero_copy_only=False)
    exact = pa.concat_arrays(exact_parts + [pa.array(np.zeros(len(rest), bool))])
    record = pa.StructArray.from_arrays(columns, fields=[pa.field(nm, types[nm]) for nm in names],
                                        mask=pa.array(~valid))
    return pa.StructArray.from_arrays([record, exact.take(pa.array(position))],
                                      names=["record", "exact"])


def supported(schemas: dict[int, str]) -> dict[int, str]:
    """The schemas that can be decoded; one that cannot must not stop the others."""
    out = {}
    for schema_id, text in schemas.items():
        try:
            parse_record(text)
        except ValueError:
            continue
        out[schema_id] = text
    return out


def decode_by_id(df: DataFrame, payload: str, schema_id: Column, schemas: dict[int, str],
                 into: str = "record", exact: str = "exact", skip: int = 0) -> DataFrame:
    """Decode ``payload`` with the schema ``schema_id`` names, one UDF pass for all schemas.

    ``into`` holds the union of the schemas' fields (null where the chosen
    schema lacks one); ``exact`` tells whether one whole record was read and
    nothing followed.  Rows whose id names none of ``schemas`` get a null record.
    """
    parsed = {sid: parse_record(text) for sid, text in sorted(schemas.items())}
    names = list(dict.fromkeys(f.name for fields in parsed.values() for f in fields))
    by_name = {f.name: f for fields in parsed.values() for f in fields}
    union = T.StructType([T.StructField(nm, by_name[nm].spark_type) for nm in names])
    result = T.StructType([T.StructField("record", union), T.StructField("exact", T.BooleanType())])

    def decode_payloads(payloads: pa.Array, ids: pa.Array) -> pa.Array:
        return decode_batch_by_id(payloads, ids, parsed, names, skip)

    tmp = f"_avro_{into}"
    out = df.withColumn(tmp, F.arrow_udf(decode_payloads, result)(F.col(payload),
                                                                   schema_id.cast("int")))
    return (out.withColumn(into, F.col(f"{tmp}.record"))
            .withColumn(exact, F.coalesce(F.col(f"{tmp}.exact"), F.lit(False)))
            .drop(tmp))


def decode(df: DataFrame, payload: str, schema_json: str, into: str = "record",
           complete: str | None = None, exact: str | None = None,
           guard: Column | None = None, skip: int = 0) -> DataFrame:
    """Decode the Avro record in ``payload`` into struct column ``into``.

    ``into`` is null when the payload is null or does not hold one complete
    record (permissive reading); bytes after a complete record are ignored.
    ``complete`` (if named) gets whether a whole record was read, ``exact``
    whether it was followed by nothing.  ``guard`` limits decoding to the rows
    where it holds (for example the rows whose header names this schema), and
    ``skip`` leading bytes (a frame header) are not part of the record.
    """
    fields = parse_record(schema_json)
    source = F.col(payload) if guard is None else F.when(guard, F.col(payload))
    tmp = f"_avro_{into}"
    out = df.withColumn(tmp, _decoder(fields, skip)(source))
    out = out.withColumn(into, F.col(f"{tmp}.record"))
    if complete:
        out = out.withColumn(complete, F.coalesce(F.col(f"{tmp}.complete"), F.lit(False)))
    if exact:
        out = out.withColumn(exact, F.coalesce(F.col(f"{tmp}.exact"), F.lit(False)))
    return out.drop(tmp)


# ---------------------------------------------------------------- encoding

def header_hex(schema_id: int) -> str:
    """Frame header: a zero magic byte, then the schema id as a big-endian int32."""
    return "00" + format(schema_id & 0xFFFFFFFF, "08X")


def _varint_hex_sql(v: str) -> str:
    """SQL for the hex text of the zig-zag varint of long column ``v``.

    ``v`` must be a plain column so the expression stays small.
    """
    zz = f"(shiftleft({v}, 1) ^ shiftright({v}, 63))"
    count = "CASE " + " ".join(
        f"WHEN shiftrightunsigned({zz}, {7 * k}) = 0 THEN {k}" for k in range(1, MAX_VARINT_BYTES)
    ) + f" ELSE {MAX_VARINT_BYTES} END"
    return zz, count


def _little_endian_sql(bits: str, width: int) -> str:
    text = f"lpad(hex({bits}), {2 * width}, '0')"
    return "concat(" + ", ".join(
        f"substring({text}, {2 * (width - j) - 1}, 2)" for j in range(width)) + ")"


def encode(df: DataFrame, schema_json: str, columns: dict[str, Column] | None = None,
           schema_id: int | None = None, into: str = "value") -> DataFrame:
    """Add binary column ``into`` holding the (framed, if ``schema_id``) Avro record.

    ``columns`` maps field names to columns (default: columns of the same
    name).  ``into`` is null when a field that is not optional is null.
    """
    fields = parse_record(schema_json)
    columns = columns or {}
    tmp = f"_avro_enc_{into}"
    out = df.select("*", *[columns.get(f.name, F.col(f.name)).alias(f"{tmp}_f{i}")
                           for i, f in enumerate(fields)])
    parts = [f"'{header_hex(schema_id)}'"] if schema_id is not None else []
    varints = {}
    for i, field in enumerate(fields):
        c = f"{tmp}_f{i}"
        if field.kind in ("string", "bytes"):
            raw = f"cast({c} AS binary)" if field.kind == "string" else c
            varints[i] = f"cast(octet_length({raw}) AS bigint)"
        elif field.kind in ("long", "int"):
            if field.logical == "timestamp-micros":
                varints[i] = f"unix_micros({c})"
            elif field.logical == "timestamp-millis":
                varints[i] = f"unix_millis({c})"
            else:
                varints[i] = f"cast({c} AS bigint)"
    out = out.select("*", *[F.expr(e).alias(f"{tmp}_z{i}") for i, e in varints.items()])
    zz_cols = {}
    for i in varints:
        zz, count = _varint_hex_sql(f"{tmp}_z{i}")
        zz_cols[i] = (F.expr(zz).alias(f"{tmp}_zz{i}"), F.expr(count).alias(f"{tmp}_n{i}"))
    out = out.select("*", *[c for pair in zz_cols.values() for c in pair])
    for i, field in enumerate(fields):
        c = f"{tmp}_f{i}"
        if i in varints:
            zz, n = f"{tmp}_zz{i}", f"{tmp}_n{i}"
            groups = ", ".join(
                f"lpad(hex((shiftrightunsigned({zz}, {7 * k}) & 127)"
                f" | IF({n} > {k + 1}, 128, 0)), 2, '0')" for k in range(MAX_VARINT_BYTES))
            body = f"substring(concat({groups}), 1, 2 * {n})"
            if field.kind == "string":
                body = f"concat({body}, hex(cast({c} AS binary)))"
            elif field.kind == "bytes":
                body = f"concat({body}, hex({c}))"
        elif field.kind == "double":
            bits = f"cast(reflect('java.lang.Double', 'doubleToRawLongBits', cast({c} AS double)) AS bigint)"
            body = f"IF({c} IS NULL, NULL, {_little_endian_sql(bits, 8)})"
        elif field.kind == "float":
            bits = (f"(cast(reflect('java.lang.Float', 'floatToRawIntBits', cast({c} AS float))"
                    f" AS bigint) & 4294967295)")
            body = f"IF({c} IS NULL, NULL, {_little_endian_sql(bits, 4)})"
        elif field.kind == "boolean":
            body = f"CASE WHEN {c} THEN '01' WHEN NOT {c} THEN '00' END"
        else:
            body = "''"
        if field.optional:
            null_hex = format(2 * field.null_index, "02X")
            value_hex = format(2 * (1 - field.null_index), "02X")
            body = f"IF({c} IS NULL, '{null_hex}', concat('{value_hex}', {body}))"
        parts.append(body)
    out = out.withColumn(into, F.expr(f"unhex(concat({', '.join(parts)}))"))
    return out.drop(*[c for c in out.columns if c.startswith(tmp)])
