"""Framed Avro topic messages: header audit, decoding, quarantine and encoding."""

from __future__ import annotations

import json
from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.functions import avro
from candlewick.functions import framing
from candlewick.operators.trades import project_trades

FRAME = ["magic", "schema_id", "payload"]


def strip_frame(messages: DataFrame, value: str = "value") -> DataFrame:
    """Add magic, schema_id and payload columns; nothing is validated."""
    return (messages.withColumn("magic", framing.magic(value))
            .withColumn("schema_id", framing.schema_id(value))
            .withColumn("payload", framing.payload(value)))


def header_counts(messages: DataFrame, known_ids: DataFrame) -> DataFrame:
    """Messages per (magic, schema_id), flagging headers the registry does not know.

    The counts are reduced before the registry lookup, so the join only sees
    one row per distinct header.
    """
    counts = strip_frame(messages).groupBy("magic", "schema_id").agg(
        F.count(F.lit(1)).alias("messages"))
    ids = known_ids.select(F.col("schema_id").alias("_id")).distinct() \
        .withColumn("_known", F.lit(True))
    return (counts.join(ids, counts["schema_id"] == ids["_id"], "left")
            .select("magic", "schema_id",
                    F.coalesce((F.col("magic") == 0) & F.col("_known"), F.lit(False)).alias("known"),
                    "messages"))


def decode_payload(messages: DataFrame, schema_json: str, into: str = "record",
                   mode: str = "FAILFAST", value: str = "value") -> DataFrame:
    """Decode the bytes after the header with one schema, whatever the header says.

    Bytes after a complete record are ignored.  PERMISSIVE gives a null record
    for undecodable messages; FAILFAST stops the job at the first one.
    """
    decoded = avro.decode(messages, value, schema_json, into=into, complete="_complete",
                          skip=framing.HEADER_BYTES)
    if mode.upper() == "FAILFAST":
        decoded = decoded.withColumn(
            into, F.when(F.col("_complete"), F.col(into)).otherwise(
                F.raise_error(F.lit("undecodable message (use PERMISSIVE mode to continue)"))
                .cast(decoded.schema[into].dataType)))
    elif mode.upper() != "PERMISSIVE":
        raise ValueError(f"unknown mode {mode!r}")
    return decoded.drop("_complete")


def decode_trades(messages: DataFrame, schema_json: str, mode: str = "FAILFAST") -> DataFrame:
    """Trade columns decoded with one schema, keeping the topic position."""
    return project_trades(decode_payload(messages, schema_json, mode=mode),
                          keep=["topic_partition", "topic_offset"])


def decode_by_header(messages: DataFrame, schemas: dict[int, str], fields: Sequence[str],
                     value: str = "value") -> DataFrame:
    """Decode each message with the schema its header names; explain failures.

    Adds ``reason`` (null when the message decodes exactly, else the first of
    null_value, short_header, bad_magic, unknown_schema, bad_payload) and one
    column per name in ``fields``, taken from whichever schema decoded the
    message (null where that schema lacks the field).  A schema of a kind that
    cannot be decoded counts as unknown.  All schemas are decoded
    in one pass, each over the rows whose header names it.
    """
    schemas = avro.supported(schemas)
    out = strip_frame(messages, value)
    header_ok = (F.col("magic") == 0)
    out = avro.decode_by_id(out, value, F.when(header_ok, F.col("schema_id")), schemas,
                            into="_rec", exact="_exact", skip=framing.HEADER_BYTES)
    known = F.col("schema_id").isin(list(schemas)) if schemas else F.lit(False)
    reason = (F.when(F.col(value).isNull(), F.lit("null_value"))
              .when(F.octet_length(value) < framing.HEADER_BYTES, F.lit("short_header"))
              .when(F.col("magic") != 0, F.lit("bad_magic"))
              .when(~known, F.lit("unknown_schema"))
              .when(~F.col("_exact"), F.lit("bad_payload")))
    out = out.withColumn("reason", reason)
    available = {f.name for text in schemas.values() for f in avro.parse_record(text)}
    for name in fields:
        out = out.withColumn(name, F.col(f"_rec.{name}") if name in available else F.lit(None))
    return out.drop("_rec", "_exact")


def encode_records(df: DataFrame, schema_json: str, schema_id: int,
                   into: str = "value") -> tuple[DataFrame, DataFrame]:
    """Framed Avro message per row, and the rows that cannot be encoded.

    A row with a null in a field the schema does not allow to be null goes to
    the second frame with reason ``null_field``.
    """
    required = [f.name for f in avro.parse_record(schema_json) if not f.optional]
    complete = F.lit(True)
    for name in required:
        complete = complete & F.col(name).isNotNull()
    flagged = df.withColumn("_encodable", complete)
    good = avro.encode(flagged.where(F.col("_encodable")), schema_json,
                       schema_id=schema_id, into=into).drop("_encodable")
    bad = (flagged.where(~F.col("_encodable")).drop("_encodable")
           .withColumn("reason", F.lit("null_field")))
    return good, bad


def field_names(schema_json: str) -> list[str]:
    return [f.name for f in avro.parse_record(schema_json)]


def upgrade_messages(decoded: DataFrame, schemas: dict[int, str], newest: int) -> DataFrame:
    """Write the records of ``decode_by_header`` under the schema ``newest``, in the column ``value``.

    ``decoded`` has all fields of that schema.  A field that a message's own schema lacks gets its
    default; a schema without one can't take over older messages, which is an error.  Messages
    under the newest schema keep their bytes.
    """
    known = {i: {f.name for f in avro.parse_record(text)} for i, text in avro.supported(schemas).items()}
    for field in json.loads(schemas[newest])["fields"]:
        name = field["name"]
        lacking = [i for i, names in known.items() if name not in names]
        if lacking and "default" not in field:
            raise ValueError(f"field {name!r} is new and has no default")
        if lacking and field["default"] is not None:
            decoded = decoded.withColumn(name, F.when(F.col("schema_id").isin(lacking), F.lit(field["default"]))
                                         .otherwise(F.col(name)))
    encoded = avro.encode(decoded, schemas[newest], schema_id=newest, into="_newest")
    return encoded.withColumn("value", F.when(F.col("schema_id") == newest, F.col("value")).otherwise(F.col("_newest"))).drop("_newest")


def first_batch(messages: DataFrame, ranges: DataFrame, block: int = 64) -> DataFrame:
    """Add the lowest ``batch_id`` that read each message's position; drop messages that none read.

    ``ranges`` holds batch_id, topic_partition, first_offset and last_offset (inclusive); ranges
    may repeat and overlap.  Both sides meet in blocks of offsets, so that a range is compared
    with the messages near it only.
    """
    spans = (ranges.select(F.col("topic_partition").alias("_part"), "batch_id", "first_offset", "last_offset").distinct()
             .where("first_offset <= last_offset")
             .withColumn("_block", F.explode(F.sequence(F.expr(f"first_offset div {block}"), F.expr(f"last_offset div {block}")))))
    inside = ((F.col("topic_partition") == F.col("_part")) & (F.expr(f"topic_offset div {block}") == F.col("_block"))
              & F.col("topic_offset").between(F.col("first_offset"), F.col("last_offset")))
    position = ["topic_partition", "topic_offset"]
    batches = (messages.select(*position).join(spans, inside).groupBy(*position).agg(F.min("batch_id").alias("batch_id")))
    return messages.join(batches, position)
