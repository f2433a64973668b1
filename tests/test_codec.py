import datetime as dt
import math
import struct

import duckdb
import pytest
from pyspark.sql import functions as F

from candlewick import schemas
from candlewick.functions import avro
from candlewick.operators import messages as M
from candlewick.plans import messages as P
from tests.plain_avro import read_record
from tests.oracle import compare, duckdb_sql

# Payloads written by the Apache Avro Java library for the trade and sentiment schemas.
GOLDEN_TRADES = [
    ("0e42544355534454000000001082e440060e42494e414e4345f0819882e2f58606",
     ("BTCUSDT", 42000.5, 3, "BINANCE", 1704067200123000)),
    ("084141504c000000000000f0bf81010000", ("AAPL", -1.0, -65, "", 0)),
]
GOLDEN_SENTIMENT = [
    ("0877697265047570020000003f80808982e2f58606", ("wire", "up", 0.5, 1704067200000000)),
    ("08776972650475700080808982e2f58606", ("wire", "up", None, 1704067200000000)),
]


def _us(ts):
    return None if ts is None else round((ts.replace(tzinfo=None) - dt.datetime(1970, 1, 1))
                                         / dt.timedelta(microseconds=1))


def test_golden_trade_payloads_decode(spark):
    df = spark.createDataFrame([(h,) for h, _ in GOLDEN_TRADES], "h string") \
        .withColumn("p", F.unhex("h"))
    rows = avro.decode(df, "p", schemas.TRADE_SCHEMA_JSON, exact="exact").collect()
    for row, (_, want) in zip(rows, GOLDEN_TRADES):
        r = row.record
        assert (r.ticker, r.price, r.size, r.exchange, _us(r.timestamp)) == want
        assert row.exact


def test_golden_trade_payloads_encode(spark):
    data = [(t, p, s, e, u) for _, (t, p, s, e, u) in GOLDEN_TRADES]
    df = spark.createDataFrame(data, "ticker string, price double, size long, exchange string, "
                                     "us long").withColumn("timestamp", F.timestamp_micros("us"))
    got = [bytes(r.value).hex() for r in avro.encode(df, schemas.TRADE_SCHEMA_JSON).collect()]
    assert got == [h for h, _ in GOLDEN_TRADES]


def test_golden_sentiment_payloads_round_trip(spark):
    df = spark.createDataFrame([(h,) for h, _ in GOLDEN_SENTIMENT], "h string") \
        .withColumn("p", F.unhex("h"))
    decoded = avro.decode(df, "p", schemas.SENTIMENT_SCHEMA_JSON)
    cols = {f: F.col(f"record.{f}") for f in P.SENTIMENT_FIELDS}
    rows = avro.encode(decoded, schemas.SENTIMENT_SCHEMA_JSON, cols, schema_id=300).collect()
    for row, (h, want) in zip(rows, GOLDEN_SENTIMENT):
        r = row.record
        assert (r.source, r.headline, r.sentiment_score, _us(r.created_at)) == want
        assert bytes(row.value).hex() == "000000012c" + h


def test_odd_values_survive_a_round_trip(spark):
    # Made-up trades with awkward values: NaN, infinities, -0.0, tiny and huge numbers,
    # non-ASCII and padded tickers, extreme sizes and pre-1970 times.
    rows = [("BTCUSDT", float("nan"), 0, "", -1), ("Вtcusdt", float("inf"), -(2 ** 63), "x", 1),
            (" BTC/USDT ", -0.0, 2 ** 63 - 1, "ORBITX", -86400000001),
            ("", float("-inf"), 5_000_000_000, "k", 4102444800000001),
            ("日本", 1e-7, 1, "é", 1704067200123456), ("a" * 300, 2e6, -1, "b" * 70, 0)]
    df = spark.createDataFrame(rows, "ticker string, price double, size long, exchange string, "
                                     "us long").withColumn("timestamp", F.timestamp_micros("us"))
    enc = avro.encode(df, schemas.TRADE_SCHEMA_JSON)
    dec = avro.decode(enc, "value", schemas.TRADE_SCHEMA_JSON, exact="exact").collect()
    for r, src in zip(dec, rows):
        got = (r.record.ticker, r.record.price, r.record.size, r.record.exchange)
        assert got[0] == src[0] and got[2:] == src[2:4] and r.exact
        assert (math.isnan(got[1]) and math.isnan(src[1])) or \
            struct.pack("<d", got[1]) == struct.pack("<d", src[1])
        ref = read_record(schemas.TRADE_SCHEMA_JSON, bytes(r.value))
        assert ref is not None and ref[0]["ticker"] == src[0] and ref[0]["timestamp"] == src[4]


def test_malformed_payloads(spark):
    full = bytes.fromhex(GOLDEN_TRADES[0][0])
    cases = [None, b"", full[:3], full[:12], full + b"\x00", bytes.fromhex("ff"),
             bytes.fromhex("0e4254")]
    df = spark.createDataFrame([(c,) for c in cases], "p binary")
    rows = avro.decode(df, "p", schemas.TRADE_SCHEMA_JSON, complete="complete",
                       exact="exact").collect()
    assert [(r.record is None, r.complete, r.exact) for r in rows] == [
        (True, False, False), (True, False, False), (True, False, False), (True, False, False),
        (False, True, False), (True, False, False), (True, False, False)]


def test_failfast_stops_on_undecodable_message(spark):
    df = spark.createDataFrame([(bytes(5),)], "value binary")
    with pytest.raises(Exception):
        M.decode_payload(df, schemas.TRADE_SCHEMA_JSON, mode="FAILFAST").collect()


@pytest.mark.parametrize("name,key", [("frame_strip", ["topic_partition", "topic_offset"]),
                                      ("frame_header_audit", ["magic", "schema_id"]),
                                      ("latest_schema", ["subject"])])
def test_frames_match_duckdb_sql(spark, sf_odd, name, key):
    assert compare(getattr(P, name)(spark, sf_odd), duckdb_sql(name), sf_odd, key) == []


def _registry(folder):
    return dict(duckdb.sql(f"SELECT schema_id, schema_json FROM "
                           f"'{folder}/schema_registry.parquet'").fetchall())


def _messages(folder, table):
    return duckdb.sql(f"SELECT topic_partition, topic_offset, value FROM "
                      f"'{folder}/{table}.parquet'").fetchall()


def test_trade_decode_matches_a_plain_reader(spark, sf_odd):
    schema = _registry(sf_odd)[1]
    got = {(r.topic_partition, r.topic_offset): r for r in P.trade_decode(spark, sf_odd).collect()}
    for p, o, v in _messages(sf_odd, "trade_messages"):
        rec = None if v is None else read_record(schema, bytes(v)[5:])
        g = got[(p, o)]
        if rec is None:
            assert g.ticker is None and g.timestamp is None
        else:
            want = rec[0]
            assert (g.ticker, g.size, g.exchange, _us(g.timestamp)) == \
                (want["ticker"], want["size"], want["exchange"], want["timestamp"])
            assert g.price == want["price"] or (math.isnan(g.price) and math.isnan(want["price"]))


def _expected_reason(value, registry, ids):
    if value is None:
        return None, "null_value"
    v = bytes(value)
    if len(v) < 5:
        return None, "short_header"
    if v[0] != 0:
        return None, "bad_magic"
    sid = struct.unpack(">i", v[1:5])[0]
    if sid not in ids:
        return sid, "unknown_schema"
    rec = read_record(registry[sid], v[5:])
    return sid, (None if rec is not None and rec[1] == len(v) - 5 else "bad_payload")


@pytest.mark.parametrize("table,subject", [("trade_messages", P.TRADE_SUBJECT),
                                           ("sentiment_messages", P.SENTIMENT_SUBJECT)])
def test_quarantine_matches_a_plain_reader(spark, sf_odd, table, subject):
    registry = _registry(sf_odd)
    ids = {1, 7} if subject == P.TRADE_SUBJECT else {2}
    job = P.decode_quarantine if table == "trade_messages" else P.sentiment_quarantine
    got = {(r.topic_partition, r.topic_offset): r.reason for r in job(spark, sf_odd).collect()}
    want = {}
    for p, o, v in _messages(sf_odd, table):
        _, reason = _expected_reason(v, registry, ids)
        if reason:
            want[(p, o)] = reason
    assert got == want


def test_decode_by_schema_id_reads_both_versions(spark, sf_odd):
    registry = _registry(sf_odd)
    rows = P.decode_by_schema_id(spark, sf_odd).collect()
    assert {r.schema_id for r in rows} == {1, 7}
    for r in rows[:2000]:
        if r.schema_id == 7:
            v = [m for m in _messages(sf_odd, "trade_messages")
                 if (m[0], m[1]) == (r.topic_partition, r.topic_offset)][0][2]
            assert r.trade_id == read_record(registry[7], bytes(v)[5:])[0]["trade_id"]
            break


def test_wire_round_trip_is_exact(spark, sf_odd):
    rt = P.wire_roundtrip(spark, sf_odd)
    src = (P.trade_ticks(spark, sf_odd).dropDuplicates(["topic_partition", "topic_offset"])
           .where(" AND ".join(f"`{c}` IS NOT NULL" for c in schemas.TRADE_FIELDS))
           .select("topic_partition", "topic_offset", *schemas.TRADE_FIELDS))
    as_bits = F.hex(F.col("price").cast("string"))
    a = rt.withColumn("price", as_bits)
    b = src.withColumn("price", as_bits)
    assert rt.count() == src.count()
    assert a.exceptAll(b).count() == 0


def test_sentiment_round_trip_rebuilds_the_bytes(spark, sf_odd):
    original = {(p, o): bytes(v) for p, o, v in _messages(sf_odd, "sentiment_messages")
                if v is not None}
    rows = P.sentiment_roundtrip(spark, sf_odd).collect()
    assert rows
    exact = 0
    for r in rows:
        v = original[(r.topic_partition, r.topic_offset)]
        rec = read_record(_registry(sf_odd)[2], v[5:])
        if v[:5] == bytes.fromhex("0000000002") and rec[1] == len(v) - 5:
            assert bytes(r.value) == v
            exact += 1
    assert exact > 0


def test_trade_publish_reads_back(spark, sf_small):
    published = P.trade_publish(spark, sf_small)
    encoded = P.trade_encode(spark, sf_small)
    assert published.exceptAll(encoded).count() == 0 and encoded.exceptAll(published).count() == 0


TRADE_V2 = schemas.TRADE_SCHEMA_JSON[:-2] + \
    ',{"name":"trade_id","type":["null","long"],"default":null}]}'


def test_mixed_schema_versions_decode_by_header(spark):
    # Made-up trades framed under schema ids 1 and 7 (7 adds an optional trade_id),
    # plus a frame naming an unknown id and one with a trailing byte.
    rows = [("BTCUSDT", 1.5, 2, "K", 10, None), ("ETHUSDT", 2.5, 3, "O", 20, 99),
            ("X", 3.5, 4, "H", 30, None)]
    df = spark.createDataFrame(rows, "ticker string, price double, size long, exchange string, "
                                     "us long, trade_id long") \
        .withColumn("timestamp", F.timestamp_micros("us"))
    v1 = avro.encode(df.where("ticker = 'BTCUSDT'"), schemas.TRADE_SCHEMA_JSON, schema_id=1)
    v7 = avro.encode(df.where("ticker != 'BTCUSDT'"), TRADE_V2, schema_id=7)
    msgs = v1.union(v7).select(F.monotonically_increasing_id().alias("topic_offset"), "value")
    extra = spark.createDataFrame([(100, bytes.fromhex("000000000900")),
                                   (101, bytes.fromhex("00000000010e42544355534454") + bytes(20))],
                                  "topic_offset long, value binary")
    out = M.decode_by_header(msgs.union(extra), {1: schemas.TRADE_SCHEMA_JSON, 7: TRADE_V2},
                             schemas.TRADE_FIELDS + ["trade_id"]).collect()
    by_ticker = {r.ticker: r for r in out if r.reason is None}
    assert set(by_ticker) == {"BTCUSDT", "ETHUSDT", "X"}
    assert by_ticker["ETHUSDT"].trade_id == 99 and by_ticker["X"].trade_id is None
    assert by_ticker["BTCUSDT"].trade_id is None and by_ticker["BTCUSDT"].size == 2
    reasons = sorted(r.reason for r in out if r.reason is not None)
    assert reasons == ["bad_payload", "unknown_schema"]
