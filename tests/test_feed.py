import datetime as dt
import json
import re
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import functions as F

from candlewick.operators import feed as FD
from candlewick.plans import feed as P
from tests.plain_avro import read_record

NUM = re.compile(r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$")


def _plain_parse(text):
    """Trade fields of a well-formed feed message, by plain Python, else None."""
    def unique(pairs):
        if len({k for k, _ in pairs}) != len(pairs):
            raise ValueError("repeated key")
        return dict(pairs)
    try:
        d = json.loads(text, parse_float=Decimal, object_pairs_hook=unique)
    except ValueError:
        return None
    if not isinstance(d, dict) or not all(k in d for k in "spqE"):
        return None
    s, p, q, e = d["s"], d["p"], d["q"], d["E"]
    if not isinstance(s, str) or isinstance(e, bool) or not isinstance(e, int):
        return None

    def number(x):
        if isinstance(x, bool):
            return None
        if isinstance(x, (int, Decimal)):
            return Decimal(x)
        if isinstance(x, str) and NUM.match(x):
            return Decimal(x)
        return None
    pn, qn = number(p), number(q)
    if pn is None or qn is None:
        return None
    return (s, float(pn), int(qn), "BINANCE",
            dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=e))


def test_feed_normalize_matches_plain_python(spark, sf_odd):
    rows = duckdb.sql(f"SELECT conn_id, recv_seq, value FROM '{sf_odd}/feed_messages.parquet'").fetchall()
    want = {(c, r): _plain_parse(v) for c, r, v in rows}
    got = {(r.conn_id, r.recv_seq): (r.ticker, r.price, r.size, r.exchange,
                                     r.timestamp.replace(tzinfo=None))
           for r in P.feed_normalize(spark, sf_odd).collect()}
    errors = {(r.conn_id, r.recv_seq) for r in P.feed_parse_errors(spark, sf_odd).collect()}
    assert got == {k: v for k, v in want.items() if v is not None}
    assert errors == {k for k, v in want.items() if v is None}


CASES = [  # made-up feed messages
    ('{"s":"BTCUSDT","p":"42000.50","q":"3.9","E":1704067200123}', ("BTCUSDT", 42000.5, 3)),
    ('{"s":"BTCUSDT","p":"42000.50","q":"0.5","E":1704067200123}', ("BTCUSDT", 42000.5, 0)),
    ('{"e":"trade","s":"BTCUSDT","p":"42000.50","q":"3.9","E":1704067200123}', ("BTCUSDT", 42000.5, 3)),
    ('{"s":"btcusdt","p":1.5e2,"q":-2.5,"E":1}', ("btcusdt", 150.0, -2)),
    ('{"s":"X","p":"-1","q":"1E1","E":1}', ("X", -1.0, 10)),
    ('{"s":"X","p":"1","q":"0.9999999999999999999999999e0","E":1}', ("X", 1.0, 0)),
    ('{"s":"X","p":"1","q":"-12345.678e-2","E":1}', ("X", 1.0, -123)),
    ('{"s":"X","p":"1","q":"0.00012e6","E":1}', ("X", 1.0, 120)),
    ('{"s":"X","p":"1","q":"922337203685477580.79e1","E":1}', ("X", 1.0, 2 ** 63 - 1)),
    ('{"s":"X","p":"1","q":"9223372036854775808e0","E":1}', None),
    ('{"s":"X","p":"1","q":"5e-99999999999","E":1}', ("X", 1.0, 0)),
    ('{"s":"X","p":"1","q":"0e99999999999","E":1}', ("X", 1.0, 0)),
    ('{"s":"X","p":"1","q":"1e99","E":1}', None),
    (' {"s":"X","p":"1","q":"1","E":1,"tags":["]","}"]} \n', ("X", 1.0, 1)),
    ('{"s":"X","p":"1","q":"1","E":1}]', None), ('{"s":"X","p":"1","q":"1","E":1}] garbage', None),
    ('{"s":"X","p":"1","q":"1","E":1}],[{"s":"X","p":"1","q":"1","E":1}', None),
    ('{"s":"X","p":"1","q":"1","E":1}}', None), ('{"s":"X","p":"1","q":"1","E":1},"a":1}', None),
    ("not json", None), ('{"result":null,"id":1}', None), ("ping", None),
    ('{"s":"X","p":"1","E":1}', None), ('{"s":"X","p":"1","q":"1","E":"1"}', None),
    ('{"s":"X","p":"1","q":"1","E":1', None), ('{"s":1,"p":"1","q":"1","E":1}', None),
    ('{"s":"X","p":"1x","q":"1","E":1}', None),
]


@pytest.mark.parametrize("text,want", CASES)
def test_feed_message_cases(spark, text, want):
    df = spark.createDataFrame([(1, 0, text)], "conn_id long, recv_seq long, value string")
    rows = FD.normalize_feed(df, mode="PERMISSIVE").collect()
    if want is None:
        assert rows == [] and FD.feed_errors(df).count() == 1
    else:
        assert [(r.ticker, r.price, r.size) for r in rows] == [want]
        assert rows[0].exchange == "BINANCE"


def test_failfast_stops_on_a_malformed_message(spark):
    df = spark.createDataFrame([(1, 0, "ping")], "conn_id long, recv_seq long, value string")
    with pytest.raises(Exception, match="malformed feed message"):
        FD.normalize_feed(df, mode="FAILFAST").collect()


def test_publish_decodes_to_the_normalised_rows(spark, sf_small):
    schema = dict(duckdb.sql(f"SELECT schema_id, schema_json FROM "
                             f"'{sf_small}/schema_registry.parquet'").fetchall())[1]
    normal = {(r.conn_id, r.recv_seq): r for r in P.feed_normalize(spark, sf_small).collect()}
    published = P.feed_publish(spark, sf_small).collect()
    assert len(published) == len(normal)
    for m in published:
        v = bytes(m.value)
        assert v[:5] == bytes.fromhex("0000000001")
        rec, used = read_record(schema, v[5:])
        n = normal[(m.conn_id, m.recv_seq)]
        assert used == len(v) - 5
        assert (rec["ticker"], rec["price"], rec["size"]) == (n.ticker, n.price, n.size)


def test_zero_size_trades_add_up(spark, sf_small):
    rows = P.feed_zero_size_trades(spark, sf_small).collect()
    total = P.feed_normalize(spark, sf_small).count()
    assert sum(r.trades for r in rows) == total
    assert all(r.zero_size <= r.trades and r.lost_quantity >= 0 for r in rows)


def _once(messages):
    """The messages kept when each trade counts once, by plain Python."""
    kept, seen = set(), set()
    for r in sorted(messages, key=lambda r: (r.received_at, r.conn_id, r.recv_seq)):
        trade = _plain_parse(r.value)
        if trade:
            t = json.loads(r.value).get("t")
            known = isinstance(t, int) and not isinstance(t, bool) and -2 ** 63 <= t < 2 ** 63
            if not known or (t, trade) not in seen:
                kept.add((r.conn_id, r.recv_seq, t if known else None))
            seen.add((t, trade))
    return kept


def test_trades_count_once(spark, sf_odd):
    feed = spark.read.parquet(f"{sf_odd}/feed_messages.parquet")
    got = [tuple(r)[:3] for r in FD.trades_once(feed).collect()]
    assert len(got) == len(set(got)) and set(got) == _once(feed.distinct().collect())
    later = feed.select((F.col("conn_id") + 10 ** 6).alias("conn_id"), "recv_seq",
                        (F.col("received_at") + F.expr("interval 9 days")).alias("received_at"), "value")
    assert {t for t in (tuple(r)[:3] for r in FD.trades_once(feed.union(later)).collect()) if t[2] is not None} == \
        {t for t in got if t[2] is not None}
