import math
import struct

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from candlewick import schemas
from candlewick.functions import avro
from tests.plain_avro import read_record

trades = st.tuples(
    st.text(max_size=40),
    st.floats(allow_nan=True, allow_infinity=True),
    st.integers(min_value=-(2 ** 63), max_value=2 ** 63 - 1),
    st.text(max_size=12),
    st.integers(min_value=-(2 ** 40), max_value=2 ** 52),
)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(trades, min_size=1, max_size=40))
def test_encode_then_decode_is_identity(spark, rows):
    # Generated trades: any text, any double, any long, any microsecond instant.
    df = spark.createDataFrame(rows, "ticker string, price double, size long, exchange string, "
                                     "us long").withColumn("timestamp", F.timestamp_micros("us"))
    enc = avro.encode(df, schemas.TRADE_SCHEMA_JSON)
    dec = avro.decode(enc, "value", schemas.TRADE_SCHEMA_JSON, into="r", exact="exact")
    out = dec.select("r.ticker", "r.price", "r.size", "r.exchange", F.unix_micros("r.timestamp"),
                     "exact", "value").collect()
    assert len(out) == len(rows)
    for got, src in zip(out, rows):
        assert got[5]
        assert (got[0], got[2], got[3], got[4]) == (src[0], src[2], src[3], src[4])
        assert (math.isnan(got[1]) and math.isnan(src[1])) or \
            struct.pack("<d", got[1]) == struct.pack("<d", src[1])
        rec, used = read_record(schemas.TRADE_SCHEMA_JSON, bytes(got[6]))
        assert used == len(got[6]) and rec["size"] == src[2] and rec["timestamp"] == src[4]
