import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from candlewick.operators import candles as C

BASE = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
SCHEMA = ("topic_partition int, topic_offset long, timestamp timestamp, ticker string, "
          "price double, size long")

trade = st.tuples(
    st.integers(0, 3),                                   # partition
    st.integers(-5, 400_000_000),                        # event time, microseconds after BASE
    st.sampled_from(["A", "B", None]),
    st.one_of(st.none(), st.floats(-5, 5, allow_nan=False), st.just(float("nan"))),
    st.one_of(st.none(), st.integers(-3, 9)),
)


def _naive(df, duration_us, slide_us):
    """Every trade copied into each window containing it, then one group per window."""
    us = F.unix_micros("timestamp")
    last = us - F.pmod(us, F.lit(slide_us))
    starts = F.sequence(last - F.lit(duration_us - slide_us), last, F.lit(slide_us).cast("long"))
    key = F.when(F.col("price").isNotNull(),
                 F.struct("timestamp", "topic_partition", "topic_offset", "price"))
    return (df.withColumn("s", F.explode(starts)).where(F.col("s") + duration_us > us)
            .groupBy("s", "ticker")
            .agg(F.min(key).alias("f"), F.max(key).alias("l"), F.max("price").alias("high"),
                 F.min("price").alias("low"), F.sum("size").alias("volume"))
            .select(F.timestamp_micros("s").alias("window_start"),
                    F.timestamp_micros(F.col("s") + duration_us).alias("window_end"), "ticker",
                    F.col("f.price").alias("open"), "high", "low",
                    F.col("l.price").alias("close"), "volume"))


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(trade, min_size=1, max_size=60),
       st.sampled_from([(60, 10), (60, 60), (300, 60), (45, 15)]))
def test_pane_candles_equal_window_by_window_candles(spark, rows, shape):
    # Generated trades with ties, nulls, NaN and pre-epoch-aligned times.
    data = [(p, i, BASE + dt.timedelta(microseconds=t), tk, pr, sz)
            for i, (p, t, tk, pr, sz) in enumerate(rows)]
    df = spark.createDataFrame(data, SCHEMA)
    duration, slide = shape
    got = C.ohlcv(df, duration * 1_000_000, slide * 1_000_000)
    want = _naive(df, duration * 1_000_000, slide * 1_000_000)
    as_text = [F.col(c).cast("string").alias(c) for c in want.columns]
    assert got.select(*as_text).exceptAll(want.select(*as_text)).count() == 0
    assert want.select(*as_text).exceptAll(got.select(*as_text)).count() == 0
