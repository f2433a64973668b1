"""News scores per ticker and minute, streamed in parts with stops between."""

import collections
import math

import pytest
from pyspark.sql import functions as F

from candlewick import schemas
from candlewick.plans import candles as CP
from candlewick.plans import messages as MP
from candlewick.plans import streams as S
from candlewick.sinks.tables import DAY, read_partitioned
from candlewick.sources import registry as R
from candlewick.sources.tables import schema_registry, sentiment_messages, sentiment_tickers
from candlewick.streaming import jobs as J


def _plain(spark, folder):
    tags = collections.defaultdict(set)
    for p, o, ticker in map(tuple, sentiment_tickers(spark, folder).collect()):
        tags[p, o].add(ticker)
    scores = collections.defaultdict(list)
    for r in MP.sentiment_decode(spark, folder).where("created_at is not null").distinct().collect():
        for ticker in tags[r.topic_partition, r.topic_offset]:
            scores[r.created_at.replace(second=0, microsecond=0), ticker].append(r.sentiment_score)
    return scores


def _check(spark, folder, rows):
    want = _plain(spark, folder)
    candles = {(r.window_start, r.ticker): r for r in CP.ohlcv_tumbling(spark, folder).collect()}
    rows = {(r.window_start, r.ticker): r for r in rows.collect()}
    assert want and set(rows) == set(want)
    for key, r in rows.items():
        scored = [s for s in want[key] if s is not None and not math.isnan(s)]
        assert (r.messages, r.scored) == (len(want[key]), len(scored))
        assert r.mean_score == (pytest.approx(sum(scored) / len(scored)) if scored else None)
        candle = candles.get(key)
        assert repr([r[c] for c in ("open", "high", "low", "close", "volume")]) == \
            repr([candle and candle[c] for c in ("open", "high", "low", "close", "volume")])


def test_scores_per_minute_equal_plain_python(spark, sf_odd):
    _check(spark, sf_odd, S.sentiment_by_ticker(spark, sf_odd))


def test_timed_scores_go_on_after_a_stop_and_take_late_messages(spark, tmp_path, sf_small):
    source, table, checkpoint = (str(tmp_path / n) for n in ("in", "scores", "checkpoint"))
    (tmp_path / "in").mkdir()
    text = R.schema_json(schema_registry(spark, sf_small), 2)
    stream = spark.readStream.schema(schemas.MESSAGES).parquet(source)
    newest_first = sentiment_messages(spark, sf_small).withColumn("_part", F.col("topic_offset") % 2)
    for part in (1, 0):
        newest_first.where(F.col("_part") == part).drop("_part").coalesce(1).write.mode("append").parquet(source)
        query = J.start_ticker_scores(stream, text, sentiment_tickers(spark, sf_small), table, checkpoint, "1 second")
        try:
            query.processAllAvailable()
        finally:
            query.stop()
    _check(spark, sf_small, J.sentiment_per_minute(read_partitioned(spark, table, J.SCORES, [DAY]),
                                                   CP.ohlcv_tumbling(spark, sf_small)))
