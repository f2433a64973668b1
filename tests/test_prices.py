"""Prices around news, against a search through all trades."""

import random
from datetime import datetime, timedelta, timezone

from candlewick.operators.prices import moves_after

START = datetime(2026, 5, 4, tzinfo=timezone.utc)


def test_prices_around_news_equal_a_search_through_all_trades(spark):
    rng = random.Random(5)
    at = lambda: START + timedelta(minutes=rng.randrange(600))
    trades = [(rng.choice("AB"), at(), p, o, float(rng.randrange(1, 99))) for p in range(2) for o in range(60)]
    news = [(0, o, rng.choice(["A", "B", "C", ""]), at(), rng.choice([None, 0.5, float("nan")])) for o in range(80)]
    got = moves_after(spark.createDataFrame(news, "topic_partition int, topic_offset long, ticker string, created_at timestamp, score float"),
                      spark.createDataFrame(trades, "ticker string, timestamp timestamp, topic_partition int, topic_offset long, price double"))

    def price(ticker, moment):
        seen = [t[1:] for t in trades if t[0] == ticker and t[1] <= moment]
        return max(seen)[-1] if seen else None

    rows = {r.topic_offset: r for r in got.collect()}
    assert len(rows) == len(news)
    for _, offset, ticker, moment, _ in news:
        before, after = price(ticker, moment), price(ticker, moment + timedelta(minutes=15))
        r = rows[offset]
        assert (r.price_before, r.price_after) == (before, after)
        assert r.ratio == (after / before if before and after else None)


def test_no_trades_and_no_news(spark):
    news = spark.createDataFrame([(0, 1, "A", START)], "topic_partition int, topic_offset long, ticker string, created_at timestamp")
    trades = spark.createDataFrame([], "ticker string, timestamp timestamp, topic_partition int, topic_offset long, price double")
    row = moves_after(news, trades).first()
    assert row.price_before is None and row.price_after is None and row.ratio is None
    assert moves_after(news.limit(0), trades).isEmpty()
