-- Sliding candles with a non-positive, NaN or infinite price, a missing price or no positive volume (DuckDB).
WITH t AS (
  SELECT DISTINCT * FROM trade_ticks WHERE "timestamp" IS NOT NULL
), x AS (
  SELECT t.*, (epoch_us("timestamp") - (((epoch_us("timestamp") % 10000000) + 10000000) % 10000000))
              - i * 10000000 AS start_us
  FROM t, range(6) AS r(i)
), c AS (
  SELECT TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds(start_us) AS window_start,
         ticker,
         first(price ORDER BY "timestamp", topic_partition, topic_offset) FILTER (WHERE price IS NOT NULL) AS "open",
         max(price) AS high,
         min(price) AS low,
         last(price ORDER BY "timestamp", topic_partition, topic_offset) FILTER (WHERE price IS NOT NULL) AS "close",
         CAST(sum(size) AS BIGINT) AS volume
  FROM x GROUP BY start_us, ticker
), f AS (
  SELECT *, coalesce(low <= 0 OR isnan(high) OR high = 'infinity'::DOUBLE
                     OR "open" IS NULL OR high IS NULL OR low IS NULL OR "close" IS NULL, false) AS bad_price,
         volume IS NULL OR volume <= 0 AS bad_volume
  FROM c
)
SELECT window_start, ticker, low, high, volume, bad_price, bad_volume
FROM f WHERE bad_price OR bad_volume
