-- Sliding candles closed by the final watermark (DuckDB).
WITH t AS (
  SELECT DISTINCT * FROM trade_ticks WHERE "timestamp" IS NOT NULL
), fin AS (
  SELECT max(epoch_us("timestamp") - (((epoch_us("timestamp") % 1000) + 1000) % 1000)) - 120000000 AS wm
  FROM trade_ticks
), x AS (
  SELECT t.*, (epoch_us("timestamp") - (((epoch_us("timestamp") % 10000000) + 10000000) % 10000000))
              - i * 10000000 AS start_us
  FROM t, range(6) AS r(i)
)
SELECT TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds(start_us) AS window_start,
       TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds(start_us + 60000000) AS window_end,
       ticker,
       first(price ORDER BY "timestamp", topic_partition, topic_offset) FILTER (WHERE price IS NOT NULL) AS "open",
       max(price) AS high,
       min(price) AS low,
       last(price ORDER BY "timestamp", topic_partition, topic_offset) FILTER (WHERE price IS NOT NULL) AS "close",
       CAST(sum(size) AS BIGINT) AS volume
FROM x
WHERE start_us + 60000000 <= (SELECT wm FROM fin)
GROUP BY start_us, ticker
