-- 5-minute candles every minute over distinct deliveries (DuckDB).
WITH t AS (
  SELECT DISTINCT * FROM trade_ticks WHERE "timestamp" IS NOT NULL
), x AS (
  SELECT t.*, (epoch_us("timestamp") - (((epoch_us("timestamp") % 60000000) + 60000000) % 60000000))
              - i * 60000000 AS start_us
  FROM t, range(5) AS r(i)
)
SELECT TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds(start_us) AS window_start,
       TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds(start_us + 300000000) AS window_end,
       ticker,
       first(price ORDER BY "timestamp", topic_partition, topic_offset) FILTER (WHERE price IS NOT NULL) AS "open",
       max(price) AS high,
       min(price) AS low,
       last(price ORDER BY "timestamp", topic_partition, topic_offset) FILTER (WHERE price IS NOT NULL) AS "close",
       CAST(sum(size) AS BIGINT) AS volume
FROM x
GROUP BY start_us, ticker
