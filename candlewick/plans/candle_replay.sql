-- Candles the streaming job emits when batches arrive in order (DuckDB):
-- a trade counts in a window only if the window was still open under the
-- watermark of its batch; windows closed by the final watermark are emitted.
WITH b AS (
  SELECT batch_id, max(epoch_us("timestamp") - (((epoch_us("timestamp") % 1000) + 1000) % 1000)) AS m
  FROM trade_ticks GROUP BY batch_id
), r AS (
  SELECT batch_id,
         max(m) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 120000000 AS wm
  FROM b
), fin AS (
  SELECT max(m) - 120000000 AS wm FROM b
), t AS (
  SELECT DISTINCT * FROM trade_ticks WHERE "timestamp" IS NOT NULL
), x AS (
  SELECT t.*, r.wm, (epoch_us("timestamp") - (((epoch_us("timestamp") % 10000000) + 10000000) % 10000000))
              - i * 10000000 AS start_us
  FROM t JOIN r USING (batch_id), range(6) AS k(i)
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
WHERE (wm IS NULL OR start_us + 60000000 > wm)
  AND start_us + 60000000 <= (SELECT wm FROM fin)
GROUP BY start_us, ticker
