-- Trades that arrive behind the watermark of their batch (DuckDB).
WITH b AS (
  SELECT batch_id, max(epoch_us("timestamp") - (((epoch_us("timestamp") % 1000) + 1000) % 1000)) AS m
  FROM trade_ticks GROUP BY batch_id
), r AS (
  SELECT batch_id,
         max(m) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 120000000 AS wm
  FROM b
), t AS (
  SELECT DISTINCT * FROM trade_ticks WHERE "timestamp" IS NOT NULL
), x AS (
  SELECT t.*, r.wm,
         (SELECT count(*) FROM range(6) AS k(i)
          WHERE (epoch_us(t."timestamp") - (((epoch_us(t."timestamp") % 10000000) + 10000000) % 10000000))
                - i * 10000000 + 60000000 <= r.wm) AS lost
  FROM t JOIN r USING (batch_id)
)
SELECT topic_partition, topic_offset, batch_id, ticker, "timestamp",
       CAST(lost AS INTEGER) AS windows_lost, lost = 6 AS dropped,
       wm - epoch_us("timestamp") AS lateness
FROM x WHERE lost > 0
