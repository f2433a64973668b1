-- Watermark (2-minute delay) before and after each delivered batch (DuckDB).
WITH b AS (
  SELECT batch_id, max(epoch_us("timestamp") - (((epoch_us("timestamp") % 1000) + 1000) % 1000)) AS m
  FROM trade_ticks GROUP BY batch_id
), r AS (
  SELECT batch_id,
         max(m) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS seen,
         max(m) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
  FROM b
)
SELECT batch_id,
       TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds(seen) AS max_event_time,
       TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds(before - 120000000) AS watermark_before,
       TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds(seen - 120000000) AS watermark_after
FROM r
