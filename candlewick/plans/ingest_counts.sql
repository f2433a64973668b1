-- Delivered, distinct, dropped and kept rows per batch, and the table they went to (DuckDB).
WITH p AS (
  SELECT topic_partition, topic_offset, count(*) AS copies, any_value(batch_id) AS batch_id,
         bool_or(coalesce(price > 0 AND size > 0 AND ticker IS NOT NULL, false)) AS ok,
         bool_or(coalesce(NOT (price BETWEEN 0.00001 AND 1000000), false)
                 OR coalesce(NOT (ticker IN ('BTCUSDT', 'ETHUSDT')), false)) AS bad
  FROM trade_ticks GROUP BY topic_partition, topic_offset
)
SELECT batch_id, CAST(sum(copies) AS BIGINT) AS delivered, count(*) AS distinct_rows,
       count(*) FILTER (WHERE NOT ok) AS dropped, count(*) FILTER (WHERE ok) AS kept,
       CASE WHEN count(*) FILTER (WHERE ok) = 0 THEN NULL
            WHEN count(*) FILTER (WHERE ok AND bad) = 0 THEN 'accepted'
            ELSE 'dead_letter' END AS destination
FROM p GROUP BY batch_id
