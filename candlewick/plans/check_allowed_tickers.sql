-- Kept trades and allowed-ticker violations per batch (DuckDB).
WITH v AS (SELECT DISTINCT batch_id, topic_partition, topic_offset, "timestamp", ticker, price, size, exchange
  FROM trade_ticks WHERE price > 0 AND size > 0 AND ticker IS NOT NULL)
SELECT batch_id, count(*) AS n_rows,
       count(*) FILTER (WHERE NOT (ticker IN ('BTCUSDT', 'ETHUSDT'))) AS violations
FROM v GROUP BY batch_id
