-- Disallowed ticker spellings among kept trades, with rows and batches (DuckDB).
WITH v AS (SELECT DISTINCT batch_id, topic_partition, topic_offset, "timestamp", ticker, price, size, exchange
  FROM trade_ticks WHERE price > 0 AND size > 0 AND ticker IS NOT NULL)
SELECT ticker, count(*) AS n_rows, count(DISTINCT batch_id) AS batches
FROM v WHERE NOT (ticker IN ('BTCUSDT', 'ETHUSDT')) GROUP BY ticker
