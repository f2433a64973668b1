-- Distinct deliveries passing the ingest filter (DuckDB).
SELECT DISTINCT batch_id, topic_partition, topic_offset, "timestamp", ticker, price, size, exchange
  FROM trade_ticks WHERE price > 0 AND size > 0 AND ticker IS NOT NULL
