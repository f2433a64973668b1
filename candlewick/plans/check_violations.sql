-- Every kept trade breaking a check, once per check (DuckDB).
WITH v AS (SELECT DISTINCT batch_id, topic_partition, topic_offset, "timestamp", ticker, price, size, exchange
  FROM trade_ticks WHERE price > 0 AND size > 0 AND ticker IS NOT NULL)
SELECT topic_partition, topic_offset, 'price_range' AS check_name, batch_id, ticker, price
FROM v WHERE NOT (price BETWEEN 0.00001 AND 1000000)
UNION ALL
SELECT topic_partition, topic_offset, 'allowed_ticker' AS check_name, batch_id, ticker, price
FROM v WHERE NOT (ticker IN ('BTCUSDT', 'ETHUSDT'))
