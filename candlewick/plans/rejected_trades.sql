-- Distinct deliveries the ingest filter drops, with the first failed condition (DuckDB).
SELECT DISTINCT batch_id, topic_partition, topic_offset, reason
FROM (SELECT *, CASE WHEN price IS NULL THEN 'null_price'
                     WHEN NOT price > 0 THEN 'price_not_positive'
                     WHEN size IS NULL THEN 'null_size'
                     WHEN NOT size > 0 THEN 'size_not_positive'
                     WHEN ticker IS NULL THEN 'null_ticker' END AS reason
      FROM trade_ticks)
WHERE reason IS NOT NULL
