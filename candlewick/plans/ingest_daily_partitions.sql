-- Rows written per table and UTC day of event time (DuckDB).
WITH v AS (SELECT DISTINCT batch_id, topic_partition, topic_offset, "timestamp", ticker, price, size, exchange
  FROM trade_ticks WHERE price > 0 AND size > 0 AND ticker IS NOT NULL),
a AS (SELECT batch_id,
             count(*) FILTER (WHERE NOT (price BETWEEN 0.00001 AND 1000000)
                                 OR NOT (ticker IN ('BTCUSDT', 'ETHUSDT'))) = 0 AS success
      FROM v GROUP BY batch_id)
SELECT CASE WHEN a.success THEN 'accepted' ELSE 'dead_letter' END AS destination,
       CAST(timezone('UTC', "timestamp") AS DATE) AS "day", count(*) AS n_rows
FROM v JOIN a USING (batch_id)
GROUP BY 1, 2
