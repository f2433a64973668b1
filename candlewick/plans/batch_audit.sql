-- Verdict per delivered batch under the trade suite (DuckDB).
WITH d AS (SELECT DISTINCT * FROM trade_ticks),
f AS (SELECT *, coalesce(price > 0 AND size > 0 AND ticker IS NOT NULL, false) AS ok FROM d)
SELECT batch_id,
       count(*) FILTER (WHERE ok) AS n_rows,
       count(*) FILTER (WHERE ok AND NOT (price BETWEEN 0.00001 AND 1000000)) AS price_violations,
       count(*) FILTER (WHERE ok AND NOT (ticker IN ('BTCUSDT', 'ETHUSDT'))) AS ticker_violations,
       price_violations + ticker_violations = 0 AS success
FROM f GROUP BY batch_id
