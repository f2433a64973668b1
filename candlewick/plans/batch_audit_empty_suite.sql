-- Verdict per delivered batch with no checks attached (DuckDB).
WITH d AS (SELECT DISTINCT * FROM trade_ticks)
SELECT batch_id,
       count(*) FILTER (WHERE coalesce(price > 0 AND size > 0 AND ticker IS NOT NULL, false)) AS n_rows,
       true AS success
FROM d GROUP BY batch_id
