-- Trade rows from well-formed exchange-feed messages (DuckDB).
WITH m AS (
  SELECT conn_id, recv_seq, value,
         CASE WHEN json_valid(value) THEN json_type(value) END AS t
  FROM feed_messages
), f AS (
  SELECT conn_id, recv_seq,
         json_extract_string(value, '$.s') AS s,
         json_extract_string(value, '$.p') AS p,
         json_extract_string(value, '$.q') AS q,
         json_extract(value, '$.E') AS e,
         json_type(value, '$.s') AS ts, json_type(value, '$.p') AS tp,
         json_type(value, '$.q') AS tq, json_type(value, '$.E') AS te
  FROM m WHERE t = 'OBJECT'
), ok AS (
  SELECT * FROM f
  WHERE ts = 'VARCHAR' AND te IN ('BIGINT', 'UBIGINT')
    AND tp IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
    AND tq IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
    AND regexp_full_match(p, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
    AND regexp_full_match(q, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
)
SELECT conn_id, recv_seq, s AS ticker, CAST(p AS DOUBLE) AS price,
       CAST(trunc(CAST(q AS DECIMAL(38, 9))) AS BIGINT) AS size, 'BINANCE' AS exchange,
       TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds(CAST(e AS BIGINT) * 1000) AS "timestamp"
FROM ok
