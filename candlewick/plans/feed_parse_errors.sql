-- Feed messages that are not well-formed trades (DuckDB).
WITH good AS (
  SELECT conn_id, recv_seq FROM (
    SELECT conn_id, recv_seq, value FROM feed_messages
    WHERE json_valid(value) AND json_type(value) = 'OBJECT'
  ) WHERE json_type(value, '$.s') = 'VARCHAR'
      AND json_type(value, '$.E') IN ('BIGINT', 'UBIGINT')
      AND json_type(value, '$.p') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
      AND json_type(value, '$.q') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
      AND regexp_full_match(json_extract_string(value, '$.p'),
                            '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
      AND regexp_full_match(json_extract_string(value, '$.q'),
                            '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
)
SELECT conn_id, recv_seq, received_at, value
FROM feed_messages ANTI JOIN good USING (conn_id, recv_seq)
