-- Trade messages per header, flagging unknown magic bytes and schema ids (DuckDB).
WITH f AS (
  SELECT CASE WHEN octet_length(value) >= 1 THEN CAST('0x' || substr(hex(value), 1, 2) AS INTEGER) END AS magic,
         CASE WHEN octet_length(value) >= 5 THEN
           CAST(CAST('0x' || substr(hex(value), 3, 8) AS BIGINT)
                - CASE WHEN CAST('0x' || substr(hex(value), 3, 8) AS BIGINT) >= 2147483648
                       THEN 4294967296 ELSE 0 END AS INTEGER) END AS schema_id
  FROM trade_messages
)
SELECT magic, schema_id,
       coalesce(magic = 0 AND schema_id IN (SELECT schema_id FROM schema_registry), false) AS known,
       count(*) AS messages
FROM f GROUP BY magic, schema_id
