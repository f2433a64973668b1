-- Latest registered schema of each subject (DuckDB).
SELECT subject, arg_max(schema_id, version) AS schema_id, max(version) AS version,
       arg_max(schema_json, version) AS schema_json
FROM schema_registry GROUP BY subject
