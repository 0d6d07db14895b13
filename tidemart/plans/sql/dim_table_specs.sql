-- Dimension tables the hbase rules require.
WITH rl AS (SELECT 'rule' AS source, seq, captured_at,
         CASE WHEN json_type(j) = 'OBJECT' THEN json_extract_string(j, '$.database') END AS database,
         CASE WHEN json_type(j) = 'OBJECT' THEN json_extract_string(j, '$.tableName') END AS table_name,
         CASE WHEN json_type(j) = 'OBJECT' THEN
              CASE WHEN json_extract_string(j, '$.type') IN ('create', 'read') THEN 'insert'
                   ELSE json_extract_string(j, '$.type') END END AS type,
         CASE WHEN json_type(j) = 'OBJECT' THEN coalesce(TRY_CAST(json_extract(j, '$.data') AS MAP(VARCHAR, VARCHAR)), MAP {}::MAP(VARCHAR, VARCHAR)) END AS data,
         CASE WHEN json_type(j) = 'OBJECT' THEN coalesce(TRY_CAST(json_extract(j, '$.before') AS MAP(VARCHAR, VARCHAR)), MAP {}::MAP(VARCHAR, VARCHAR)) END AS before
  FROM (SELECT seq, captured_at, TRY_CAST(value AS JSON) AS j FROM rule_change_log)),
im AS (
  SELECT data['sink_table'] AS sink_table, seq, data['sink_columns'] AS sink_columns,
         coalesce(data['sink_pk'], 'id') AS sink_pk, data['sink_extend'] AS sink_extend
  FROM rl WHERE type IN ('insert', 'update') AND data['sink_type'] = 'hbase'),
lt AS (SELECT sink_table, arg_max(sink_pk, seq) AS pk, arg_max(sink_extend, seq) AS sink_extend FROM im GROUP BY sink_table),
cl AS (
  SELECT DISTINCT sink_table, column_name FROM (
    SELECT sink_table, unnest(string_split(sink_columns, ',')) AS column_name FROM im
    UNION ALL SELECT sink_table, pk FROM lt) WHERE column_name <> '')
SELECT cl.sink_table, cl.column_name, cl.column_name = lt.pk AS is_pk, lt.sink_extend FROM cl JOIN lt USING (sink_table)
