-- Routing rules in force at the end of the rule feed.
WITH rl AS (SELECT 'rule' AS source, seq, captured_at,
         CASE WHEN json_type(j) = 'OBJECT' THEN json_extract_string(j, '$.database') END AS database,
         CASE WHEN json_type(j) = 'OBJECT' THEN json_extract_string(j, '$.tableName') END AS table_name,
         CASE WHEN json_type(j) = 'OBJECT' THEN
              CASE WHEN json_extract_string(j, '$.type') IN ('create', 'read') THEN 'insert'
                   ELSE json_extract_string(j, '$.type') END END AS type,
         CASE WHEN json_type(j) = 'OBJECT' THEN coalesce(TRY_CAST(json_extract(j, '$.data') AS MAP(VARCHAR, VARCHAR)), MAP {}::MAP(VARCHAR, VARCHAR)) END AS data,
         CASE WHEN json_type(j) = 'OBJECT' THEN coalesce(TRY_CAST(json_extract(j, '$.before') AS MAP(VARCHAR, VARCHAR)), MAP {}::MAP(VARCHAR, VARCHAR)) END AS before
  FROM (SELECT seq, captured_at, TRY_CAST(value AS JSON) AS j FROM rule_change_log)),
rv AS (
  SELECT (CASE WHEN type = 'delete' THEN before ELSE data END)['source_table'] AS source_table, (CASE WHEN type = 'delete' THEN before ELSE data END)['operate_type'] AS operate_type,
         seq, captured_at, type = 'delete' AS is_delete,
         data['sink_type'] AS sink_type, data['sink_table'] AS sink_table, data['sink_columns'] AS sink_columns,
         coalesce(data['sink_pk'], 'id') AS sink_pk, data['sink_extend'] AS sink_extend
  FROM rl),
ev AS (
  SELECT source_table, operate_type, seq, is_delete, sink_type, sink_table, sink_columns, sink_pk, sink_extend FROM rv
  UNION ALL
  SELECT before['source_table'], before['operate_type'], seq, true, NULL, NULL, NULL, NULL, NULL FROM rl
  WHERE type = 'update' AND NOT (before['source_table'] IS NOT DISTINCT FROM data['source_table']
                                 AND before['operate_type'] IS NOT DISTINCT FROM data['operate_type'])),
lt AS (
  SELECT *, row_number() OVER (PARTITION BY source_table, operate_type ORDER BY seq DESC) AS rn
  FROM ev WHERE source_table IS NOT NULL AND operate_type IS NOT NULL)
SELECT source_table, operate_type, sink_type, sink_table, sink_columns, sink_pk, sink_extend FROM lt WHERE rn = 1 AND NOT is_delete
