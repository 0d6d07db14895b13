-- Database changes routed by the rule in force, listed columns only.
WITH db AS (SELECT 'db' AS source, seq, captured_at,
         CASE WHEN json_type(j) = 'OBJECT' THEN json_extract_string(j, '$.database') END AS database,
         CASE WHEN json_type(j) = 'OBJECT' THEN json_extract_string(j, '$.tableName') END AS table_name,
         CASE WHEN json_type(j) = 'OBJECT' THEN
              CASE WHEN json_extract_string(j, '$.type') IN ('create', 'read') THEN 'insert'
                   ELSE json_extract_string(j, '$.type') END END AS type,
         CASE WHEN json_type(j) = 'OBJECT' THEN coalesce(TRY_CAST(json_extract(j, '$.data') AS MAP(VARCHAR, VARCHAR)), MAP {}::MAP(VARCHAR, VARCHAR)) END AS data,
         CASE WHEN json_type(j) = 'OBJECT' THEN coalesce(TRY_CAST(json_extract(j, '$.before') AS MAP(VARCHAR, VARCHAR)), MAP {}::MAP(VARCHAR, VARCHAR)) END AS before
  FROM (SELECT seq, captured_at, TRY_CAST(value AS JSON) AS j FROM db_change_log)),
rl AS (SELECT 'rule' AS source, seq, captured_at,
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
inf AS (
  SELECT c.*, r.seq AS rule_seq, r.is_delete, r.sink_type, r.sink_table, r.sink_columns, r.sink_pk
  FROM (SELECT * FROM db WHERE type IS DISTINCT FROM 'delete') c
  LEFT JOIN LATERAL (
    SELECT * FROM rv WHERE rv.source_table = c.table_name AND rv.operate_type = c.type
      AND rv.captured_at <= c.captured_at ORDER BY rv.seq DESC LIMIT 1) r ON true),
rt AS (SELECT * FROM inf WHERE rule_seq IS NOT NULL AND NOT is_delete AND sink_type IN ('kafka', 'hbase'))
SELECT seq, table_name AS source_table, type AS operate_type, sink_type, sink_table, sink_pk,
       map_from_entries(list_filter(map_entries(data), lambda e: list_contains(string_split(sink_columns, ','), e.key))) AS data
FROM rt
