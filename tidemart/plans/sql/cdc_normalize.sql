-- Both change logs as typed change rows.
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
  FROM (SELECT seq, captured_at, TRY_CAST(value AS JSON) AS j FROM rule_change_log))
SELECT * FROM db UNION ALL SELECT * FROM rl
