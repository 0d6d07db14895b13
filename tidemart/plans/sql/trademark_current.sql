-- Brand table kept current by its change log.
WITH db AS (SELECT 'db' AS source, seq, captured_at,
         CASE WHEN json_type(j) = 'OBJECT' THEN json_extract_string(j, '$.database') END AS database,
         CASE WHEN json_type(j) = 'OBJECT' THEN json_extract_string(j, '$.tableName') END AS table_name,
         CASE WHEN json_type(j) = 'OBJECT' THEN
              CASE WHEN json_extract_string(j, '$.type') IN ('create', 'read') THEN 'insert'
                   ELSE json_extract_string(j, '$.type') END END AS type,
         CASE WHEN json_type(j) = 'OBJECT' THEN coalesce(TRY_CAST(json_extract(j, '$.data') AS MAP(VARCHAR, VARCHAR)), MAP {}::MAP(VARCHAR, VARCHAR)) END AS data,
         CASE WHEN json_type(j) = 'OBJECT' THEN coalesce(TRY_CAST(json_extract(j, '$.before') AS MAP(VARCHAR, VARCHAR)), MAP {}::MAP(VARCHAR, VARCHAR)) END AS before
  FROM (SELECT seq, captured_at, TRY_CAST(value AS JSON) AS j FROM db_change_log)),
ch AS (
  SELECT * FROM (
    SELECT TRY_CAST((CASE WHEN type = 'delete' THEN before ELSE data END)['id'] AS BIGINT) AS id, type, data['tm_name'] AS tm_name, data['logo_url'] AS logo_url,
           row_number() OVER (PARTITION BY TRY_CAST((CASE WHEN type = 'delete' THEN before ELSE data END)['id'] AS BIGINT) ORDER BY seq DESC) AS rn
    FROM db WHERE table_name = 'base_trademark' AND type IN ('insert', 'update', 'delete')) WHERE rn = 1 AND id IS NOT NULL)
SELECT coalesce(c.id, s.id) AS id, CASE WHEN c.id IS NOT NULL THEN c.tm_name ELSE s.tm_name END AS tm_name, CASE WHEN c.id IS NOT NULL THEN c.logo_url ELSE s.logo_url END AS logo_url FROM dim_base_trademark s FULL OUTER JOIN ch c ON s.id = c.id WHERE c.type IS DISTINCT FROM 'delete'
