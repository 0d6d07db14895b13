-- User dimension kept current by its change log.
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
    SELECT TRY_CAST((CASE WHEN type = 'delete' THEN before ELSE data END)['id'] AS BIGINT) AS id, type, data['login_name'] AS login_name, data['nick_name'] AS nick_name, data['name'] AS name, data['user_level'] AS user_level, TRY_CAST(data['birthday'] AS DATE) AS birthday, data['gender'] AS gender, data['create_time'] AS create_time, data['operate_time'] AS operate_time,
           row_number() OVER (PARTITION BY TRY_CAST((CASE WHEN type = 'delete' THEN before ELSE data END)['id'] AS BIGINT) ORDER BY seq DESC) AS rn
    FROM db WHERE table_name = 'user_info' AND type IN ('insert', 'update', 'delete')) WHERE rn = 1 AND id IS NOT NULL)
SELECT coalesce(c.id, s.id) AS id, CASE WHEN c.id IS NOT NULL THEN c.login_name ELSE s.login_name END AS login_name, CASE WHEN c.id IS NOT NULL THEN c.nick_name ELSE s.nick_name END AS nick_name, CASE WHEN c.id IS NOT NULL THEN c.name ELSE s.name END AS name, CASE WHEN c.id IS NOT NULL THEN c.user_level ELSE s.user_level END AS user_level, CASE WHEN c.id IS NOT NULL THEN c.birthday ELSE s.birthday END AS birthday, CASE WHEN c.id IS NOT NULL THEN c.gender ELSE s.gender END AS gender, CASE WHEN c.id IS NOT NULL THEN c.create_time ELSE s.create_time END AS create_time, CASE WHEN c.id IS NOT NULL THEN c.operate_time ELSE s.operate_time END AS operate_time FROM dim_user_info s FULL OUTER JOIN ch c ON s.id = c.id WHERE c.type IS DISTINCT FROM 'delete'
