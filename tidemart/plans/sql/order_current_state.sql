-- Latest state of every order.
WITH db AS (SELECT 'db' AS source, seq, captured_at,
         CASE WHEN json_type(j) = 'OBJECT' THEN json_extract_string(j, '$.database') END AS database,
         CASE WHEN json_type(j) = 'OBJECT' THEN json_extract_string(j, '$.tableName') END AS table_name,
         CASE WHEN json_type(j) = 'OBJECT' THEN
              CASE WHEN json_extract_string(j, '$.type') IN ('create', 'read') THEN 'insert'
                   ELSE json_extract_string(j, '$.type') END END AS type,
         CASE WHEN json_type(j) = 'OBJECT' THEN coalesce(TRY_CAST(json_extract(j, '$.data') AS MAP(VARCHAR, VARCHAR)), MAP {}::MAP(VARCHAR, VARCHAR)) END AS data,
         CASE WHEN json_type(j) = 'OBJECT' THEN coalesce(TRY_CAST(json_extract(j, '$.before') AS MAP(VARCHAR, VARCHAR)), MAP {}::MAP(VARCHAR, VARCHAR)) END AS before
  FROM (SELECT seq, captured_at, TRY_CAST(value AS JSON) AS j FROM db_change_log)),
oc AS (
  SELECT TRY_CAST(data['id'] AS BIGINT) AS order_id, seq, data,
         row_number() OVER (PARTITION BY TRY_CAST(data['id'] AS BIGINT) ORDER BY seq DESC) AS rn,
         count(*) OVER (PARTITION BY TRY_CAST(data['id'] AS BIGINT)) AS n_changes
  FROM db WHERE table_name = 'order_info' AND type IN ('insert', 'update'))
SELECT order_id, data['order_status'] AS order_status,
       TRY_CAST(data['user_id'] AS BIGINT) AS user_id,
       TRY_CAST(data['province_id'] AS BIGINT) AS province_id,
       TRY_CAST(data['total_amount'] AS DECIMAL(16,2)) AS total_amount,
       (try_strptime(data['create_time'] || '+08:00', '%Y-%m-%d %H:%M:%S%z') AT TIME ZONE 'UTC') AS create_time,
       (try_strptime(data['operate_time'] || '+08:00', '%Y-%m-%d %H:%M:%S%z') AT TIME ZONE 'UTC') AS operate_time,
       seq AS last_seq, n_changes
FROM oc WHERE order_id IS NOT NULL AND rn = 1
