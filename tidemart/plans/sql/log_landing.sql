-- Every raw line with its arrival day at UTC+08:00.
WITH x AS (SELECT 1)
SELECT CAST(received_at AT TIME ZONE 'Asia/Shanghai' AS DATE) AS dt, seq, line FROM app_log_lines
