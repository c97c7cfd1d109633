SELECT e.variable_id, e.error_count, e.first_error_at, e.last_error_at, m.message AS last_message,
       coalesce(ok.last_ok > e.last_error_at, false) AS recovered
FROM (SELECT variable_id, count(*) AS error_count, min(started_at) AS first_error_at, max(started_at) AS last_error_at
      FROM ingestion_log WHERE status = 'ERROR' AND variable_id IS NOT NULL GROUP BY ALL) e
JOIN (SELECT variable_id, message FROM ingestion_log WHERE status = 'ERROR' AND variable_id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY variable_id ORDER BY started_at DESC, log_id DESC) = 1) m
  ON m.variable_id = e.variable_id
LEFT JOIN (SELECT variable_id, max(started_at) AS last_ok FROM ingestion_log WHERE status = 'OK' GROUP BY ALL) ok
  ON ok.variable_id = e.variable_id
