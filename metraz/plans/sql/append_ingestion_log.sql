SELECT * FROM ingestion_log
UNION ALL
SELECT (SELECT coalesce(max(log_id), 0) FROM ingestion_log) + row_number() OVER (ORDER BY batch_id, variable_id) AS log_id,
       batch_id, variable_id, 'OK' AS status, CAST(row_count AS INTEGER) AS row_count,
       TIMESTAMPTZ '2026-01-01 00:00:00+00' AS started_at, TIMESTAMPTZ '2026-01-01 00:00:00+00' AS finished_at,
       CAST(NULL AS VARCHAR) AS message
FROM (SELECT strftime(p.ingestion_date, '%Y-%m-%d') AS batch_id, p.variable_id, coalesce(l.n, 0) AS row_count
      FROM (SELECT DISTINCT ingestion_date, variable_id FROM landing_docs) p
      LEFT JOIN (SELECT ingestion_date, variable_id, count(*) AS n FROM landed GROUP BY ALL) l
        ON l.ingestion_date = p.ingestion_date AND l.variable_id = p.variable_id)
