SELECT batch_id, sum(CASE WHEN status = 'ERROR' THEN 1 ELSE 0 END) AS error_count,
       sum(CASE WHEN status = 'OK' THEN 1 ELSE 0 END) AS ok_count,
       sum(coalesce(row_count, 0)) AS total_rows
FROM ingestion_log GROUP BY batch_id
