SELECT ingestion_date, variable_id, page, count(DISTINCT doc_id) AS files
FROM landing_docs GROUP BY ALL HAVING count(DISTINCT doc_id) > 1
