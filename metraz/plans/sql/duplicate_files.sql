SELECT doc_id, count(*) AS copies FROM landing_docs GROUP BY doc_id HAVING count(*) > 1
