WITH landed_files AS (
    SELECT ingestion_date, variable_id, count(*) AS landed_files,
           sum(coalesce(list_sum(list_transform(results, lambda u: coalesce(len(u."values"), 0))), 0)) AS landed_rows
    FROM files GROUP BY ALL
),
loads AS (
    SELECT CASE WHEN regexp_full_match(batch_id, '[0-9]{4}-[0-9]{2}-[0-9]{2}(-r[0-9]+)?')
                THEN TRY_CAST(left(batch_id, 10) AS DATE) END AS ingestion_date,
           variable_id, count(*) FILTER (status = 'OK') AS ok_entries, sum(coalesce(row_count, 0)) AS reported_rows
    FROM ingestion_log WHERE variable_id IS NOT NULL GROUP BY ALL
),
both_sides AS (
    SELECT coalesce(f.ingestion_date, l.ingestion_date) AS ingestion_date, coalesce(f.variable_id, l.variable_id) AS variable_id,
           coalesce(landed_files, 0) AS landed_files, coalesce(landed_rows, 0) AS landed_rows,
           coalesce(ok_entries, 0) AS ok_entries, coalesce(reported_rows, 0) AS reported_rows
    FROM landed_files f FULL JOIN loads l ON l.ingestion_date = f.ingestion_date AND l.variable_id = f.variable_id
)
SELECT *, CASE WHEN landed_files = 0 AND ok_entries = 0 THEN 'failed' WHEN landed_files = 0 THEN 'not landed'
               WHEN ok_entries = 0 THEN 'not confirmed' WHEN reported_rows <> landed_rows THEN 'rows differ'
               ELSE 'agrees' END AS finding
FROM both_sides
