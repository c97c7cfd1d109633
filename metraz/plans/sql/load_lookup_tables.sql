SELECT 'variable_catalog' AS table_name, count(*) AS row_count FROM variable_catalog
UNION ALL SELECT 'ingestion_config', count(*) FROM ingestion_config
UNION ALL SELECT 'quality_attribute', count(*) FROM quality_attribute
UNION ALL SELECT 'credit_parameter', count(*) FROM credit_parameter
