WITH checks AS (
  SELECT 'variable_catalog' AS table_name, 'primary_key' AS rule, 'variable_id' AS column_name,
         (SELECT coalesce(sum(n), 0) FROM (SELECT variable_id, count(*) n FROM variable_catalog GROUP BY ALL)
          WHERE variable_id IS NULL OR n > 1) AS violating_rows
  UNION ALL SELECT 'ingestion_config', 'primary_key', 'config_id',
         (SELECT coalesce(sum(n), 0) FROM (SELECT config_id, count(*) n FROM ingestion_config GROUP BY ALL) WHERE config_id IS NULL OR n > 1)
  UNION ALL SELECT 'quality_attribute', 'primary_key', 'attribute_id',
         (SELECT coalesce(sum(n), 0) FROM (SELECT attribute_id, count(*) n FROM quality_attribute GROUP BY ALL) WHERE attribute_id IS NULL OR n > 1)
  UNION ALL SELECT 'credit_parameter', 'primary_key', 'parameter_name',
         (SELECT coalesce(sum(n), 0) FROM (SELECT parameter_name, count(*) n FROM credit_parameter GROUP BY ALL) WHERE parameter_name IS NULL OR n > 1)
  UNION ALL SELECT 'ingestion_config', 'unique', 'variable_id,unit_level',
         (SELECT coalesce(sum(n), 0) FROM (SELECT variable_id, unit_level, count(*) n FROM ingestion_config GROUP BY ALL)
          WHERE variable_id IS NOT NULL AND unit_level IS NOT NULL AND n > 1)
  UNION ALL SELECT 'ingestion_config', 'foreign_key', 'variable_id',
         (SELECT count(*) FROM ingestion_config c WHERE c.variable_id IS NOT NULL
            AND NOT EXISTS (SELECT 1 FROM variable_catalog v WHERE v.variable_id = c.variable_id))
  UNION ALL SELECT 'variable_catalog', 'not_null', 'name', (SELECT count(*) FROM variable_catalog WHERE name IS NULL)
  UNION ALL SELECT 'variable_catalog', 'not_null', 'subject_id', (SELECT count(*) FROM variable_catalog WHERE subject_id IS NULL)
  UNION ALL SELECT 'variable_catalog', 'not_null', 'unit_level', (SELECT count(*) FROM variable_catalog WHERE unit_level IS NULL)
  UNION ALL SELECT 'variable_catalog', 'not_null', 'is_active', (SELECT count(*) FROM variable_catalog WHERE is_active IS NULL)
  UNION ALL SELECT 'variable_catalog', 'not_null', 'modified_at', (SELECT count(*) FROM variable_catalog WHERE modified_at IS NULL)
  UNION ALL SELECT 'ingestion_config', 'not_null', 'variable_id', (SELECT count(*) FROM ingestion_config WHERE variable_id IS NULL)
  UNION ALL SELECT 'ingestion_config', 'not_null', 'unit_level', (SELECT count(*) FROM ingestion_config WHERE unit_level IS NULL)
  UNION ALL SELECT 'ingestion_config', 'not_null', 'is_active', (SELECT count(*) FROM ingestion_config WHERE is_active IS NULL)
  UNION ALL SELECT 'quality_attribute', 'not_null', 'is_value', (SELECT count(*) FROM quality_attribute WHERE is_value IS NULL)
  UNION ALL SELECT 'credit_parameter', 'not_null', 'parameter_value', (SELECT count(*) FROM credit_parameter WHERE parameter_value IS NULL)
  UNION ALL SELECT 'variable_catalog', 'max_length', 'name', (SELECT count(*) FROM variable_catalog WHERE length(name) > 400)
  UNION ALL SELECT 'variable_catalog', 'max_length', 'subject_id', (SELECT count(*) FROM variable_catalog WHERE length(subject_id) > 20)
  UNION ALL SELECT 'variable_catalog', 'max_length', 'category', (SELECT count(*) FROM variable_catalog WHERE length(category) > 50)
  UNION ALL SELECT 'variable_catalog', 'max_length', 'measure', (SELECT count(*) FROM variable_catalog WHERE length(measure) > 50)
  UNION ALL SELECT 'variable_catalog', 'max_length', 'unit_of_measure', (SELECT count(*) FROM variable_catalog WHERE length(unit_of_measure) > 50)
  UNION ALL SELECT 'variable_catalog', 'max_length', 'dimension_1', (SELECT count(*) FROM variable_catalog WHERE length(dimension_1) > 200)
  UNION ALL SELECT 'variable_catalog', 'max_length', 'dimension_2', (SELECT count(*) FROM variable_catalog WHERE length(dimension_2) > 200)
  UNION ALL SELECT 'quality_attribute', 'max_length', 'name', (SELECT count(*) FROM quality_attribute WHERE length(name) > 50)
  UNION ALL SELECT 'quality_attribute', 'max_length', 'symbol', (SELECT count(*) FROM quality_attribute WHERE length(symbol) > 10)
  UNION ALL SELECT 'quality_attribute', 'max_length', 'description', (SELECT count(*) FROM quality_attribute WHERE length(description) > 500)
  UNION ALL SELECT 'credit_parameter', 'max_length', 'parameter_name', (SELECT count(*) FROM credit_parameter WHERE length(parameter_name) > 50)
  UNION ALL SELECT 'credit_parameter', 'max_length', 'description', (SELECT count(*) FROM credit_parameter WHERE length(description) > 200)
)
SELECT * FROM checks WHERE violating_rows > 0
