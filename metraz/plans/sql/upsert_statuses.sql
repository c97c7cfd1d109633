SELECT coalesce(t.attribute_id, s.attribute_id) AS attribute_id,
       CASE WHEN s.attribute_id IS NOT NULL THEN s.name ELSE t.name END AS name,
       CASE WHEN s.attribute_id IS NOT NULL THEN s.symbol ELSE t.symbol END AS symbol,
       CASE WHEN s.attribute_id IS NOT NULL THEN s.description ELSE t.description END AS description,
       CASE WHEN s.attribute_id IS NOT NULL THEN s.is_value ELSE t.is_value END AS is_value
FROM quality_attribute t FULL OUTER JOIN (SELECT id AS attribute_id, name, symbol, description,
       coalesce(name = 'value', false) OR id IN (94, 98) AS is_value
FROM api_attributes) s ON s.attribute_id = t.attribute_id
