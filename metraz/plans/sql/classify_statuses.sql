SELECT id AS attribute_id, name, symbol, description,
       coalesce(name = 'value', false) OR id IN (94, 98) AS is_value
FROM api_attributes
