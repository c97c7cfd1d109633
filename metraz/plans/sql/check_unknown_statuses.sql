SELECT DISTINCT v.attrId AS attribute_id
FROM (SELECT unnest(u."values") AS v FROM (SELECT unnest(results) AS u FROM landing_docs))
WHERE v.attrId IS NULL OR NOT EXISTS (SELECT 1 FROM quality_attribute q WHERE q.attribute_id = v.attrId)
