-- The posts that contain each entity.
SELECT DISTINCT * FROM ${entity_uses}
