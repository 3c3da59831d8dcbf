-- The area store brought up to date with the change log.
SELECT * FROM area_store
