-- Each area with its parent city and grandparent province.
SELECT a.id AS area_id, a.name AS area, b.id AS city_id, b.name AS city,
       c.id AS province_id, c.name AS province
FROM area_nodes a JOIN area_nodes b ON a.pid = b.id JOIN area_nodes c ON b.pid = c.id
