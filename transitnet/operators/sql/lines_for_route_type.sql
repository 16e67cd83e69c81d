SELECT t.shape_id, count(*) AS n_trips
FROM trips t
WHERE t.shape_id IS NOT NULL
  AND t.route_id IN (SELECT route_id FROM routes WHERE route_type = 3)
  AND t.shape_id IN (SELECT shape_id FROM shapes)
GROUP BY t.shape_id
