SELECT s.shape_id, coalesce(u.trips, 0) AS trips, coalesce(u.routes, 0) AS routes
FROM (SELECT DISTINCT shape_id FROM shapes) s
LEFT JOIN (
  SELECT shape_id, count(*) AS trips, count(DISTINCT route_id) AS routes
  FROM trips WHERE shape_id IS NOT NULL GROUP BY shape_id) u ON u.shape_id = s.shape_id
