SELECT a.shape_id, CAST(count(*) AS INTEGER) AS n_points,
       coalesce(sum(sqrt((b.x - a.x) * (b.x - a.x) + (b.y - a.y) * (b.y - a.y))), 0.0) AS length_m
FROM line_points a LEFT JOIN line_points b ON a.shape_id = b.shape_id AND b.i = a.i + 1
GROUP BY a.shape_id
