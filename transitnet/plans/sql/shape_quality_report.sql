SELECT s.shape_id, count(*) AS rows,
       count(*) FILTER (shape_pt_lat IS NULL OR shape_pt_lon IS NULL OR shape_pt_sequence IS NULL) AS null_rows,
       count(*) - count(DISTINCT (shape_pt_lat, shape_pt_lon, shape_pt_sequence)) AS repeated_rows,
       (SELECT count(*) FROM (
          SELECT shape_pt_sequence FROM shapes o
          WHERE o.shape_id = s.shape_id AND shape_pt_sequence IS NOT NULL AND shape_pt_lat IS NOT NULL AND shape_pt_lon IS NOT NULL
          GROUP BY shape_pt_sequence HAVING count(DISTINCT (shape_pt_lat, shape_pt_lon)) > 1)) AS conflicting_sequences,
       (SELECT count(*) FROM chopped c WHERE c.shape_id = s.shape_id) AS raw_links,
       (SELECT coalesce(sum(sqrt((x2 - x1) * (x2 - x1) + (y2 - y1) * (y2 - y1))), 0.0) FROM chopped c WHERE c.shape_id = s.shape_id) AS length_m
FROM shapes s GROUP BY s.shape_id
