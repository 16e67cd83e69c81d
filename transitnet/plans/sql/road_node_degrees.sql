SELECT d.node_id, n.x, n.y, CAST(d.degree AS INTEGER) AS degree
FROM (
  SELECT node_id, count(*) AS degree FROM (
    SELECT from_node AS node_id FROM distinct_segments
    UNION ALL SELECT to_node FROM distinct_segments)
  GROUP BY node_id) d
JOIN nodes n ON n.node_id = d.node_id
