SELECT link_id, by_link_id, distance FROM (
  SELECT *, row_number() OVER (PARTITION BY link_id ORDER BY by_link_id) AS r FROM near_pairs)
WHERE r = 1
