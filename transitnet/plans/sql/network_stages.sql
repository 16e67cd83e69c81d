-- Reference definitions of the default network build (DuckDB dialect), stage by stage,
-- over a relation projected_shapes(shape_id, shape_pt_sequence, x, y).
-- Spatial joins are plain range joins with an exact distance test, independent of any grid.
line_points AS (
  SELECT shape_id, x, y,
         row_number() OVER (PARTITION BY shape_id ORDER BY shape_pt_sequence, x, y) - 1 AS i
  FROM projected_shapes WHERE shape_pt_sequence IS NOT NULL),
chopped AS (
  SELECT a.shape_id, CAST(a.i AS INTEGER) AS pos, a.x AS x1, a.y AS y1, b.x AS x2, b.y AS y2
  FROM line_points a JOIN line_points b ON a.shape_id = b.shape_id AND b.i = a.i + 1
  WHERE a.x <> b.x OR a.y <> b.y),
raw_links AS (
  SELECT row_number() OVER (ORDER BY shape_id, pos) - 1 AS link_id, shape_id, pos, x1, y1, x2, y2
  FROM chopped),
distinct_links AS (
  SELECT min(link_id) AS link_id, x1, y1, x2, y2 FROM raw_links GROUP BY x1, y1, x2, y2),
midpoints AS (
  SELECT link_id, (x1 + x2) / 2 AS mx, (y1 + y2) / 2 AS my FROM distinct_links),
near_pairs AS (
  SELECT m.link_id, o.link_id AS by_link_id,
         sqrt((o.mx - m.mx) * (o.mx - m.mx) + (o.my - m.my) * (o.my - m.my)) AS distance
  FROM midpoints m JOIN midpoints o
    ON o.mx BETWEEN m.mx - 0.5 AND m.mx + 0.5 AND o.my BETWEEN m.my - 0.5 AND m.my + 0.5
   AND o.link_id < m.link_id
  WHERE (o.mx - m.mx) * (o.mx - m.mx) + (o.my - m.my) * (o.my - m.my) <= 0.25),
links AS (
  SELECT * FROM distinct_links WHERE link_id NOT IN (SELECT link_id FROM near_pairs)),
ranked_links AS (
  SELECT *, row_number() OVER (ORDER BY link_id) AS r, count(*) OVER () AS n FROM links),
endpoints AS (
  SELECT r AS endpoint_id, link_id, true AS is_start, x1 AS x, y1 AS y FROM ranked_links
  UNION ALL
  SELECT n + r AS endpoint_id, link_id, false AS is_start, x2 AS x, y2 AS y FROM ranked_links),
endpoint_link_distance AS (
  SELECT endpoint_id, link_id, px, py, ax, ay, dx, dy,
         greatest(0.0, least(1.0, ((px - ax) * dx + (py - ay) * dy) / (dx * dx + dy * dy))) AS t
  FROM (
    SELECT e.endpoint_id, l.link_id, e.x AS px, e.y AS py, l.x1 AS ax, l.y1 AS ay,
           l.x2 - l.x1 AS dx, l.y2 - l.y1 AS dy
    FROM endpoints e JOIN links l
      ON e.x BETWEEN least(l.x1, l.x2) - 1.0 AND greatest(l.x1, l.x2) + 1.0
     AND e.y BETWEEN least(l.y1, l.y2) - 1.0 AND greatest(l.y1, l.y2) + 1.0)),
near_endpoints AS (
  SELECT endpoint_id, link_id,
         sqrt((ax + t * dx - px) * (ax + t * dx - px) + (ay + t * dy - py) * (ay + t * dy - py)) AS distance
  FROM endpoint_link_distance),
incidence AS (
  SELECT endpoint_id, link_id, distance FROM near_endpoints WHERE distance <= 0.4),
nodes AS (
  SELECT min(endpoint_id) AS node_id, x, y, list_sort(list(endpoint_id)) AS endpoint_ids
  FROM endpoints GROUP BY x, y),
endpoint_nodes AS (
  SELECT e.endpoint_id, n.node_id FROM endpoints e JOIN nodes n ON e.x = n.x AND e.y = n.y),
node_links AS (
  SELECT DISTINCT en.node_id, i.link_id
  FROM endpoint_nodes en JOIN incidence i ON i.endpoint_id = en.endpoint_id),
link_counts AS (
  SELECT link_id, count(*) AS n_nodes FROM node_links GROUP BY link_id),
link_classes AS (
  SELECT link_id, CAST(n_nodes AS INTEGER) AS n_nodes,
         CASE WHEN n_nodes > 2 THEN 'cut' WHEN n_nodes = 2 THEN 'keep' ELSE 'drop' END AS action
  FROM link_counts),
kept_pieces AS (
  SELECT link_id, 1 AS ordinal, min(node_id) AS from_node, max(node_id) AS to_node
  FROM node_links JOIN link_counts USING (link_id) WHERE n_nodes = 2 GROUP BY link_id),
cut_nodes AS (
  SELECT nl.link_id, nl.node_id, n.x, n.y
  FROM node_links nl JOIN link_counts c ON c.link_id = nl.link_id JOIN nodes n ON n.node_id = nl.node_id
  WHERE c.n_nodes > 2),
proposals AS (
  SELECT link_id, p, q FROM (
    SELECT a.link_id, a.node_id AS p, b.node_id AS q,
           row_number() OVER (PARTITION BY a.link_id, a.node_id
                              ORDER BY sqrt((b.x - a.x) * (b.x - a.x) + (b.y - a.y) * (b.y - a.y)), b.node_id) AS r
    FROM cut_nodes a JOIN cut_nodes b ON a.link_id = b.link_id AND a.node_id <> b.node_id)
  WHERE r = 1),
first_proposals AS (
  SELECT link_id, p, q FROM (
    SELECT *, row_number() OVER (PARTITION BY link_id, least(p, q), greatest(p, q) ORDER BY p) AS r
    FROM proposals)
  WHERE r = 1),
nearest_pieces AS (
  SELECT link_id, row_number() OVER (PARTITION BY link_id ORDER BY p) AS ordinal, p AS from_node, q AS to_node
  FROM first_proposals
  UNION ALL SELECT * FROM kept_pieces),
along_positions AS (
  SELECT c.link_id, c.node_id,
         greatest(0.0, least(1.0, ((c.x - l.x1) * (l.x2 - l.x1) + (c.y - l.y1) * (l.y2 - l.y1))
                  / ((l.x2 - l.x1) * (l.x2 - l.x1) + (l.y2 - l.y1) * (l.y2 - l.y1)))) AS t
  FROM cut_nodes c JOIN links l ON l.link_id = c.link_id),
along_pieces AS (
  SELECT link_id, ordinal, from_node, to_node FROM (
    SELECT link_id, row_number() OVER w AS ordinal, node_id AS from_node, lead(node_id) OVER w AS to_node
    FROM along_positions WINDOW w AS (PARTITION BY link_id ORDER BY t, node_id))
  WHERE to_node IS NOT NULL
  UNION ALL SELECT * FROM kept_pieces),
cut_links_nearest AS (
  SELECT s.link_id, CAST(s.ordinal AS INTEGER) AS ordinal, s.from_node, s.to_node,
         a.x AS x1, a.y AS y1, b.x AS x2, b.y AS y2
  FROM nearest_pieces s JOIN nodes a ON a.node_id = s.from_node JOIN nodes b ON b.node_id = s.to_node),
cut_links_along AS (
  SELECT s.link_id, CAST(s.ordinal AS INTEGER) AS ordinal, s.from_node, s.to_node,
         a.x AS x1, a.y AS y1, b.x AS x2, b.y AS y2
  FROM along_pieces s JOIN nodes a ON a.node_id = s.from_node JOIN nodes b ON b.node_id = s.to_node),
labelled AS (
  SELECT c.*,
         CASE WHEN k.action = 'cut' THEN CAST(c.link_id AS VARCHAR) || '-' || CAST(c.ordinal AS VARCHAR)
              ELSE CAST(c.link_id AS VARCHAR) END AS segment_id
  FROM cut_links_nearest c JOIN link_classes k ON k.link_id = c.link_id),
distinct_segments AS (
  SELECT row_number() OVER (ORDER BY link_id, ordinal) - 1 AS new_id,
         link_id, ordinal, segment_id, from_node, to_node, x1, y1, x2, y2
  FROM (
    SELECT *, row_number() OVER (PARTITION BY least(from_node, to_node), greatest(from_node, to_node)
                                 ORDER BY link_id, ordinal) AS r
    FROM labelled)
  WHERE r = 1)
