SELECT t.tolerance,
       (SELECT count(*) FROM near_endpoints ne WHERE ne.distance <= t.tolerance) AS incidences,
       (SELECT count(*) FROM (
          SELECT ne.link_id FROM near_endpoints ne JOIN endpoint_nodes en ON en.endpoint_id = ne.endpoint_id
          WHERE ne.distance <= t.tolerance
          GROUP BY ne.link_id HAVING count(DISTINCT en.node_id) > 2)) AS links_cut
FROM (VALUES (0.1), (0.2), (0.3), (0.4), (0.5), (0.75), (1.0)) t(tolerance)
