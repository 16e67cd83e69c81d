SELECT link_id, list_sort(list(node_id)) AS node_ids, CAST(count(*) AS INTEGER) AS n_nodes FROM node_links GROUP BY link_id
