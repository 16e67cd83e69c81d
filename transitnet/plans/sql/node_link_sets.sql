SELECT node_id, list_sort(list(link_id)) AS link_ids, CAST(count(*) AS INTEGER) AS n_links FROM node_links GROUP BY node_id
