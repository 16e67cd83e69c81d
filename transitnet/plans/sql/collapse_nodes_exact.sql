SELECT node_id, x, y, endpoint_ids FROM nodes
