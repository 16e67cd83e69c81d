SELECT endpoint_id, link_id, is_start, x, y FROM endpoints
