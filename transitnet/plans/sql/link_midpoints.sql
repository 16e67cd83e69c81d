SELECT link_id, mx, my FROM midpoints
