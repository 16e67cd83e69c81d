SELECT link_id, shape_id, pos, x1, y1, x2, y2 FROM raw_links
