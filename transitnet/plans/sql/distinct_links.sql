SELECT link_id, x1, y1, x2, y2 FROM distinct_links
