SELECT link_id, ordinal, from_node, to_node, x1, y1, x2, y2 FROM cut_links_along
