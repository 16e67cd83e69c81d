SELECT new_id, link_id, ordinal, segment_id, from_node, to_node, x1, y1, x2, y2 FROM distinct_segments
