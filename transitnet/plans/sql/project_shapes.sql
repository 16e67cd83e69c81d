SELECT shape_id, shape_pt_sequence, x, y FROM projected_shapes
