SELECT link_id, n_nodes, action FROM link_classes
