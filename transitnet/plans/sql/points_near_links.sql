SELECT endpoint_id, link_id, distance FROM incidence
