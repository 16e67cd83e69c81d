SELECT link_id FROM links
