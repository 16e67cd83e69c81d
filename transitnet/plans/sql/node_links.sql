SELECT node_id, link_id FROM node_links
