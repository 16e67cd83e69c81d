SELECT link_id, ordinal, segment_id FROM labelled
