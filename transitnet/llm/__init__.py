"""Operators that prepare text corpora for training: scoring, matching, packing, extraction."""
