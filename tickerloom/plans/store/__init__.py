"""Jobs for the research store's entities, relationships and notes."""
