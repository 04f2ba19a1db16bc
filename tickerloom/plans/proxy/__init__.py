"""Jobs for proxy research."""
