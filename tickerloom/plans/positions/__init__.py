"""Jobs for portfolio positions."""
