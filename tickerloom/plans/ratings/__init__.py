"""Jobs for sustainability ratings."""
