"""Jobs that reconcile the research store against other systems and repair discrepancies."""
