"""Jobs that process market and valuation data."""
