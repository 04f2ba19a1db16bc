"""Models fitted on full tables with Spark."""
