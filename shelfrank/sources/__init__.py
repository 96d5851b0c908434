"""Input table schemas, persisted output tables and CSV formats."""
