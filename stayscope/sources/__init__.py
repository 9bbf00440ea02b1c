"""Data sources and storage: input tables, CSV exports and persisted results."""
