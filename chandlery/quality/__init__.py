"""Data quality checks for stored data, and the quality gate that fails a run on violations."""
