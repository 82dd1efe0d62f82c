"""Data quality checks. Each takes a session and a lake or archive folder, and returns its findings."""
