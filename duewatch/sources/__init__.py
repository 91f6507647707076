"""I/O for input tables, CSV folders, databases and persisted results."""
