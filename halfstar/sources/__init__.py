"""I/O for input tables, text archives, persisted results and scratch storage."""
