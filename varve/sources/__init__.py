"""I/O for raw sources, stored tables and scratch storage."""
