"""I/O for files, lake tables, raw landing data, databases and scratch space."""
