"""I/O for tables, CSV files, JSON documents, prediction files and scratch space."""
