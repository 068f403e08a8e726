"""Schema definitions and I/O for tables and files."""
