"""I/O for input directories, CSV files and tables with atomic overwrites."""
