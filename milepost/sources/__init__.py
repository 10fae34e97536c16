"""I/O for input tables, text and CSV files, working directories and incrementally maintained tables."""
