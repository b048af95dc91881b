"""End-to-end jobs. Each takes input tables and an output directory, composes operators and writes its results."""
