"""Data sources and sinks: input tables, output files and restart-safe storage."""
