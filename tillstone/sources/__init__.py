"""Data sources and sinks: table definitions, output schemas, files, models and scratch space."""
