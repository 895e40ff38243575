"""Data quality checks and profiling for validating the base tables before reporting on them."""
