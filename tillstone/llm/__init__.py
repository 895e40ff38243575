"""Web text preprocessing for language model training: extraction, filtering, deduplication and packing.

Nothing else in the library depends on this package. Its operators take DataFrames and read only the
columns listed in their docstrings, so extra columns have no effect regardless of their names.

Fitted models return column expressions that score each row independently: duplicate rows get identical
results, nulls in other columns pass through, and empty input produces empty output. Texts of any length
are processed in full, provided they fit in executor memory.
"""
