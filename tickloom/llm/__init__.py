"""Text corpus preparation for language-model training: extraction, filtering, deduplication and packing.

Operators that add columns overwrite any input column of the same name and preserve all other columns.
Nothing else in the library depends on this package.
"""
