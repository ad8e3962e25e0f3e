"""Data sources: table directories, topics, partitioned history datasets and the catalog."""
