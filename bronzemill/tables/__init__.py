"""Bronze tables on plain Parquet: layout, atomic commits, merges and catalog entries."""
