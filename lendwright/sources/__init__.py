"""Table readers and writers for Parquet directories, warehouses and CSV files."""
