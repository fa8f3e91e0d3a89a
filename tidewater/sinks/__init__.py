"""Writers: CSV/JSON/Parquet folders, partitioned outputs and versioned current-state tables."""
