"""Writers: versioned CSV/Parquet datasets and the published, partitioned table."""
