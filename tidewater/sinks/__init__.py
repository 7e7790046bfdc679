"""Writers: partitioned Parquet datasets and catalog tables."""
