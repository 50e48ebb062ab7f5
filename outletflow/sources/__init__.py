"""Moving data in and out: Parquet tables, JDBC reads, CSV report folders,
per-outlet report exports and versioned summary snapshots."""
