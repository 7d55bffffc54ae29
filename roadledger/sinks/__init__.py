"""Writers: versioned tables, the partitioned observation store, NDJSON landing files."""
