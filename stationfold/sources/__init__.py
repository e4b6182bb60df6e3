"""Sources: snapshot file trees, the ingest ledger and stored Parquet tables."""
