"""Jobs that combine operators with storage: incremental loads, ingest, transform."""
