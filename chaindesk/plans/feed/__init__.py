"""Jobs that ingest the raw feed."""
