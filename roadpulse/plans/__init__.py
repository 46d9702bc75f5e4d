"""End-to-end jobs: ingest, training, scoring and publishing."""
