"""Load plans: end-to-end jobs that ingest rows from a source and commit them to a bronze table."""
