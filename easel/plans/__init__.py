"""End-to-end jobs: ledger replay, incremental ingest, the flagship query and run analytics."""
