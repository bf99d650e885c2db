"""Incremental versions of the deal marts and of the landing ingest."""
