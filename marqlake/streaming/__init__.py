"""Structured Streaming versions of the ingest, upsert and refresh jobs."""
