"""Structured Streaming queries that ingest, score and alert on live audit rows."""
