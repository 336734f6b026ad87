"""Batch jobs that ingest records into the lake."""
