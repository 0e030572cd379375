"""Ingest hourly weather documents and compute the conditions during each match."""
