"""Readers, parsers and sinks: declared schemas, CSV ingestion, stored API responses and keyed tables."""
