"""Readers and writers: input tables, the item store, ingest request bodies."""
