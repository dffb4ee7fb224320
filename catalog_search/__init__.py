"""Catalog search: index table and column metadata and answer questions about it.

The package turns catalog descriptions into searchable text items, stores
them with their embeddings, finds the nearest items for whole tables of
questions (exact or through an inverted-list index) and assembles contexts,
prompts and answers with references.  Every operator takes and returns Spark
DataFrames; the heavy work runs as Spark joins, aggregations and windows.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
