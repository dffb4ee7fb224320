"""Preparing text corpora for language-model training: filters, deduplication, mixing and packing.

Every operator takes and returns DataFrames.  ``jobs`` wires them to the tables
of a data folder.
"""
