"""Jobs over a data folder: each function takes ``(spark, data_dir, ...)`` and returns a DataFrame.

They read the input tables by name from ``data_dir`` (never writing there),
wire them to the operators and, where a job changes the store, write the new
store to a fresh folder under the session's shared checkpoint folder.
"""
