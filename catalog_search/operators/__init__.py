"""DataFrame-to-DataFrame operators: crawl, ingest, store upkeep, search, answer."""
